"""Specifications for tables with a primary key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from daycast.operators.quality import Rule


@dataclass(frozen=True)
class Field:
    """A column definition. The description is stored as the column's comment."""

    name: str
    data_type: str
    description: str

    def column(self) -> Column:
        """Return the column cast to the declared type, with the description as its comment."""
        return expr(f"CAST(`{self.name}` AS {self.data_type})").alias(
            self.name, metadata={"comment": self.description}
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and the data quality rules checked on every insert.

    Keys are never null. For rows with the same ``keys``, the last write wins unless the table has ``precedence``
    columns, in which case the row with the highest precedence wins regardless of arrival order. Files are
    partitioned by the month of ``event_time``, which must be a key column, and sorted by it to enable data skipping.
    """

    name: str
    description: str
    keys: Sequence[str]
    fields: Sequence[Field]
    event_time: str | None = None
    precedence: Sequence[str] = ()
    rules: Sequence[Rule] = ()

    def __post_init__(self) -> None:
        if missing_columns := [
            name for name in (*self.keys, *self.precedence) if name not in self.columns
        ]:
            raise ValueError(
                f"Table {self.name} has no field {', '.join(missing_columns)}"
            )
        if self.event_time is not None and self.event_time not in self.keys:
            raise ValueError(
                f"The event time of table {self.name} must be one of its keys"
            )

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "TableSpec":
        """Deserialize a specification from a table's metadata record."""
        fields = tuple(Field(**field) for field in record["fields"])
        return cls(
            **record
            | {
                "fields": fields,
                "rules": tuple(Rule(**rule) for rule in record["rules"]),
            }
        )

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema, with field descriptions as column comments."""
        schema = StructType.fromDDL(
            ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)
        )
        for struct_field, field in zip(schema.fields, self.fields):
            struct_field.metadata = {"comment": field.description}
        return schema
