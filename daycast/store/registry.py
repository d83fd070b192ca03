"""The model registry: numbered versions of named models, and aliases such as 'champion'."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from daycast.domain import DECISION_THRESHOLD, HORIZON, HORIZONS
from daycast.models.trees import BoostedTrees
from daycast.store.feature_store import FeatureStore
from daycast.store.history import VersionLog
from daycast.store.specs import Field, TableSpec

ALIASES = TableSpec(
    name="model_aliases",
    description="The version that each alias of a model stands for",
    keys=("model_name", "alias"),
    fields=(
        Field("model_name", "string", "Name of the model"),
        Field("alias", "string", "Role of the version, such as 'champion'"),
        Field("model_version", "int", "Version that has the role"),
    ),
)

_SUMMARY_SCHEMA = """
    models map<string, struct<
        threshold: double,
        details: struct<
            view: struct<version: int>,
            training_set_version: int,
            metrics: struct<roc_auc: double, accuracy: double, precision: double, recall: double, f1: double>>>>"""


@dataclass(frozen=True)
class RegisteredModel:
    """A model with its decision threshold for predicting a storm and its training metadata.

    ``version`` is None for a model that has not been registered.
    """

    name: str
    model: BoostedTrees
    details: dict[str, Any]
    threshold: float = DECISION_THRESHOLD
    version: int | None = None


def format_model_name(family: str, horizon: int) -> str:
    """Return the model name for a family and horizon."""
    return f"{family}_h{horizon}"


def parse_model_family(name: str) -> str:
    """Extract the family from a name built by ``format_model_name``."""
    return name.rpartition("_h")[0] or name


class ModelRegistry:
    """A store's model registry. Each version holds a whole family in one JSON record, so updates are atomic."""

    def __init__(self, store: FeatureStore):
        self.store = store

    def register(self, *models: RegisteredModel) -> int:
        """Atomically register models of one family as its next version and return the version number.

        The family's other models are carried over, and earlier versions remain loadable.
        """
        [family] = {parse_model_family(registered.name) for registered in models}
        history = self._history(family)
        latest_version = len(history)
        entries = history.read(latest_version)["models"] if latest_version else {}
        for registered in models:
            model_record = registered.model.to_record()
            entries[registered.name] = {
                "threshold": registered.threshold,
                "details": registered.details,
                "model": model_record,
            }
        return history.append({"models": entries}, after=latest_version)

    def latest_version(self, family: str) -> int:
        """Return a family's latest version, or 0 if it has none."""
        return len(self._history(family))

    def load(self, name: str, version: int | str | None = None) -> RegisteredModel:
        """Load a model by version number or alias (default: latest)."""
        history = self._history(parse_model_family(name))
        resolved_version = (
            self.resolve(name, version)
            if isinstance(version, str)
            else version or len(history)
        )
        entry = (
            history.read(resolved_version)["models"].get(name)
            if 1 <= resolved_version <= len(history)
            else None
        )
        if entry is None:
            version_label = (
                f"version {resolved_version}, its {version},"
                if isinstance(version, str)
                else f"version {resolved_version or 1}"
            )
            raise LookupError(
                f"Model {name} has no {version_label} in the registry at {self.store.root.path}"
            )
        model = BoostedTrees.from_record(entry["model"])
        return RegisteredModel(
            name, model, entry["details"], entry["threshold"], resolved_version
        )

    def load_family(
        self, family: str, version: int | str | None = None
    ) -> dict[int, RegisteredModel]:
        """Load a family's models by horizon. An alias may resolve to a different version for each horizon."""
        version = version or self.latest_version(family)
        return {
            horizon: self.load(format_model_name(family, horizon), version)
            for horizon in HORIZONS
        }

    def summary(self) -> DataFrame:
        """Return one row per model and version, with its lineage and test metrics."""
        folder = (self.store.root / "models").require()
        models_df = self.store.spark.read.json(
            f"{folder.path}/*/[0-9]*.json", _SUMMARY_SCHEMA
        ).selectExpr(
            "int(split_part(_metadata.file_name, '.', 1)) AS model_version",
            "explode(models) AS (model_name, saved)",
        )
        return models_df.selectExpr(
            "model_name",
            "model_version",
            "saved.threshold",
            "saved.details.view.version AS view_version",
            "saved.details.training_set_version",
            "saved.details.metrics.*",
        )

    def assign(self, alias: str, family: str, versions_df: DataFrame) -> DataFrame:
        """Point an alias at the ``model_version`` of each ``horizon_days``; return rows with unregistered versions."""
        key_columns = {
            "model_name": concat(lit(f"{family}_h"), col(HORIZON).cast("string")),
            "alias": lit(alias),
        }
        assigned_df = self.store.table(ALIASES).upsert(
            versions_df.withColumns(key_columns)
        )
        return assigned_df.filter(
            ~col("model_version").between(1, self.latest_version(family))
        )

    def resolve(self, name: str, alias: str) -> int:
        """Resolve a model alias to its version number."""
        aliases_df = self.store.table(ALIASES).read()
        alias_row = aliases_df.filter(
            (col("model_name") == name) & (col("alias") == alias)
        ).first()
        if alias_row is None:
            raise LookupError(f"Model {name} has no alias {alias}")
        return alias_row.model_version

    def _history(self, family: str) -> VersionLog:
        return VersionLog(self.store.root / "models" / family)


def build_model_schema(input_schema: StructType) -> dict[str, list[dict[str, Any]]]:
    """Build a classifier's input and output schema, using portable type names for consumers outside Spark."""
    output = {
        "name": "probability",
        "type": "float32",
        "shape": [1],
        "description": "Probability of a storm",
    }
    return {
        "inputs": [
            {"name": f.name, "type": _to_portable_type(f.dataType)}
            for f in input_schema
        ],
        "outputs": [output],
    }


def _to_portable_type(data_type: DataType) -> str:
    type_mappings = (
        (IntegralType, "int32"),
        (FractionalType, "float32"),
        (BooleanType, "boolean"),
    )
    return next(
        (
            name
            for spark_type, name in type_mappings
            if isinstance(data_type, spark_type)
        ),
        "string",
    )
