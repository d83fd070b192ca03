"""Parse the hourly solar wind archive. Each fetch has an array of epochs and a parallel array per variable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, posexplode

from daycast.domain import FETCH_ORDER, PROBE, SOLAR_VALUES
from daycast.functions.values import fill_values_to_null
from daycast.operators.keyed import get_latest_per_key

# The source array column for each variable, and the sentinel values that mark missing measurements.
ARRAY_COLUMNS = {
    "vsw": "v1800",
    "bz": "bz_gsm1800",
    "density": "n1800",
    "pressure": "pressure1800",
}
FILL_VALUES = (999.9, 999.99, 9999.0, 99.99)


def parse_archive_hours(archive_df: DataFrame) -> DataFrame:
    """Return one row per probe and ``epoch_at``, with fill values converted to null.

    Null epochs and fetches with null or unequal-length arrays are dropped. Duplicate epochs are resolved by
    latest fetch, then by last array position, regardless of their values.
    """
    exploded_df = _filter_valid_fetches(archive_df).select(
        PROBE,
        *FETCH_ORDER,
        posexplode(arrays_zip("epochs", *ARRAY_COLUMNS.values())).alias(
            "position", "hour"
        ),
    )
    hourly_df = exploded_df.select(
        PROBE,
        *FETCH_ORDER,
        "position",
        col("hour.epochs").alias("epoch_at"),
        *(
            fill_values_to_null(col("hour")[array_column], FILL_VALUES).alias(name)
            for name, array_column in ARRAY_COLUMNS.items()
        ),
    ).filter(f"{PROBE} IS NOT NULL AND epoch_at IS NOT NULL")
    latest_df = get_latest_per_key(
        hourly_df, [PROBE, "epoch_at"], [*FETCH_ORDER, "position"]
    )
    return latest_df.select(PROBE, "epoch_at", *SOLAR_VALUES)


def explode_archive_epochs(archive_df: DataFrame) -> DataFrame:
    """Return the probe and ``epoch_at`` of every hour in valid fetches, including duplicates. Does not shuffle."""
    return _filter_valid_fetches(archive_df).select(
        PROBE, explode("epochs").alias("epoch_at")
    )


def _filter_valid_fetches(archive_df: DataFrame) -> DataFrame:
    return archive_df.filter(
        " AND ".join(
            f"array_size({name}) = array_size(epochs)"
            for name in ARRAY_COLUMNS.values()
        )
    )
