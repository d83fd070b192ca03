"""Labels, number formatting and scales for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, sqrt, when


def risk_category(probability: Column) -> Column:
    """Map a storm probability to its risk label, or null if the probability is null."""
    return (
        when(probability < 0.2, "Very unlikely")
        .when(probability < 0.4, "Moderate chance")
        .when(probability < 0.6, "Likely")
        .when(probability >= 0.6, "Very likely")
    )


def one_decimal(value: Column, unit: str = "") -> Column:
    """Format ``value`` to one decimal place and append ``unit``."""
    # Adding zero normalizes -0.0 to 0.0.
    formatted = format_string("%.1f", value.cast("double") + 0.0)
    return when(value.isNotNull(), concat(formatted, lit(unit)))


def heat_intensity(value: Column, max_value: Column) -> Column:
    """Return ``sqrt(value / max_value)``, which keeps low values visible on a heat map.

    If ``max_value`` is zero or negative, the scale is undefined and the ratio defaults to 0.5. Otherwise,
    negative values return null.
    """
    ratio = when(max_value <= 0, 0.5).when(value >= 0, value / max_value)
    return sqrt(ratio)
