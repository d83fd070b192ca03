"""Solar wind quantities, computed in double precision. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Proton mass, scaled so that density in particles/cm^3 and speed in km/s give pressure in nPa.
PRESSURE_FACTOR = 1.6726e-6


def dynamic_pressure(density: Column, speed: Column) -> Column:
    """Compute the solar wind dynamic pressure in nPa."""
    return PRESSURE_FACTOR * density.cast("double") * (speed.cast("double") * speed)


def coupling(speed: Column, bz: Column) -> Column:
    """Compute solar wind-magnetosphere coupling as speed times the north-south field component."""
    return speed.cast("double") * bz


def southward_coupling(speed: Column, bz: Column) -> Column:
    """Compute coupling with northward ``bz`` clipped to 0, since only a southward field drives storms."""
    return coupling(speed, when(bz > 0, 0.0).otherwise(bz))
