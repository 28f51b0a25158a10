"""Column expressions for validating and parsing numbers and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import is_full_match


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which a GPS receiver reports when it has no fix."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a bigint. Whitespace-padded or fractional input returns null."""
    return F.when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint"))
