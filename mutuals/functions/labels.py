"""Segment labels for grouping users in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

UNKNOWN = "unknown"
ALL_USERS = "all"


def city_label(city: Column) -> Column:
    """Return the city code as a decimal string, or 'unknown' if null."""
    return coalesce(city.cast("string"), lit(UNKNOWN))


def age_band(age: Column) -> Column:
    """Bucket an age into one of four bands, or 'unknown' if null."""
    return (
        when(age < 25, "under_25")
        .when(age < 40, "25_to_39")
        .when(age < 60, "40_to_59")
        .when(age >= 60, "60_plus")
        .otherwise(UNKNOWN)
    )
