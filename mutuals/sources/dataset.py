"""Schemas and readers for a social network dataset, with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

ATTRIBUTES = ("gender", "age", "city", "education")
ATTRIBUTE_SCHEMA = ", ".join(f"{name} BIGINT" for name in ATTRIBUTES)

SCHEMAS = {
    "friend_lines": "line_no BIGINT, line_text STRING",
    "profile_lines": "line_no BIGINT, line_text STRING",
    "calc_requests": (
        "calculate_id STRING, submitted_at TIMESTAMP, base_file_name STRING, "
        "secondary_file_name STRING, use_secondary_file BOOLEAN, top_n INT"
    ),
    "upload_lines": "calculate_id STRING, file_role STRING, line_no BIGINT, line_text STRING",
    "friendships": "user_id BIGINT, friend_id BIGINT",
    "profiles": f"user_id BIGINT, {ATTRIBUTE_SCHEMA}",
    "friend_events": (
        "event_id BIGINT, user_id BIGINT, friend_id BIGINT, kind STRING, "
        "event_time TIMESTAMP, received_at TIMESTAMP"
    ),
    "profile_events": (
        f"event_id BIGINT, user_id BIGINT, kind STRING, {ATTRIBUTE_SCHEMA}, "
        "event_time TIMESTAMP, received_at TIMESTAMP"
    ),
    "shown_pairs": (
        "showing_id BIGINT, user_id BIGINT, candidate_id BIGINT, slot INT, accepted BOOLEAN, "
        "shown_at TIMESTAMP, received_at TIMESTAMP"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from the dataset, in the order given."""
    return [read_table(spark, data_dir, name) for name in table_names]
