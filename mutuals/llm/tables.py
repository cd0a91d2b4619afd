"""Corpus table schemas and helpers for join keys and row ids."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)

from mutuals.sources.dataset import table_path
from mutuals.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def digest(value: Column) -> Column:
    """Hash a string to a 16-byte join or grouping key (truncated SHA-256)."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_key() -> Column:
    """Return the digest of ``text``, treating null as an empty string."""
    return digest(coalesce("text", lit("")))


def document_key(text_digest: Column) -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return concat(text_digest, doc_id.cast("binary"))


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``row`` id and materialize the result so ids stay stable across retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()), name)


def transform_isolated(
    df: DataFrame,
    visible_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``visible_columns``, passing other columns through under aliases.

    This prevents the transform's intermediate columns from overwriting the caller's columns.
    """
    aliases = [
        name if name.lower() in visible_columns else f"_passing_{index}"
        for index, name in enumerate(df.columns)
    ]
    result = transform(df.toDF(*aliases))
    original_names = dict(zip(aliases, df.columns))
    return result.toDF(*(original_names.get(alias, alias) for alias in result.columns))
