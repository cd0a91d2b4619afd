"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from mutuals.llm.positional_index import PositionalIndex
from mutuals.llm.tables import document_key, text_key
from mutuals.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    new_scratch_path,
)

_COVERED_WORD_COUNT_SQL = """
    aggregate(
        sort_array(collect_set(struct(first_word, last_word))),
        struct(0L AS covered, 0L AS next_word),
        (seen, span) -> struct(
            greatest(span.last_word + 1 - greatest(span.first_word, seen.next_word), 0)
                + seen.covered AS covered,
            greatest(span.last_word + 1, seen.next_word) AS next_word),
        seen -> seen.covered)
"""


def contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words covered by any match), the
    sorted matching ``item_ids``, and ``contaminated``. Items with a null id count towards ``n_hit``
    but are omitted from ``item_ids``. See ``PositionalIndex.search`` for the matching rules.
    """
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "place")
        .agg(
            expr(_COVERED_WORD_COUNT_SQL).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, ["segment", "place"], "left")
        .selectExpr(
            "doc_id",
            "text_key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Compute ``contamination`` for each row using a temporary index.

    Rows with null or duplicate ids are evaluated independently. Null and empty texts have no words
    and are never flagged; an empty benchmark flags nothing. Texts are never truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession

    def build_report() -> DataFrame:
        index = PositionalIndex.build(docs, new_scratch_path(spark, "index"))
        return contamination(index, benchmark, window, slop)

    return materialize_and_clean_up(spark, "contamination", build_report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window, slop).where(
        "contaminated"
    )
    keys = contaminated.select(document_key(col("text_key")).alias("_key")).distinct()
    keys = materialize(keys, "contaminated")
    return docs.join(keys, document_key(text_key()) == keys["_key"], "left_anti")
