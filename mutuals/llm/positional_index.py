"""A positional inverted index for phrase and proximity search over a corpus.

The corpus is split at document boundaries into segments of a few megabytes. The index is a Parquet
table with one row per segment and term, listing the term's word positions within that segment. It is
built without a shuffle, and even the most frequent term's posting lists are bounded by segment size.

Words are delimited by non-alphanumeric ASCII characters, and A-Z is lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from mutuals.llm.batches import (
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
)
from mutuals.llm.phrases import Postings, Windows, find_passages
from mutuals.llm.tables import text_key
from mutuals.llm.words import SPLIT_ON_ASCII_SYMBOLS, Words
from mutuals.sources.scratch import materialize, materialize_with_metrics

# Each segment also has one row with a null term, which lists its documents in order.
_SCHEMA = (
    "segment BIGINT, term STRING, positions ARRAY<INT>, "
    "documents ARRAY<STRUCT<doc_id: BIGINT, text_key: BINARY, n_words: BIGINT>>"
)
_MATCH_SCHEMA = (
    "segment BIGINT, place BIGINT, doc_id BIGINT, item_id BIGINT, exact BOOLEAN, "
    "first_word BIGINT, last_word BIGINT, n_windows BIGINT"
)

# Parquet v2 delta-encodes the ascending positions. Terms are unique within a segment, so dictionary
# encoding is disabled.
_WRITE_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index stored at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PositionalIndex":
        """Index every word of ``text`` and write the index to ``path``, which must not exist yet.

        Each row is a separate document, even with a null or duplicate ``doc_id``. A null text has
        no words, and a text longer than ``segment_bytes`` gets its own segment.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_id = TaskContext.get().partitionId() << 32
            for batch in batches:
                for batch_slice in batch_slices(
                    get_lengths(batch["text"]), segment_bytes
                ):
                    yield from _build_segment_rows(segment_id, batch[batch_slice])
                    segment_id += 1

        texts = docs.select(
            col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
        )
        texts.mapInArrow(index_partition, _SCHEMA).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def postings(self) -> DataFrame:
        """Return ``segment``, ``term`` and the term's ascending ``positions`` in the segment."""
        return self._rows().where("term IS NOT NULL").drop("documents")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_key`` and ``n_words`` by ``segment`` and position (``place``)."""
        exploded = self._rows().select(
            "segment", posexplode("documents").alias("place", "entry")
        )
        return exploded.select("segment", col("place").cast("bigint"), "entry.*")

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find the document passages that match windows of the items (``item_id``, ``text``).

        A window is ``window`` consecutive words of an item, or all the words of a shorter item. It
        matches where a document contains its words in order with at most ``slop`` intervening
        words, and is ``exact`` if there are none. Overlapping matches with the same item and
        ``exact`` flag merge into one passage, given by the zero-based ``first_word`` and
        ``last_word`` and the match count ``n_windows``.

        Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        Items are deduplicated, and those without words match nothing.
        """
        distinct_items = items.select(col("item_id").cast("bigint"), "text").distinct()
        total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + 8)
        items, metrics = materialize_with_metrics(
            distinct_items, "items", size=total_bytes
        )
        block_count = (metrics["size"] or 0) // block_bytes + 1
        block_id = pmod(xxhash64("item_id", "text"), block_count)
        block_results = (
            self._search_block(
                Windows.of(items.where(block_id == i).toArrow(), window), slop
            )
            for i in range(block_count)
        )
        return reduce(DataFrame.union, block_results)

    def _search_block(self, windows: Windows, slop: int) -> DataFrame:
        term_ids = np.arange(len(windows.terms))
        terms = self.spark.createDataFrame(
            pa.table({"term": windows.terms, "number": term_ids})
        )
        posting_lists = self.postings().join(broadcast(terms), "term").drop("term")
        segment_docs = (
            self._rows().where("documents IS NOT NULL").select("segment", "documents")
        )
        broadcast_windows = self.spark.sparkContext.broadcast(vars(windows))

        def match_segment(posting_lists: pa.Table, segment_docs: pa.Table) -> pa.Table:
            return _find_segment_matches(
                posting_lists, segment_docs, Windows(**broadcast_windows.value), slop
            )

        segments = posting_lists.groupBy("segment").cogroup(
            segment_docs.groupBy("segment")
        )
        try:
            return materialize(
                segments.applyInArrow(match_segment, _MATCH_SCHEMA), "matches"
            )
        finally:
            broadcast_windows.destroy()

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)


def _build_segment_rows(segment_id: int, docs: pa.RecordBatch) -> list[pa.RecordBatch]:
    words = Words.split(docs["text"], SPLIT_ON_ASCII_SYMBOLS)
    terms = words.terms()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions_by_term = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
        np.int32
    )
    posting_lists = {
        "segment": np.full(len(terms.dictionary), segment_id),
        "term": terms.dictionary,
        "positions": to_list_array(
            positions_by_term, lengths_to_offsets(np.bincount(term_ids))
        ),
    }
    doc_metadata = docs.drop_columns("text").append_column(
        "n_words", pa.array(words.counts)
    )
    documents = to_list_array(doc_metadata.to_struct_array(), np.array([0, len(docs)]))
    tables = [
        pa.table(posting_lists),
        pa.table({"segment": [segment_id], "documents": documents}),
    ]
    return pa.concat_tables(tables, promote_options="default").to_batches()


def _find_segment_matches(
    posting_lists: pa.Table, segment_docs: pa.Table, windows: Windows, slop: int
) -> pa.Table:
    documents = segment_docs["documents"].combine_chunks().flatten()
    offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    postings = Postings.of(
        posting_lists["number"], posting_lists["positions"], len(windows.terms), offsets
    )
    item_idx, is_exact, first, last, match_counts = find_passages(
        postings, windows, slop
    )
    doc_idx = np.searchsorted(offsets, first, "right") - 1
    return pa.table(
        {
            "segment": np.full(len(doc_idx), segment_docs["segment"][0].as_py()),
            "place": doc_idx,
            "doc_id": documents.field("doc_id").take(doc_idx),
            "item_id": windows.item_ids.take(item_idx),
            "exact": is_exact.astype(bool),
            "first_word": first - offsets[doc_idx],
            "last_word": last - offsets[doc_idx],
            "n_windows": match_counts,
        }
    )
