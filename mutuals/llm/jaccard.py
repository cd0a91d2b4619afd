"""An exact Jaccard self-join of documents on their word n-grams ("shingles").

With one row per document and one column per shingle, the incidence matrix times its transpose
gives all pairwise overlaps. The product is computed block by block, using set sizes to prune the
parts that cannot meet the threshold ``t``:

1. A row of size ``s`` needs an overlap of ``t * s``. A prefilter on the first block of columns
   rejects most rows for having too many unique shingles, so their other columns are never shuffled.
2. Unshared columns are dropped from the remaining rows. Rows that are then identical, such as exact
   duplicates and filled-in templates, are merged into one weighted row.
3. Similar rows are sorted together and partitioned into blocks of bounded size. Prefix filtering
   routes a row to a block only if they share a column early enough, in rarest-first order, for the
   set sizes on both sides.
4. One task multiplies each candidate block pair and discards row pairs below the threshold.

Counting the links in a large near-duplicate cluster requires all its block pairs, but finding its
connected component does not: the cluster is first compared with one anchor block, and only the rows
left unconnected are compared with the rest.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from mutuals.graph.components import label_connected_components
from mutuals.llm import meetings
from mutuals.llm.batches import add_columns, to_list_array
from mutuals.llm.block_product import linked_pairs, spanning_links
from mutuals.llm.bloom import apply_bloom_filter
from mutuals.llm.tables import document_key, materialize_with_row_ids, text_key
from mutuals.llm.words import SPLIT_ON_WHITESPACE, Words, shingle_counts
from mutuals.operators.ordered import Ordered
from mutuals.operators.skew import lookup_join
from mutuals.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
)


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``threshold``.

    Shingles are ``words`` words long. A shorter text forms a single shingle; a null or wordless
    text has none and never matches. The block limits bound task memory and do not affect results.
    """

    words: int = 5
    threshold: float = 0.8
    block_rows: int = 1_024
    block_entries: int = 1 << 18

    def __post_init__(self):
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"Need at least one word and a threshold above 0 and up to 1: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding cannot exclude a pair exactly on it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def largest_partner(self, overlap: Column) -> Column:
        """Return the maximum set size that can match a row of ``n_shingles`` given ``overlap``."""
        numerator, denominator = self.ratio.as_integer_ratio()
        max_total_size = call_function(
            "div", overlap.cast("bigint") * (numerator + denominator), lit(numerator)
        )
        return max_total_size - col("n_shingles")

    def may_link(self, shared_count: Column) -> Column:
        """Check whether a row with only ``shared_count`` shared shingles can meet the threshold."""
        return (shared_count > 0) & (self.largest_partner(shared_count) >= shared_count)


NEAR_DUPLICATES = Similarity()


def similarity_classes(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATES, count_links: bool = True
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``n_links`` and
    ``is_first``. A component's id is its smallest document id, and ``is_first`` marks exactly one
    row with that id per component. Links are counted within tasks and never emitted, so large
    duplicate groups produce few rows. Disabling ``count_links`` omits ``n_links``; the components
    are unchanged, and a near-duplicate cluster takes linear work.

    Every input row is a document, even with a null or duplicate id. Duplicate rows link to each
    other, and a component with only null ids gets a null id. The threshold is inclusive. Texts are
    never truncated, extra columns are ignored, and empty input returns no rows.
    """

    def compute_components() -> DataFrame:
        matrix = _Matrix.of(docs, similarity)
        links = (
            _find_all_links(matrix) if count_links else _find_connecting_links(matrix)
        )
        text_components = materialize(_assign_text_classes(matrix, links), "classes")
        labelled = lookup_join(matrix.documents, text_components, ["text_key"], "left")
        representative = coalesce("first", _document_sort_key())
        return labelled.select(
            "doc_id",
            "text_key",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (representative["row"] == col("row")).alias("is_first"),
        ).drop(*([] if count_links else ["n_links"]))

    return materialize_and_clean_up(
        docs.sparkSession, "similarity-classes", compute_components
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATES
) -> DataFrame:
    """Find all similar pairs of distinct texts, identifying each text by its smallest id.

    Returns ``doc_id``, ``other_id`` (>= ``doc_id``), ``n_shared`` and ``n_union``. The row count is
    quadratic in the size of a near-duplicate cluster; ``similarity_classes`` avoids that.
    """

    def compute_pairs() -> DataFrame:
        matrix = _Matrix.of(docs, similarity, merge_twins=False)
        schema = "doc_id BIGINT, other_id BIGINT, n_shared BIGINT, n_union BIGINT"
        sorted_ids = array_sort(array("doc_id", "other_id"))
        pairs = matrix.multiply(
            meetings.plan_all_comparisons(matrix.entries()), linked_pairs, schema
        )
        return pairs.withColumns({"doc_id": sorted_ids[0], "other_id": sorted_ids[1]})

    return materialize_and_clean_up(docs.sparkSession, "similar-pairs", compute_pairs)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATES
) -> DataFrame:
    """Keep the first row of each ``similarity_classes`` component, preserving all columns.

    Texts with no words never match, so they are only deduplicated on identical id and text.
    """
    representatives = similarity_classes(docs, similarity, count_links=False).where(
        "is_first"
    )
    keys = representatives.select(document_key(col("text_key")).alias("key"))
    keyed = docs.select(
        document_key(text_key()).alias("key"), struct("*").alias("document")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed.withColumn("repeat", row_number).where("repeat = 1")
    return deduplicated.join(keys, "key", "left_semi").select("document.*")


@dataclass(frozen=True)
class _Matrix:
    """The incidence matrix and the tables that map its rows back to documents."""

    similarity: Similarity
    documents: DataFrame
    texts: DataFrame
    members: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: Similarity, merge_twins: bool = True
    ) -> "_Matrix":
        spark = docs.sparkSession
        docs = docs.select(
            col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
        )
        documents = materialize_and_clean_up(
            spark, "screened", lambda: _prefilter_documents(docs, similarity)
        )
        by_text = documents.where("may_link").groupBy("text_key", "n_shingles")
        texts = by_text.agg(
            F.min(_document_sort_key()).alias("first"), count("*").alias("copies")
        )
        texts = materialize(texts.withColumn("row", col("first.row")), "texts")

        hashes = (xxhash64(lit(seed), "n_shingles", "shingles") for seed in range(2))
        dedup_key = array(*hashes) if merge_twins else array("row")
        members = _find_shared_shingles(docs, texts, similarity).withColumn(
            "twin_key", dedup_key
        )
        members = materialize(members, "members")
        rows = members.groupBy("twin_key", "n_shingles").agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("weight"),
            first("shingles").alias("shingles"),
        )
        rows = rows.withColumns({"row": col("first.row"), "n_shared": size("shingles")})
        return cls(similarity, documents, texts, members, materialize(rows, "matrix"))

    def multiply(
        self,
        plan: DataFrame,
        process_tile: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Route rows to block pairs according to ``plan`` and apply ``process_tile`` to each."""
        ratio = self.similarity.ratio
        rows = self.rows.select(
            "row", "first.doc_id", "n_shingles", "weight", "shingles"
        )
        plan, comparison_count = materialize_with_count(plan.distinct(), "meetings")
        routed_rows = lookup_join(plan, rows, ["row"], row_count=comparison_count)
        tiles = routed_rows.groupBy("low_block", "high_block")
        return tiles.applyInArrow(lambda tile: process_tile(tile, ratio), schema)

    def entries(self) -> DataFrame:
        """Return the prefix entries of all rows in the format expected by ``meetings``.

        The overlap of two rows is bounded by the number of shingles remaining in either row,
        starting at their first common column.
        """
        remaining = col("n_shared") - col("place")
        return (
            self._blocks()
            .select("*", posexplode("leading").alias("place", "shingle"))
            .withColumn("largest", self.similarity.largest_partner(remaining))
            .select("shingle", "row", "block", "n_shingles", "largest")
        )

    def _blocks(self) -> DataFrame:
        """Compute each row's ``block`` and the ``leading`` prefix that any match must intersect.

        Rows are sorted by their minimum hash, which similar rows are likely to share.
        """
        config = self.similarity
        max_misses = col("n_shared") - floor(col("n_shingles") * float(config.ratio))
        rows = self.rows.select(
            "row",
            "n_shingles",
            "n_shared",
            array_min("shingles").alias("smallest"),
            F.slice("shingles", 1, max_misses.cast("int") + 1).alias("leading"),
        )
        row_cost = greatest(
            "n_shared", lit(-(-config.block_entries // config.block_rows))
        )
        ordered = (
            Ordered.in_slices(rows, [], ["smallest", "row"])
            .running_sum(end=row_cost)
            .result()
        )
        block = floor((col("end") - row_cost) / config.block_entries)
        return materialize(
            ordered.withColumn("block", block).drop("smallest", "end"), "blocks"
        )


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last, with a unique tiebreaker."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "row")


def _with_shingles(
    df: DataFrame, shingle_size: int, fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and a hash-based sample of its ``shingles``.

    Only shingles in the lowest ``fraction`` of the hash space are kept; all are counted.
    """
    max_hash = min(int(fraction * 2**64), 2**64 - 1)

    def compute_shingles(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = Words.split(texts, SPLIT_ON_WHITESPACE)
        shingles, _, offsets = shingle_counts(
            words.hashes(), words.offsets, shingle_size
        )
        sample_idx = np.flatnonzero(shingles <= max_hash)
        samples = to_list_array(
            shingles[sample_idx].view(np.int64), np.searchsorted(sample_idx, offsets)
        )
        return np.diff(offsets), samples

    added_ddl = "n_shingles BIGINT, shingles ARRAY<BIGINT>"
    return add_columns(df, ["text"], compute_shingles, added_ddl, keep_inputs=False)


def _prefilter_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign row ids and set ``may_link`` to false for documents with too many unique shingles.

    Samples twice the fraction of shingles that a matching row can leave unshared. Rows that pass
    are checked in full later, so the sampling fraction affects only performance.
    """
    fraction = 2 * (1 - similarity.threshold)
    sampled = materialize_with_row_ids(
        _with_shingles(docs, similarity.words, fraction), "first-columns"
    )
    unshared_counts = (
        sampled.select("row", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("unshared"))
    )
    may_link = similarity.may_link(col("n_shingles") - coalesce("unshared", lit(0)))
    return sampled.join(unshared_counts, "row", "left").select(
        "row", "doc_id", "text_key", "n_shingles", may_link.alias("may_link")
    )


def _find_shared_shingles(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the texts that can still match, with their shared ``shingles`` sorted rarest first."""
    key = document_key(col("text_key")).alias("key")
    candidate_keys = texts.select("first.*").select(key, "row")
    prefiltered = apply_bloom_filter(
        docs.select(key, "text"), candidate_keys, "key", texts.count()
    )
    deduplicated = (
        prefiltered.join(candidate_keys, "key").drop("key").dropDuplicates(["row"])
    )
    shingle_sets = materialize(
        _with_shingles(deduplicated, similarity.words), "shingles"
    )
    entries = shingle_sets.select("row", explode("shingles").alias("shingle"))
    doc_freqs = materialize(
        entries.groupBy("shingle").count().where("count > 1"), "holders"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    entries_with_freq = lookup_join(entries, doc_freqs, ["shingle"])
    shared = entries_with_freq.groupBy("row").agg(rarest_first.alias("shingles"))
    return shared.join(texts, "row").where(similarity.may_link(size("shingles")))


def _compute_links(matrix: _Matrix, plan: DataFrame) -> DataFrame:
    """Compute and materialize ``spanning_links`` for the planned comparisons."""
    schema = "row BIGINT, root BIGINT, links BIGINT"
    return materialize(matrix.multiply(plan, spanning_links, schema), "links")


def _find_all_links(matrix: _Matrix) -> DataFrame:
    return _compute_links(matrix, meetings.plan_all_comparisons(matrix.entries()))


def _find_connecting_links(matrix: _Matrix) -> DataFrame:
    """Find enough links to preserve the components, skipping only already connected pairs."""
    regular_entries, hot_entries = meetings.split_hot_columns(
        matrix.entries(), matrix.similarity.block_rows
    )
    plan = meetings.plan_all_comparisons(regular_entries)
    if hot_entries is None:
        return _compute_links(matrix, plan)
    links = _compute_links(
        matrix, plan.union(meetings.plan_anchor_comparisons(hot_entries))
    )
    labelled = hot_entries.join(_label_components(links), "row", "left")
    labelled = materialize(
        labelled.withColumn("label", coalesce("label", "row")), "labelled"
    )
    return links.union(
        _compute_links(matrix, meetings.plan_cross_label_comparisons(labelled))
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each linked ``row``."""
    edges = links.where("row <> root").selectExpr("root AS low_id", "row AS high_id")
    return label_connected_components(edges).withColumnRenamed("member", "row")


def _assign_text_classes(matrix: _Matrix, links: DataFrame) -> DataFrame:
    """Return each prefiltered text's component representative (``first``) and ``n_links``."""
    members_match = matrix.similarity.largest_partner(col("n_shared")) >= col(
        "n_shingles"
    )
    linked = (
        matrix.rows.select(
            "row", "twin_key", "first", "weight", members_match.alias("twins_link")
        )
        .join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
        .where("twins_link OR links > 0")
        .join(_label_components(links), "row", "left")
        .withColumn("label", coalesce("label", "row"))
    )
    linked, row_count = materialize_with_count(linked, "linked")
    representatives = linked.groupBy("label").agg(
        F.min("first").alias("first_of_class")
    )
    components = lookup_join(
        linked.drop("first", "row"), representatives, ["label"], row_count=row_count
    )
    member_components = lookup_join(
        matrix.members.select("text_key", "twin_key"), components, ["twin_key"]
    )
    return matrix.texts.join(member_components, "text_key", "left").selectExpr(
        "text_key",
        "coalesce(first_of_class, first) AS first",
        "IF(twins_link, weight, copies) - 1 + coalesce(links, 0) AS n_links",
    )
