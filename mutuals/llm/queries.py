"""Predefined corpus queries that take ``(spark, data_dir)`` and read ``tables.SCHEMAS`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from mutuals.llm import (
    decontamination,
    jaccard,
    nearest,
    pieces,
    quality,
    secret_scan,
    sharding,
    url_filter,
    warc,
)
from mutuals.llm.secret_examples import generate_synthetic_findings
from mutuals.llm.tables import read_table
from mutuals.sources.scratch import new_scratch_path

SHARDS = 24
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)

_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"


def fit_quality_ranker(spark: SparkSession, data_dir: str) -> quality.Ranker:
    """Fit a ranker to the corpus labels, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {_HELD_OUT}")
    return quality.fit_to_labels(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, fit_quality_ranker(spark, data_dir))
    return scored.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", "predicted", "strength"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    assignments = sharding.shard_documents(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, pieces.read_model(), verify=True)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS ARRAY<STRING>))), 256) AS items_sha256",
        "contaminated",
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and the spans of the detected secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    return secret_scan.redact_secrets(docs, model, path_column="source").selectExpr(
        "doc_id",
        "n_candidates",
        "CAST(size(secrets) AS BIGINT) AS n_secrets",
        "secrets",
        "text",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read back their record metadata."""
    archive_path = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, with the matching rule."""
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = spark.range(1).select(
        inline(array(*rule_structs)).alias("host", "path", "verdict")
    )
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at Jaccard >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    clusters = jaccard.similarity_classes(
        docs, jaccard.Similarity(words=4, threshold=0.85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inner-product matches for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", nearest.quantize(col("embedding")).alias("vector")
    )
    return nearest.top_k_join(vectors.where("vec_id % 100 = 0"), vectors, k=10)
