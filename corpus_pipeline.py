"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact, tokenize.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage
except the last returns exactly the ``documents`` columns and drops any others. Nulls pass through,
and empty input produces empty output. See each operator for its handling of unusual texts and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from mutuals.llm import decontamination, jaccard, pieces, quality, secret_scan
from mutuals.llm.queries import fit_quality_ranker
from mutuals.llm.secret_examples import generate_synthetic_findings
from mutuals.llm.tables import read_table
from mutuals.sources.scratch import LoopState

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the corpus labels."""
    return quality.filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS), fit_quality_ranker(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each cluster's lowest id."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` without dropping any documents."""
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    redacted = secret_scan.redact_secrets(
        docs.select(*DOCUMENT_COLUMNS), model, "source"
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by a round-trip decode."""
    return pieces.encode(
        docs.select(*DOCUMENT_COLUMNS), pieces.read_model(), verify=True
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    state = LoopState("corpus")
    for _, stage in STAGES:
        docs, _ = state.save(stage(spark, docs, sf_dir))
    return docs
