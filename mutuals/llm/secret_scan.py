"""Credential detection and redaction, with a random forest to filter out false positives.

Broad regexes generate candidates. The forest is trained on labelled findings with Spark ML and sent
to the executors as NumPy arrays, so scanning and redacting a corpus requires no shuffle.
"""

from collections.abc import Iterable, Mapping, Set
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, inline, lit

from mutuals.llm.batches import add_columns
from mutuals.llm.secret_features import (
    DICTIONARY,
    Candidate,
    iter_candidates,
    cues,
    describe,
)
from mutuals.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

REDACTED = "[REDACTED]"

_MIN_CUE_COUNT = 5
_SECRETS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, probability: DOUBLE>>"


@dataclass(frozen=True)
class SecretModel:
    """A trained classifier: cue log-odds, the dictionary, and all tree nodes in columnar form."""

    odds: Mapping[str, float]
    dictionary: Set[str]
    nodes: Mapping[str, np.ndarray]

    def probabilities(self, candidates: list[Candidate]) -> np.ndarray:
        """Return the probability that each candidate is a secret, averaged over all trees."""
        features = np.array(
            [
                describe(candidate, self.odds, self.dictionary)
                for candidate in candidates
            ]
        )
        nodes = self.nodes
        row_idx = np.arange(len(candidates))[:, None]
        roots = np.flatnonzero(nodes["id"] == 0)
        node_idx = np.tile(roots, (len(candidates), 1))
        while (is_internal := nodes["left"][node_idx] >= 0).any():
            goes_left = (
                features[row_idx, nodes["feature"][node_idx]]
                <= nodes["threshold"][node_idx]
            )
            child = np.where(
                goes_left, nodes["left"][node_idx], nodes["right"][node_idx]
            )
            node_idx = np.where(is_internal, roots + child, node_idx)
        return nodes["secret_share"][node_idx].mean(axis=1)


def train_secret_model(
    findings: DataFrame,
    dictionary: Set[str] = DICTIONARY,
    num_trees: int = 24,
    max_depth: int = 12,
    max_cues: int = 50_000,
) -> SecretModel:
    """Train on all findings: ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    The ``max_cues`` most frequent context and path tokens get log-odds; others default to zero.
    Findings with a null candidate or label are dropped, other nulls become empty strings, and
    duplicates are kept. Raises ``ValueError`` unless both classes are present.
    """
    labelled = findings.dropna(subset=["candidate", "is_secret"]).select(
        *Candidate._fields,
        col("is_secret").cast("boolean").cast("double").alias("label"),
    )
    labelled, metrics = materialize_with_metrics(
        labelled.fillna(""), "findings", share=avg("label")
    )
    if metrics["share"] in (None, 0, 1):
        raise ValueError(
            "Training needs both real secrets and false alarms among the findings"
        )
    log_odds = _compute_cue_log_odds(labelled, max_cues)

    def featurize(*columns: pa.Array) -> list[list]:
        return [
            [
                describe(candidate, log_odds, dictionary)
                for candidate in _columns_to_candidates(columns)
            ]
        ]

    features_df = add_columns(
        labelled, Candidate._fields, featurize, "features ARRAY<DOUBLE>"
    )
    train_df = materialize(features_df.select("label", "features"), "examples")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    ).fit(train_df.withColumn("features", array_to_vector("features")))

    model_path = new_scratch_path(findings.sparkSession, "forest")
    forest.save(model_path)
    model_df = findings.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = model_df.selectExpr(
        "treeID AS tree",
        "id",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5) "
        "AS secret_share",
    )
    nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    return SecretModel(log_odds, frozenset(dictionary), columns)


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate for labelling: ``doc_id``, ``start``, ``end`` and context."""

    def extract_batch(texts: pa.Array, paths: pa.Array) -> list[list]:
        matches_by_doc = _extract_candidates(texts.to_pylist(), paths)
        return [
            [
                [(start, end, *candidate) for start, end, candidate in matches]
                for matches in matches_by_doc
            ]
        ]

    fields = ", ".join(f"{name}: STRING" for name in Candidate._fields)
    added_schema = f"found ARRAY<STRUCT<start: INT, end: INT, {fields}>>"
    path = col(path_column) if path_column else lit("")
    texts = docs.select("doc_id", "text", path.alias("path"))
    candidates_df = add_columns(
        texts, ["text", "path"], extract_batch, added_schema, keep_inputs=False
    )
    return candidates_df.select("doc_id", inline("found"))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTED``, and add ``n_candidates`` and ``secrets``.

    A secret is a candidate whose probability is at least ``threshold``. Its zero-based ``start``
    and exclusive ``end`` are character offsets into the original text. Texts are scanned in full;
    null or empty texts are unchanged and have no candidates, and a null path is treated as empty.
    Rows are scanned independently, and other columns are kept unless an added column has the same
    name. Overlapping secrets are merged, keeping the highest probability.
    """

    def redact_batch(
        texts: pa.Array, paths: pa.Array | None = None
    ) -> tuple[list, list, list]:
        raw_texts = texts.to_pylist()
        matches_by_doc = _extract_candidates(raw_texts, paths)
        scores = iter(
            model.probabilities([candidate for *_, candidate in chain(*matches_by_doc)])
        )
        scored_spans = (
            [(start, end, next(scores)) for start, end, _ in matches]
            for matches in matches_by_doc
        )
        secrets = [
            _merge_spans(span for span in spans if span[2] >= threshold)
            for spans in scored_spans
        ]
        return (
            list(map(_redact_text, raw_texts, secrets)),
            list(map(len, matches_by_doc)),
            secrets,
        )

    added_schema = f"text STRING, n_candidates BIGINT, secrets {_SECRETS_SCHEMA}"
    return add_columns(
        docs,
        ["text", path_column] if path_column else ["text"],
        redact_batch,
        added_schema,
    )


def _extract_candidates(
    texts: list, paths: pa.Array | None
) -> list[list[tuple[int, int, Candidate]]]:
    doc_paths = (
        repeat("")
        if paths is None
        else paths.cast(pa.string()).fill_null("").to_pylist()
    )
    return [
        list(iter_candidates(text or "", path)) for text, path in zip(texts, doc_paths)
    ]


def _columns_to_candidates(columns: tuple[pa.Array, ...]) -> list[Candidate]:
    return list(map(Candidate, *(column.to_pylist() for column in columns)))


def _merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    merged = []
    for start, end, probability in spans:
        if merged and start < merged[-1][1]:
            start, prev_end, prev_probability = merged.pop()
            end = max(end, prev_end)
            probability = max(probability, prev_probability)
        merged.append((start, end, probability))
    return merged


def _redact_text(text: str | None, secrets: list[tuple]) -> str | None:
    if not secrets:
        return text
    starts, ends, _ = zip(*secrets)
    return REDACTED.join(
        text[end:start] for end, start in zip((0, *ends), (*starts, None))
    )


def _compute_cue_log_odds(labelled: DataFrame, max_cues: int) -> dict[str, float]:
    def extract_cues(*columns: pa.Array) -> list[list]:
        return [
            [
                list(set(chain(*cues(candidate))))
                for candidate in _columns_to_candidates(columns)
            ]
        ]

    cue_counts = (
        add_columns(labelled, Candidate._fields, extract_cues, "cues ARRAY<STRING>")
        .select("label", explode("cues").alias("cue"))
        .groupBy("cue")
        .agg(count("*").alias("sightings"), F.sum("label").alias("secrets"))
        .where(col("sightings") >= _MIN_CUE_COUNT)
    )
    top_cues = cue_counts.orderBy(desc("sightings"), "cue").limit(max_cues)
    log_odds = top_cues.selectExpr(
        "cue", "ln((secrets + 1) / (sightings - secrets + 1))"
    )
    return dict(log_odds.collect())
