"""Document quality scoring with a Bradley-Terry model.

Each text has a strength that is linear in its features, and one text is preferred to another with
probability ``sigmoid(strength difference)``. The weights minimise the logistic loss on the feature
differences of preference pairs. Preferences only determine strengths up to a constant, so the
rejection threshold is set at a quantile of the strengths of the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from mutuals.llm.batches import add_columns, to_list_array
from mutuals.llm.tables import transform_isolated
from mutuals.llm.text_features import FEATURE_COUNT, text_features
from mutuals.sources.scratch import materialize

# Strengths are quantized and clipped so that their exact histogram has a bounded size.
_STEP, _REACH = 1 / 256, 128
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 50


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry feature weights, plus Platt scaling parameters if fitted to labels."""

    weights: np.ndarray
    slope_and_intercept: tuple[float, float] | None = None

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Return the quantized, clipped strength of each text."""
        raw_strengths = (text_features(texts) * self.weights).sum(axis=1)
        return np.clip(np.round(raw_strengths / _STEP) * _STEP, -_REACH, _REACH)


def fit_to_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000
) -> Ranker:
    """Fit a ranker to at most ``max_pairs`` hash-sampled (``winner_id``, ``loser_id``) pairs.

    Pairs are not deduplicated. Pairs with a null or unknown id are ignored, and if none remain,
    all texts get the same strength.
    """
    id_columns = ["winner_id", "loser_id"]
    pairs = _sample_by_hash(
        preferences.select(*id_columns).dropna(), max_pairs
    ).toArrow()
    ids = pa.table({"doc_id": np.union1d(*pairs.columns)})
    doc_ids, features = _collect_features(docs, docs.sparkSession.createDataFrame(ids))
    pair_ids = np.column_stack(pairs.columns)
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    return Ranker(_fit_bradley_terry(features[winners] - features[losers]))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 5_000,
    pairs_per_doc: int = 8,
) -> Ranker:
    """Fit a ranker to binary ``labels`` (``doc_id``, ``quality``), preferring every 1 to every 0.

    At most ``max_per_label`` documents per class are sampled by hash, and each is paired with the
    other class at least ``pairs_per_doc`` times. Null labels and unknown ids are ignored, labels
    are deduplicated, and an id with both labels belongs to both classes. If either class is
    missing, all weights are zero and no documents will be rejected.
    """
    unique_labels = labels.select("doc_id", "quality").dropna().distinct()
    negatives, positives = (
        _sample_by_hash(unique_labels.where(col("quality") == label), max_per_label)
        for label in (0, 1)
    )
    sample = negatives.union(positives).toArrow()
    doc_ids, features = _collect_features(
        docs, docs.sparkSession.createDataFrame(sample)
    )
    ids, targets = (column.to_numpy() for column in sample.columns)
    losers, winners = (
        features[np.isin(doc_ids, ids[targets == label])] for label in (0, 1)
    )
    if not len(losers) or not len(winners):
        return Ranker(np.zeros(FEATURE_COUNT))

    rng = np.random.default_rng(0)
    pair_count = pairs_per_doc * max(len(losers), len(winners))
    paired_losers, paired_winners = (
        group[rng.permutation(pair_count) % len(group)] for group in (losers, winners)
    )
    weights = _fit_bradley_terry(paired_winners - paired_losers)
    positive_rate = (
        unique_labels.where("quality IN (0, 1)").agg(avg("quality")).first()[0]
    )
    return Ranker(
        weights, _fit_platt_scaling(losers @ weights, winners @ weights, positive_rate)
    )


def with_strength(docs: DataFrame, ranker: Ranker, keep_text: bool = True) -> DataFrame:
    """Add the ``strength`` of each full ``text`` without a shuffle, treating nulls as empty."""
    return add_columns(
        docs,
        ["text"],
        lambda texts: [ranker.strengths(texts)],
        "strength DOUBLE",
        keep_inputs=keep_text,
    )


def strength_threshold(
    strengths: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> float:
    """Return the ``strength`` threshold below which ``reject_share`` of the rows fall.

    The share defaults to the expected fraction of low-quality rows under the ranker's calibration,
    or zero if it is uncalibrated. Ties are never split: the threshold is the midpoint between
    adjacent strengths that comes closest to the requested share.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must lie between 0 and 1, not {reject_share}")
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    levels, counts = (column.to_numpy() for column in histogram.columns)
    if reject_share is None and ranker.slope_and_intercept:
        reject_count = counts @ _sigmoid(
            -np.polyval(ranker.slope_and_intercept, levels)
        )
    else:
        reject_count = (reject_share or 0) * counts.sum()
    split_idx = np.abs(np.concatenate([[0], counts.cumsum()]) - reject_count).argmin()
    return float(
        np.concatenate([[-_REACH - 1], levels, [_REACH + 1]])[
            split_idx : split_idx + 2
        ].mean()
    )


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` (1 = keep) per row.

    The score is the probability of being preferred to a text exactly at the threshold. Null and
    empty texts get the same score, null ids and duplicate rows are scored normally, extra columns
    are ignored, and an empty input returns no rows.
    """
    strengths = with_strength(docs.select("doc_id", "text"), ranker, keep_text=False)
    strengths = materialize(strengths, "strengths")
    threshold = strength_threshold(strengths, ranker, reject_share)
    score = 1 / (1 + exp(threshold - col("strength")))
    return strengths.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def filter_by_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` would keep, with all their columns.

    The texts are scanned twice, which is cheaper than shuffling them to join with their scores.
    """
    strengths = with_strength(docs.select("text"), ranker, keep_text=False)
    threshold = strength_threshold(strengths, ranker, reject_share)

    def filter_by_threshold(df: DataFrame) -> DataFrame:
        return (
            with_strength(df, ranker)
            .where(col("strength") >= threshold)
            .drop("strength")
        )

    return transform_isolated(docs, ["text"], filter_by_threshold)


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(max_rows)


def _collect_features(
    docs: DataFrame, sample_ids: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and features of a bounded document sample, deduplicated by id."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                text_features(texts).ravel(), FEATURE_COUNT * np.arange(len(texts) + 1)
            )
        ]

    texts = docs.select("doc_id", "text").join(
        broadcast(sample_ids), "doc_id", "left_semi"
    )
    features_df = add_columns(
        texts, ["text"], featurize, "features ARRAY<DOUBLE>", keep_inputs=False
    )
    table = (
        features_df.groupBy("doc_id").agg(F.min("features")).toArrow().sort_by("doc_id")
    )
    features = table[1].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), features.reshape(-1, FEATURE_COUNT)


def _fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights to winner-minus-loser feature differences."""
    if not len(differences):
        return np.zeros(FEATURE_COUNT)
    return _fit_logistic(differences, np.full(len(differences), 1 / len(differences)))


def _fit_platt_scaling(
    negatives: np.ndarray, positives: np.ndarray, positive_rate: float
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting both samples to match the class balance of all labels."""
    strengths = np.concatenate([negatives, positives])
    sizes = [len(negatives), len(positives)]
    midpoint = (np.median(negatives) + np.median(positives)) / 2
    inputs = np.column_stack([strengths - midpoint, np.ones(len(strengths))])
    sample_weights = np.repeat(
        [(1 - positive_rate) / len(negatives), positive_rate / len(positives)], sizes
    )
    slope, intercept = _fit_logistic(
        inputs * np.repeat([-1, 1], sizes)[:, None], sample_weights
    )
    return float(slope), float(intercept - slope * midpoint)


def _fit_logistic(features: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
    """Minimise ridge-penalised logistic loss by Newton's method, treating all rows as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -(features @ weights))
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals = _sigmoid(-(features @ weights))
        neg_gradient = (
            sample_weights * residuals
        ) @ features - _RIDGE_PENALTY * weights
        hessian = (
            features.T * (sample_weights * residuals * (1 - residuals))
        ) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), neg_gradient
        )
        if step @ neg_gradient < 1e-12:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights
