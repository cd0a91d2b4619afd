"""Estimate the weight of each demographic rule from reactions to suggestion impressions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from mutuals.functions import score
from mutuals.learning.linear import INTERCEPT, LinearModel
from mutuals.operators.evaluation import reactions
from mutuals.operators.scoring import attach_profiles
from mutuals.sources.scratch import materialize

_MAX_NEWTON_STEPS = 100


def learn_score_weights(
    impressions: DataFrame, profiles: DataFrame, model_path: str
) -> DataFrame:
    """Fit and save an unregularised logistic regression of acceptance on the rule flags.

    There are only 48 flag combinations, and their counts are sufficient statistics for the
    likelihood. A single aggregation therefore replaces one pass over the data per iteration.

    Returns:
        One row per ``term``, with the ``example_count`` where it is true and its ``odds_ratio``.
    """
    spark = impressions.sparkSession
    terms = {**score.rule_flags(), INTERCEPT: lit(True)}
    combinations = materialize(
        attach_profiles(reactions(impressions), profiles)
        .groupBy(*(flag.alias(name) for name, flag in terms.items()))
        .agg(count("*").alias("shown"), count_if("accepted").alias("accepted")),
        "rule-combinations",
    )
    counts = np.array(combinations.collect(), dtype=float).reshape(-1, len(terms) + 2)
    weights = _fit_maximum_likelihood(
        counts[:, :-2], shown=counts[:, -2], accepted=counts[:, -1]
    )
    model = LinearModel(dict(zip(terms, weights.tolist())))
    model.save(spark, model_path)

    example_counts = (
        combinations.unpivot("shown", list(terms), "term", "holds")
        .where("holds")
        .groupBy("term")
        .agg(F.sum("shown").alias("shown"))
    )
    return (
        model.as_table(spark)
        .join(example_counts, "term", "left")
        .selectExpr(
            "term", "coalesce(shown, 0) AS example_count", "exp(weight) AS odds_ratio"
        )
    )


def _fit_maximum_likelihood(
    design: np.ndarray, shown: np.ndarray, accepted: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method. Bounded steps keep weights finite even without a unique optimum."""
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (accepted - shown * probability)
        neg_hessian = (design.T * (shown * probability * (1 - probability))) @ design
        step = np.linalg.lstsq(neg_hessian, gradient, rcond=None)[0]
        step_norm = np.abs(step).max()
        weights += step / max(step_norm, 1)
        if step_norm < 1e-9:
            break
    return weights
