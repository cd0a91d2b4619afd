"""Train a model of suggestion acceptance probability and use it to rank candidates."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    log1p,
    when,
)

from mutuals.functions import score
from mutuals.learning.linear import Features, LinearModel, fit_logistic
from mutuals.operators.candidates import find_enriched_candidates
from mutuals.operators.evaluation import reactions
from mutuals.operators.links import PAIR_KEYS
from mutuals.operators.lists import FriendLists, friend_lists
from mutuals.operators.mutual_friends import with_mutual_count
from mutuals.operators.scoring import attach_user_attributes
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.scratch import materialize, materialize_with_metrics
from mutuals.sources.stored import publish

_FIRST_SLOT, _MIDDLE_SLOT, _LAST_SLOT = 1, 5.5, 10


def pair_features() -> Features:
    """Return the features available before a pair is shown: graph counts and rule flags."""
    count_cols = (
        "mutual_count",
        "user_friend_count",
        "candidate_friend_count",
        "candidate_follower_count",
    )
    return {
        **{f"log_{name}": log1p(coalesce(name, lit(0))) for name in count_cols},
        **score.rule_flags(),
    }


def impression_features() -> Features:
    """Return ``pair_features`` plus the display position."""
    slot = (
        f"least(greatest(coalesce(slot, {_MIDDLE_SLOT}), {_FIRST_SLOT}), {_LAST_SLOT})"
    )
    return {**pair_features(), "slot": expr(slot)}


def _build_user_features(lists: FriendLists, profiles: DataFrame) -> DataFrame:
    """Combine profiles and degrees so that each side of a pair needs only one join."""
    user_features = profiles.select("user_id", *ATTRIBUTES).join(
        lists.degrees(), "user_id", "full"
    )
    return materialize(user_features, "people")


def _build_examples(
    impressions: DataFrame, lists: FriendLists, users: DataFrame
) -> DataFrame:
    labelled = materialize(reactions(impressions), "reactions")
    return attach_user_attributes(with_mutual_count(labelled, lists), users)


def train_and_test(
    impressions: DataFrame,
    links: DataFrame,
    profiles: DataFrame,
    is_test: Column,
    output_path: str,
) -> DataFrame:
    """Train on the reactions not matching ``is_test`` and return predictions for the rest.

    Writes ``model`` and ``metrics`` under the output path; predictions come from the saved model.
    """
    spark = impressions.sparkSession
    lists = friend_lists(links)
    features = impression_features()
    examples, train_metrics = materialize_with_metrics(
        _build_examples(impressions, lists, _build_user_features(lists, profiles)),
        "examples",
        rate=(count_if(~is_test & col("accepted")) + 1) / (count_if(~is_test) + 2),
    )
    fitted = fit_logistic(examples.where(~is_test), features, col("accepted"))
    fitted.save(spark, f"{output_path}/model")

    model = LinearModel.load(spark, f"{output_path}/model")
    predictions = examples.where(is_test).select(
        "showing_id", *PAIR_KEYS, "accepted", model.chance(features).alias("predicted")
    )
    publish(
        _compute_metrics(predictions, train_metrics["rate"]), f"{output_path}/metrics"
    )
    return predictions


def _compute_metrics(predictions: DataFrame, training_rate: float) -> DataFrame:
    def log_loss(probability: Column) -> Column:
        return -avg(log(when(col("accepted"), probability).otherwise(1 - probability)))

    labelled = predictions.selectExpr(
        "predicted AS rawPrediction", "double(accepted) AS label"
    )
    return predictions.agg(
        count("*").alias("examples"),
        lit(BinaryClassificationEvaluator().evaluate(labelled)).alias("area_under_roc"),
        log_loss(col("predicted")).alias("log_loss"),
        log_loss(lit(training_rate)).alias("log_loss_of_training_rate"),
    )


def recommend_by_acceptance(
    impressions: DataFrame,
    links: DataFrame,
    profiles: DataFrame,
    output_path: str,
    n: int | None,
) -> DataFrame:
    """Train on the reactions, then rank all candidates by ``predicted`` acceptance probability.

    Writes ``model`` and ``suggestions`` under the output path.
    """
    lists = friend_lists(links)
    features = pair_features()
    users = _build_user_features(lists, profiles)
    model = fit_logistic(
        _build_examples(impressions, lists, users), features, col("accepted")
    )
    model.save(impressions.sparkSession, f"{output_path}/model")

    predicted = model.chance(features).alias("predicted")
    candidates = find_enriched_candidates(lists, users, by_parts=True)
    scored = candidates.transform(lambda pairs: pairs.select(*PAIR_KEYS, predicted))
    return publish(scored.top(n, "predicted"), f"{output_path}/suggestions")
