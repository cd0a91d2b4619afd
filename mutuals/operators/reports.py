"""Data quality, degree, recommendation coverage and homophily reports for the link table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    try_add,
    try_divide,
)

from mutuals.functions import score
from mutuals.functions.labels import ALL_USERS, age_band, city_label
from mutuals.operators.candidates import count_candidates
from mutuals.operators.links import (
    LINK_KEYS,
    as_pairs,
    to_bidirectional_links,
    two_way_ties,
    filter_valid_links,
)
from mutuals.operators.lists import friend_lists
from mutuals.operators.scoring import attach_profiles
from mutuals.sources.dataset import ATTRIBUTES
from mutuals.sources.scratch import materialize, materialize_with_metrics

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def _sum_columns(*names: str) -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def graph_quality(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row counting invalid, duplicate and one-way links, and users with missing data."""
    pair_counts = materialize(
        links.groupBy(
            least(*LINK_KEYS).alias("low_id"), greatest(*LINK_KEYS).alias("high_id")
        ).agg(
            count("*").alias("copies"),
            expr("count_if(user_id = friend_id) AS loops"),
            expr("count_if(user_id < friend_id) AS upward"),
            expr("count_if(user_id > friend_id) AS downward"),
        ),
        "couples",
    )
    pair_metrics = pair_counts.selectExpr(
        "copies AS total_rows",
        "copies - loops - upward - downward AS null_rows",
        "loops AS self_link_rows",
        "least(upward, 1) + least(downward, 1) AS edge_count",
        "greatest(upward - 1, 0) + greatest(downward - 1, 0) AS repeated_rows",
        "int((upward > 0) <> (downward > 0)) AS one_way_edges",
    )
    endpoints = "array(struct(low_id id, upward > 0 lists), struct(high_id id, downward > 0 lists))"
    user_metrics = (
        pair_counts.where("low_id <> high_id")
        .selectExpr(f"inline({endpoints}) AS (person, lists)")
        .groupBy("person")
        .agg(bool_or("lists").alias("lists"))
        .join(
            profiles.selectExpr("user_id AS profiled"),
            expr("person = profiled"),
            "full",
        )
        .selectExpr(
            "int(person IS NOT NULL) AS people",
            "int(NOT lists) AS people_without_list",
            "int(profiled IS NULL) AS people_without_profile",
            "int(person IS NULL) AS profiles_without_edges",
        )
    )
    metrics = pair_metrics.unionByName(user_metrics, allowMissingColumns=True)
    return metrics.agg(*_sum_columns(*metrics.columns))


def degrees_and_path_load(links: DataFrame) -> DataFrame:
    """Count each user's friends and followers, and the two-hop paths through and from them."""
    lists = friend_lists(links)
    degrees, metrics = materialize_with_metrics(
        lists.degrees().withColumn(
            "paths_through", expr("friend_count * follower_count")
        ),
        "degrees",
        paths=F.sum("paths_through"),
    )
    two_way_links = to_bidirectional_links(two_way_ties(links)).selectExpr(
        "user_id", "1 AS two_way_count"
    )
    outgoing_paths = lists.fetch(degrees).selectExpr(
        "user_id", "friend_count AS paths_from"
    )
    user_totals = (
        two_way_links.unionByName(outgoing_paths, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*_sum_columns("two_way_count", "paths_from"))
    )
    return degrees.join(user_totals, "user_id", "left").selectExpr(
        "user_id",
        "friend_count",
        "follower_count",
        "coalesce(two_way_count, 0) AS two_way_count",
        "paths_through",
        "coalesce(paths_from, 0) AS paths_from",
        f"paths_through / {metrics['paths'] or 1} AS path_share",
    )


def degree_quantiles(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute approximate quantiles of friend list size, per city and overall."""
    degrees = (
        filter_valid_links(links)
        .distinct()
        .groupBy("user_id")
        .agg(count("*").alias("size"))
    )
    quantiles = percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        degrees.join(profiles, "user_id", "left")
        .select(city_label(col("city")).alias("city_label"), "size")
        .rollup("city_label")
        .agg(
            count("*").alias("user_count"),
            F.max("size").alias("max_friends"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .fillna(ALL_USERS, ["city_label"])
    )


def coverage(links: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Report top-``n`` recommendation coverage by city and age band, with subtotals."""
    return (
        profiles.join(count_candidates(friend_lists(links), n), "user_id", "left")
        .select(
            city_label(col("city")).alias("city_label"),
            age_band(col("age")).alias("age_band"),
            expr("coalesce(candidate_count, 0) AS size"),
        )
        .cube("city_label", "age_band")
        .agg(
            count("*").alias("user_count"),
            expr("count_if(size = 0) AS users_with_none"),
            expr(f"count_if(size = {n}) AS users_with_full_list"),
            avg("size").alias("mean_list_size"),
        )
        .fillna(ALL_USERS, ["city_label", "age_band"])
    )


def homophily(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each scoring rule's lift: its match rate among friends relative to random pairs."""
    all_rules = links.sparkSession.range(1).select(
        explode(lit(list(ATTRIBUTES))).alias("rule_name")
    )
    return (
        all_rules.unionByName(
            _count_matching_edges(links, profiles), allowMissingColumns=True
        )
        .unionByName(_count_matching_pairs(profiles), allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            *_sum_columns("known_edges", "matching_edges", "people", "matching_couples")
        )
        .selectExpr(
            "rule_name",
            "known_edges",
            "matching_edges",
            "try_divide(matching_edges, known_edges) AS edge_share",
            "try_divide(double(matching_couples), double(people) * (people - 1)) AS random_share",
        )
        .withColumn("lift", try_divide("edge_share", "random_share"))
    )


def _count_matching_edges(links: DataFrame, profiles: DataFrame) -> DataFrame:
    flags = score.rule_flags()
    rules = {
        "gender": flags["same_gender"],
        "age": flags["age_gap_under_5"],
        "city": flags["same_city"],
        "education": flags["both_educated"],
    }
    counts = [
        struct(
            lit(name).alias("rule_name"),
            expr(f"count(user_{name}, candidate_{name})").alias("known_edges"),
            count_if(condition).alias("matching_edges"),
        )
        for name, condition in rules.items()
    ]
    edges = attach_profiles(as_pairs(filter_valid_links(links).distinct()), profiles)
    return edges.agg(array(*counts).alias("counts")).select(inline("counts"))


def _count_matching_pairs(profiles: DataFrame) -> DataFrame:
    """Count the ordered user pairs that match each rule, using histograms to avoid a cross join.

    Each value's user count is added to the partner count of every value it matches: nearby ages
    for age, and only the same value for other attributes.
    """
    histogram = (
        profiles.unpivot([], list(ATTRIBUTES), "rule_name", "value")
        .dropna()
        .groupBy("rule_name", "value")
        .agg(count("*").alias("people"))
    )
    max_offset = f"IF(rule_name = 'age', {score.CLOSE_AGE_GAP - 1}, 0)"
    can_match = f"rule_name <> 'education' OR value = {score.HIGHER_EDUCATION}"
    return (
        histogram.withColumn(
            "offset", expr(f"explode(sequence(-{max_offset}, {max_offset}))")
        )
        .groupBy("rule_name", try_add("value", "offset").alias("value"))
        .agg(
            expr("sum(people) FILTER (WHERE offset = 0) AS people"),
            expr("CAST(sum(people) - 1 AS DECIMAL(18, 0)) AS partners"),
        )
        .selectExpr(
            "rule_name",
            "people",
            f"IF({can_match}, people * partners, 0) AS matching_couples",
        )
    )
