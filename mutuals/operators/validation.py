"""Validate the friend and profile files, flagging lines that would fail a run or affect results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when

from mutuals.operators.skew import lookup_join
from mutuals.sources.scratch import materialize
from mutuals.sources.text import parse_friend_lines, parse_profile_lines

FINDINGS = {
    "repeated_user": "line_no > IF(file_name = 'friends', first_friend_line, first_profile_line)",
    "no_friends": "friend_count = 0",
    "self_link": "lists_self",
    "repeated_friend": "distinct_friends < friend_count",
    "no_profile": "first_profile_line IS NULL",
}


def check_lines(friend_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Return one row per ``file_name``, ``line_no`` and ``finding``, with the line's text.

    A malformed line has only the finding 'malformed'; other lines may match several ``FINDINGS``.
    """
    common_cols = ["line_no", "line_text", "user_id", "malformed"]
    friends = parse_friend_lines(friend_lines).selectExpr(
        "'friends' AS file_name",
        *common_cols,
        "size(friends) AS friend_count",
        "size(array_distinct(friends)) AS distinct_friends",
        "array_contains(friends, user_id) AS lists_self",
    )
    profiles = parse_profile_lines(profile_lines).selectExpr(
        "'profiles' AS file_name", *common_cols
    )
    lines = materialize(
        friends.unionByName(profiles, allowMissingColumns=True), "checked-lines"
    )

    well_formed_lines = lines.where("NOT malformed")
    first_lines = well_formed_lines.groupBy("user_id").agg(
        expr("min(line_no) FILTER (WHERE file_name = 'friends') AS first_friend_line"),
        expr(
            "min(line_no) FILTER (WHERE file_name = 'profiles') AS first_profile_line"
        ),
    )
    findings = array(
        *(when(expr(condition), name) for name, condition in FINDINGS.items())
    )
    warnings = (
        lookup_join(well_formed_lines, first_lines, ["user_id"])
        .select("file_name", "line_no", explode(findings).alias("finding"), "line_text")
        .where("finding IS NOT NULL")
    )
    errors = lines.where("malformed").withColumn("finding", lit("malformed"))
    return warnings.union(errors.select(warnings.columns))
