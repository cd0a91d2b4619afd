"""Parsing and formatting of friend, profile and result lines.

friend line    41 57, 63, 88      user id, then friend ids
profile line   41 1, 37, 12, 0    user id, then gender, age, city and education
result line    41 57              user id and candidate id, plus ", 0.7" if scored
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    get,
    split,
    substring_index,
    when,
)

# Quantifiers are possessive so that the JVM matches lines of any length without recursing.
_PADDING = r"[ \t]*+"
_INTEGER = r"[+-]?[0-9]++"
_FIELD = _PADDING + _INTEGER + _PADDING

BLANK_LINE = rf"\A{_PADDING}\z"
FRIEND_LINE = rf"\A{_INTEGER}(?: (?:{_FIELD}(?:,{_FIELD})*+|{_PADDING}))?\z"
PROFILE_LINE = rf"\A{_INTEGER} {_FIELD}(?:,{_FIELD}){{3}}(?:,|\z)"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return text.rlike(BLANK_LINE)


def parse_leading_id(line: Column) -> Column:
    """Parse the id before the first space, returning null if it is not a 64-bit integer."""
    return substring_index(line, " ", 1).try_cast("bigint")


def parse_number_list(line: Column) -> Column:
    """Parse the comma-separated fields after the id as 64-bit integers; invalid fields become null."""
    tail = get(split(line, " ", 2), 1)
    fields = when(~is_blank(tail), split(tail, ",")).otherwise(array())
    return fields.try_cast("array<bigint>")


def format_line(user_id: Column, numbers: Column) -> Column:
    """Format an id and an array of numbers as a friend or profile line."""
    return concat_ws(" ", user_id, array_join(numbers.cast("array<string>"), ", "))


def result_line(user_id: Column, candidate_id: Column, probability: Column) -> Column:
    """Format a result line, omitting the score if ``probability`` is null."""
    return concat_ws(
        ", ", concat_ws(" ", user_id, candidate_id), probability.cast("string")
    )
