"""Allowing and blocking URLs by host and path rules, with a sort-merge range join.

Written backwards, a host is a prefix of all its subdomains, and the keys that begin with a prefix
form one interval of the sort order. Two such intervals are nested or apart, so a sweep over their
sorted ends keeps the active ones as a stack. URLs are merged into the same order and read the
stack where they fall. One sweep finds the ruled hosts above each URL, and a second the longest rule
path under each of those. Rules are never broadcast, and everything is a built-in function.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    first,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from mutuals.llm.tables import materialize_with_row_ids
from mutuals.operators.ordered import Ordered
from mutuals.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UTF8_UPPER_BOUND = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, the winning ``rule`` and ``verdict`` of each row.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path goes on up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains if the URL's path
    starts with its own. The longest rule wins, then the longer host, then a block. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``. A null rule path is empty and
    fits any path. Rules without a host, or with a verdict other than allow or block, are ignored.

    Rows with null or repeated ids are judged one by one, and URLs are used whole. Further columns
    are ignored, and no pages give no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = pages.select(
        "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = materialize_with_row_ids(urls.select(struct("*").alias("page")), "urls")
    stacks = _build_interval_stacks(_build_rule_intervals(rules))

    under_hosts = _lookup_stacks(
        urls.withColumn("key", _host_key(col("page.host"))), stacks
    )
    probes = under_hosts.select("row", "page", explode_outer("stack").alias("above"))
    probes = probes.withColumn("key", _path_key(col("above.host"), col("page.path")))
    innermost = try_element_at("stack", lit(-1))
    judged = (
        _lookup_stacks(materialize(probes.drop("above"), "path-probes"), stacks)
        .groupBy("row")
        .agg(first("page").alias("page"), F.max(innermost).alias("winner"))
    )
    return judged.select(
        "page.*",
        concat("winner.host", "winner.path").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """``.org.example.www.`` for ``www.example.org``; the last dot keeps whole labels apart."""
    return concat(lit("."), array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host: Column, path: Column) -> Column:
    """A host's key and a path, in a part of the order that no key of a bare host reaches."""
    return concat(lit("/"), _host_key(host), lit("/"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """One ``prefix`` and stack ``entry`` per ruled host and per rule. The greater entry wins."""
    usable = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    entry = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        host.alias("host"),
        path.alias("path"),
    )
    prefixes = array(_host_key(host), _path_key(host, path)).cast("array<binary>")
    both = usable.select(explode(prefixes).alias("prefix"), entry.alias("entry"))
    return both.groupBy("prefix").agg(F.max("entry").alias("entry"))


def _build_interval_stacks(intervals: DataFrame) -> DataFrame:
    """The ``stack`` of open intervals, outermost first, from each ``key`` at which it changes.

    A running sum of pushes and pops gives the depth, and each level holds its latest push.
    """
    push = struct(col("prefix").alias("key"), lit(1).alias("step"))
    pop = struct(
        concat("prefix", lit(_UTF8_UPPER_BOUND)).alias("key"), lit(-1).alias("step")
    )
    ends = Ordered.in_slices(
        intervals.select(inline(array(push, pop)), "entry"), [], ["key"]
    )
    ends, measured = ends.running_sum(depth=col("step")).stored(deepest=F.max("depth"))

    pushed = {
        f"level_{level}": when(
            (col("step") == 1) & (col("depth") == level), col("entry")
        )
        for level in range(1, (measured["deepest"] or 1) + 1)
    }
    levels = array(*(coalesce(own, name) for name, own in pushed.items()))
    stack = F.slice(levels, 1, col("depth").cast("int")).alias("stack")
    return materialize(ends.previous(**pushed).result().select("key", stack), "stacks")


def _lookup_stacks(probes: DataFrame, stacks: DataFrame) -> DataFrame:
    """Give each probe the ``stack`` at its ``key``. A frequent key is spread over many slices."""
    keyed = probes.withColumn("key", col("key").cast("binary"))
    merged = keyed.unionByName(stacks, allowMissingColumns=True)
    swept = Ordered.in_slices(merged, [], ["key", asc_nulls_first("row")])
    return swept.previous(stack=col("stack")).result().where("row IS NOT NULL")
