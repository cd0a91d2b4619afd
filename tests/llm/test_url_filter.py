"""Tests that sweep-based URL rule matching agrees with brute-force matching."""

from random import Random

import pytest

from mutuals.llm.url_filter import apply_url_rules
from tests.llm.support import frame_with_conflicting_columns
from tests.support.frames import frame, rows_of, settings

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 7,
}


def test_nested_rules_across_partitions_match_brute_force(spark):
    rng = Random(0)

    def generate_address():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("a/.\U0010ffff", k=rng.randint(0, 5)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(400)]
    rules += [("a", "/" + "a" * length, "allow") for length in range(6)]
    addresses = [generate_address() for _ in range(400)] + [("ab.a", "/aaaaaa")] * 200
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = (
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        )
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, rule, verdict))

    pages = [
        (page_id, f"https://{host}{path}?x")
        for page_id, (host, path) in enumerate(addresses)
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        verdicts_df = apply_url_rules(
            frame_with_conflicting_columns(spark, PAGES, pages),
            frame_with_conflicting_columns(spark, RULES, rules),
            "block",
        )
        assert rows_of(verdicts_df.select("page_id", "rule", "verdict")) == expected


def test_handles_unnormalized_conflicting_and_invalid_rules(spark):
    rules = [
        *[("A.ORG", None, "block"), ("b.org", "/", "allow"), ("b.org", "/", "block")],
        *[
            (None, "/", "block"),
            ("", "", "block"),
            ("c.org", "/", None),
            ("c.org", "/", "maybe"),
        ],
    ]
    pages = [
        (1, "http://x.a.org"),
        (2, "http://b.org/"),
        (3, "http://c.org/"),
        (4, None),
    ]
    verdicts_df = apply_url_rules(
        frame(spark, PAGES, pages), frame(spark, RULES, rules)
    )
    assert rows_of(verdicts_df.select("page_id", "rule", "verdict")) == [
        (1, "a.org", "block"),
        (2, "b.org/", "block"),
        (3, None, "allow"),
        (4, None, "allow"),
    ]


def test_applies_and_validates_default_verdict_when_rules_are_empty(spark):
    pages_df, rules_df = frame(spark, PAGES, [(1, "http://A.org/x#y")]), frame(
        spark, RULES, []
    )
    assert rows_of(apply_url_rules(pages_df, rules_df).drop("url")) == [
        (1, "a.org", "/x", None, "allow")
    ]
    with pytest.raises(ValueError):
        apply_url_rules(pages_df, rules_df, default="maybe")
