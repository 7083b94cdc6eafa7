"""Tests for URL filtering on synthetic URLs against a brute-force reference implementation."""

import random

import pytest

from chatgauge.llm import frames, url_filter
from chatgauge.llm.queries import URL_RULES
from chatgauge.llm.url_filter import RULES, apply_url_rules
from tests.llm.corpus import make_df, to_sorted_tuples, with_clashing_columns


def collect_verdicts(spark, urls, rules, **options):
    input_dfs = (make_df(spark, "url STRING", zip(urls)), make_df(spark, RULES, rules))
    result_df = apply_url_rules(*map(with_clashing_columns, input_dfs), **options)
    return to_sorted_tuples(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    )


def reference_verdict(host, path, rules):
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return rule, verdict


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a." * 50_000 + "org"
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "ftp://M.Example.ORG/en/17?x#y",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        (
            "http://É.com/de/http://x.org/",
            "É.com",
            "/de/http://x.org/",
            "com/de/",
            "block",
        ),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        (f"://{long_host}{long_path}", long_host, long_path, "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert collect_verdicts(
        spark, [case[0] for case in cases], URL_RULES
    ) == to_sorted_tuples(cases)


@pytest.mark.parametrize(("prefix_digits", "broadcast_bytes"), [(8, 2**20), (1, -1)])
def test_verdicts_match_reference_with_prefix_collisions_and_broadcast_disabled(
    spark, settings, monkeypatch, prefix_digits, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(url_filter, "_PREFIX_DIGITS", prefix_digits)
    rng = random.Random(0)

    def generate_host_and_path(max_size):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_size)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(max_size + 1)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = {
        f"http://{host}{path}": (host, path)
        for host, path in map(generate_host_and_path, [5] * 1_000)
    }
    expected = (
        (url, *parts, *reference_verdict(*parts, rules)) for url, parts in urls.items()
    )
    assert collect_verdicts(spark, urls, rules) == to_sorted_tuples(expected)


def test_urls_equivalent_under_all_rules_are_evaluated_once(spark, monkeypatch):
    lookup_row_counts = []

    def spy_annotate(df, join_key, lookup_df, columns):
        lookup_row_counts.append(lookup_df.count())
        return frames.annotate(df, join_key, lookup_df, columns)

    monkeypatch.setattr(url_filter, "annotate", spy_annotate)
    urls = [f"http://user{n}.example.org/es/page/{n}" for n in range(500)]
    assert [row[3:] for row in collect_verdicts(spark, urls, URL_RULES)] == [
        ("example.org/es/", "block")
    ] * len(urls)
    assert lookup_row_counts == [1]


def test_handles_edge_case_rules_and_breaks_ties(spark):
    rules = [
        ("A.Net", None, "allow"),
        ("b.net", "/", "allow"),
        ("b.net", "/", "block"),
        ("net", "/xy", "allow"),
        (None, "/", "allow"),
        ("c.net", "/", None),
    ]
    actual = collect_verdicts(
        spark, ["x://a.net", "x://b.net/xy", "x://c.net/"], rules, default="block"
    )
    assert [row[3:] for row in actual] == [
        ("a.net", "allow"),
        ("b.net/", "block"),
        (None, "block"),
    ]


def test_handles_empty_urls_or_rules(spark):
    assert collect_verdicts(spark, [], URL_RULES) == []
    assert collect_verdicts(spark, ["x://a/b"], []) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]
