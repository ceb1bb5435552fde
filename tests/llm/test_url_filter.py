"""Tests for URL filter rules and the URL classifier. All URLs are fictional."""

import random

import pytest

from lowmark.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.support import (
    assert_no_python_or_cross_join,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.frames import make_df, collect_sorted_tuples

LABELLED_URL_SCHEMA = {"url": "string", "blocked": "boolean"}
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "a.example.net", "/en/x"),
]
LONG_PATH = "/" + "語x" * 100_000

# Each URL with its expected host, path, matching rule and verdict.
CASES = [
    (
        "http://WWW.Example.NET/en/a?q=/#f",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("x://a.example.net/en/xy", "a.example.net", "/en/xy", "a.example.net/en/x", BLOCK),
    ("://net/", "net", "/", "net/", BLOCK),
    ("http://example.net?next=http://net/", "example.net", "", None, ALLOW),
    ("http://É.internet/a\nb#c", "É.internet", "/a\nb", None, ALLOW),
    ("http://net:80/", "net:80", "/", None, ALLOW),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    *[(None, "", "", None, ALLOW)] * 2,
]


def test_longest_matching_rule_wins_and_untrained_model_allows(spark):
    model = fit_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, [("http://a.org/", None)])
    )
    pages_df = make_df(
        spark, {"url": "string", "host": "int", "rule": "int"}, [c[:1] for c in CASES]
    )
    classified_df = classify_urls(with_conflicting_columns(pages_df), RULES, model)
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )
    assert_no_python_or_cross_join(classified_df)
    assert "Exchange" not in get_physical_plan(classified_df)
    assert classify_urls(pages_df.limit(0), [], model).isEmpty()


def test_model_generalises_to_unseen_hosts(spark):
    rng, rows = random.Random(1), [(None, False)]
    for _ in range(700):
        topic = rng.choice(["casino", "pills", "garden", "news", "", "", ""])
        page = rng.choice(["about", "casino", "index", "shop", "warez"])
        url = (
            f"https://{random_text(rng, 1)}{topic}.example/{page}/{rng.randrange(999)}"
        )
        rows.append((url, topic in ("casino", "pills") or page == "warez"))
    model = fit_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, rows[:500]), buckets=4096, max_rows=450
    )
    results = collect_sorted_tuples(
        classify_urls(make_df(spark, LABELLED_URL_SCHEMA, rows[500:]), [], model),
        "blocked",
        "verdict",
    )
    assert sum(
        blocked == (verdict == BLOCK) for blocked, verdict in results
    ) > 0.97 * len(results)


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "net")
