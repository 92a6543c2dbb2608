"""Tests for URL filtering rules and host reputation. All hosts are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ridemill.llm.jobs import URL_RULES
from ridemill.llm.reputation import (
    beta_lower_bound,
    estimate_prior_strength,
    with_host_hierarchy,
)
from ridemill.llm.urls import Rule, filter_urls, page_outcomes
from ridemill.operators.frames import literal_frame
from ridemill.schemas import DOUBLE, LONG, STRING, build_schema
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.making import CONFLICTING_COLUMNS, LABELS_SCHEMA, documents

PAGES_SCHEMA = build_schema(page_id=LONG, url=STRING)
OUTCOMES_SCHEMA = build_schema(url=STRING, is_bad=BooleanType())


def test_applies_longest_matching_rule_and_malformed_urls_have_empty_host(spark):
    cases = {
        "x://WWW.Example.com/en/?b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb#/es/": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.NET:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = literal_frame(
        spark, [(n, url) for url in cases for n in (1, 1, None)], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    result_df = filter_urls(
        pages_df, literal_frame(spark, [], OUTCOMES_SCHEMA), URL_RULES
    )
    expected = [(n, *result) for result in cases.values() for n in (1, 1, None)]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize(
    ("exceptions", "verdicts"),
    [
        (
            {"unlucky.good0.org": (1, 1)},
            {
                "http://a.good0.org/": "allow",
                "http://unlucky.good0.org/": "allow",
                "http://new.spam.org/": "block",
                "http://user@a.spam.org.:8080/": "block",
                "http://a.spam.org/kept/": "allow",
                "http://unknown.test/": "allow",
            },
        ),
        (
            {"hacked.good1.org": (3000, 2900), "fine.spam.org": (90, 3)},
            {
                "http://hacked.good1.org/": "block",
                "http://new.good1.org/": "allow",
                "http://fine.spam.org/": "allow",
            },
        ),
    ],
    ids=["hosts like their domain", "hosts that differ"],
)
def test_reputation_combines_host_and_domain_outcomes(spark, exceptions, verdicts):
    host_counts = {
        f"{sub}.good{n}.org": (40, 2 + n % 3) for n in range(12) for sub in "abc"
    }
    host_counts |= {f"{sub}.spam.org": (30, 28) for sub in "abcdefgh"} | exceptions
    outcomes = [
        (f"http://{h}/", n < n_bad)
        for h, (n_pages, n_bad) in host_counts.items()
        for n in range(n_pages)
    ]
    result_df = filter_urls(
        literal_frame(spark, enumerate(verdicts), PAGES_SCHEMA),
        literal_frame(spark, [*outcomes, (None, None)], OUTCOMES_SCHEMA),
        [Rule("allow", "spam.org", "/kept/")],
    )
    assert collect_sorted_rows(result_df.select("page_id", "verdict")) == list(
        enumerate(verdicts.values())
    )


def test_prior_strength_is_recovered_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    means = np.repeat([0.1, 0.3, 0.6], 1000)
    page_counts = rng.integers(1, 60, len(means))
    bad_counts = rng.binomial(page_counts, rng.beta(20 * means, 20 * (1 - means)))
    rows = np.column_stack([means, page_counts, bad_counts]).tolist()
    hosts_df = literal_frame(
        spark, rows, build_schema(parent=DOUBLE, pages=DOUBLE, bad=DOUBLE)
    )
    assert estimate_prior_strength(hosts_df, "parent") == pytest.approx(20, rel=0.12)


def test_lower_bound_matches_beta_quantile(spark):
    shapes = [(a, b) for a in (1.0, 2.5, 9.0, 400.0) for b in (1.0, 3.0, 50.0)]
    shapes_df = literal_frame(spark, shapes, build_schema(a=DOUBLE, b=DOUBLE))
    rng = np.random.default_rng(1)
    expected = [(a, b, np.quantile(rng.beta(a, b, 200_000), 0.05)) for a, b in shapes]
    result_df = shapes_df.select("*", beta_lower_bound(F.col("a"), F.col("b"), 0.95))
    assert_same_rows(result_df, expected, tolerance=0.003)


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("www.shop.uk:80", "shop.uk", "uk"),
        ("192.0.2.7", "192.0.2.7", ""),
        ("localhost", "localhost", "localhost"),
    ]
    hosts_df = literal_frame(
        spark, [row[:1] for row in expected], build_schema(host=STRING)
    )
    assert_same_rows(
        with_host_hierarchy(hosts_df).select("host", "domain", "suffix"), expected
    )


def test_pages_inherit_labels_from_matching_documents(spark):
    articles = ["<p>Fish &amp; <b>chips</b></p>", "rude", "poor", "unlabelled", ""]
    rows = [
        (text, f"<nav>Home</nav><article><h1>Title</h1>{text}</article>x")
        for text in articles
    ]
    pages_df = literal_frame(
        spark, [*rows, (None, None)], build_schema(url=STRING, html=STRING)
    )
    docs_df = documents(
        spark, enumerate(["Fish &\nchips", "rude", "poor", "unlabelled", None])
    )
    labels_df = literal_frame(
        spark, [(0, 1, 0), (1, None, 1), (2, 0, 0), (4, 0, 1)], LABELS_SCHEMA
    )
    expected = [(articles[0], False), ("rude", True), ("poor", True)]
    assert_same_rows(page_outcomes(pages_df, docs_df, labels_df), expected)


def test_handles_empty_input(spark):
    pages_df, outcomes_df = (
        literal_frame(spark, [], schema) for schema in (PAGES_SCHEMA, OUTCOMES_SCHEMA)
    )
    assert filter_urls(pages_df, outcomes_df).collect() == []
