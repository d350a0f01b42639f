"""Tests for URL rules and the link graph fallback. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from sunsift.llm.link_graph import propagate_trust
from sunsift.llm.urls import ALLOW, BLOCK, UrlRule, extract_host_edges, classify_urls
from tests.llm.support import assert_extra_columns_preserved, table, with_extra_columns
from tests.support import get_executed_plan, collect_sorted_rows

PAGES_SCHEMA = "url string, html string"
EDGES_SCHEMA = "source string, target string, weight long"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def make_page(host, *linked_hosts):
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/">a</a>' for target in linked_hosts
    )


def exact_pagerank(weights, restart, damping):
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(restart)) - damping * transition_matrix.T, restart
    )
    return scores / scores.sum()


def test_trust_and_distrust_converge_to_exact_pagerank(spark):
    rng, num_hosts = random.Random(0), 25
    edges = [
        (rng.randrange(20), rng.randrange(num_hosts), rng.randint(1, 9))
        for _ in range(90)
    ]
    weights = np.zeros((num_hosts, num_hosts))
    restarts = np.zeros((2, num_hosts))
    for source, target, weight in edges:
        weights[source, target] += weight * (source != target)
    restarts[0, [1, 2]], restarts[1, 22] = (3, 1), 5
    seeds = [
        ("1", 2.0, None),
        ("1", 1.0, 0.0),
        ("2", 1.0, -1.0),
        ("22", 0.0, 5.0),
        (None, 9.0, 9.0),
    ]
    invalid_edges = [(None, "1", 1), ("1", None, 1), ("1", "2", None), ("1", "2", -3)]

    host_edges = [
        (str(source), str(target), weight) for source, target, weight in edges
    ]
    actual = np.zeros((2, num_hosts))
    for host, *scores in propagate_trust(
        table(spark, host_edges + invalid_edges, EDGES_SCHEMA),
        table(spark, seeds, SEEDS_SCHEMA),
        tolerance=1e-5,
    ).collect():
        actual[:, int(host)] = scores
    assert actual[0] == pytest.approx(
        exact_pagerank(weights, restarts[0], 0.85), abs=1e-4
    )
    assert actual[1] == pytest.approx(
        exact_pagerank(weights.T, restarts[1], 0.85), abs=1e-4
    )


def test_distrust_propagates_only_to_hosts_linking_to_blocked_hosts(spark):
    pages_df = table(
        spark,
        [
            make_page("good.test", "cited.test"),
            make_page("bad.test", "victim.test"),
            make_page("farm.test", "bad.test", "good.test"),
            make_page("feeder.test", "farm.test"),
            make_page("cited.test", "bad.test"),
            make_page("victim.test"),
            make_page("alone.test"),
        ],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df,
        extract_host_edges(pages_df),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")],
    )
    assert collect_sorted_rows(
        classified_df.filter("verdict = 'block'"), "host", "rule"
    ) == [("bad.test", "bad.test/"), ("farm.test", None), ("feeder.test", None)]
    assert classified_df.filter("verdict = 'allow'").count() == 4
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_applies_longest_matching_rule_and_classifies_every_row(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "site.test", "/en/"),
        UrlRule(ALLOW, "www.site.test", "/en/"),
        UrlRule(ALLOW, "tie.example"),
        UrlRule(BLOCK, "tie.example"),
    ]
    cases = [
        (
            "HTTP://A.Site.TEST/en/x?q=/#f",
            "a.site.test",
            "/en/x",
            "site.test/en/",
            BLOCK,
        ),
        (
            "http://www.site.test/en/",
            "www.site.test",
            "/en/",
            "www.site.test/en/",
            ALLOW,
        ),
        ("http://site.test/EN/", "site.test", "/EN/", "test/", ALLOW),
        ("http://mysite.test/en/", "mysite.test", "/en/", "test/", ALLOW),
        ("http://É.test?u=http://b/c", "É.test", "", None, ALLOW),
        ("http://tie.example/", "tie.example", "/", "tie.example/", BLOCK),
        ("site.test/en/", "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
    ] * 2
    extra_columns = ("_host", "_scores", "walk", "a.b")
    pages_df = with_extra_columns(
        table(spark, [(case[0], None) for case in cases], PAGES_SCHEMA),
        *extra_columns,
        "verdict",
    )
    classified_df = classify_urls(pages_df, extract_host_edges(pages_df), rules)
    assert collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sorted(cases, key=lambda case: (case[0] is not None, case[0] or ""))
    assert_extra_columns_preserved(classified_df, *extra_columns)


def test_edge_weights_count_pages_linking_to_external_hosts(spark):
    html = (
        """<A class=x HREF='HTTP://B.test/a'><a\nhref = "//b.test"><a href=https://c.test?x>"""
        """<a href="/b"><a href="http://a.test/"><a href="mailto:x@d.test"><abbr href="//e.test">"""
    )
    long_page = "<a <p>" * 200_000 + '<a href="//b.test">'
    pages = [
        ("http://a.test/1", html),
        ("http://a.test/2", long_page),
        (None, html),
        ("x://a", None),
    ]
    assert collect_sorted_rows(
        extract_host_edges(table(spark, pages, PAGES_SCHEMA))
    ) == [("a.test", "b.test", 2), ("a.test", "c.test", 1)]


def test_classifies_from_seed_hosts_without_rules(spark):
    pages_df = table(
        spark, [make_page("a.test", "listed.test"), make_page("b.test")], PAGES_SCHEMA
    )
    seeds_df = table(spark, [("listed.test", 0.0, 1.0)], SEEDS_SCHEMA)
    classified_df = classify_urls(
        pages_df, extract_host_edges(pages_df), [], more_seeds=seeds_df, damping=0.4
    )
    assert collect_sorted_rows(classified_df, "host", "verdict") == [
        ("a.test", BLOCK),
        ("b.test", ALLOW),
    ]


def test_handles_empty_input_and_empty_rules(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    single_page_df = table(spark, [make_page("a.test", "b.test")], PAGES_SCHEMA)
    assert (
        classify_urls(
            empty_df, extract_host_edges(empty_df), [UrlRule(BLOCK, "test")]
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        classify_urls(single_page_df, extract_host_edges(single_page_df), []),
        "verdict",
        "trust",
    ) == [(ALLOW, 0)]
