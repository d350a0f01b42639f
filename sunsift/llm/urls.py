"""Allow or block web pages using URL rules and the host link graph, in pure Spark SQL."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from sunsift.llm.columns import unique_column_name, with_struct_fields
from sunsift.llm.link_graph import DAMPING, propagate_trust
from sunsift.operators.joins import lookup
from sunsift.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host_edges(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return cross-host edges: ``source``, ``target`` and ``weight`` (number of linking pages).

    Relative links stay on the same host and produce no edge, nor do pages without a host or HTML.
    """
    hosts = regexp_extract_all(col(html).cast("string"), lit(_LINKED_HOST_PATTERN), 1)
    targets = explode(array_distinct(transform(hosts, _lower_ascii)))
    return (
        pages.select(extract_host(url).alias("source"), targets.alias("target"))
        .filter("source != '' AND source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def classify_urls(
    pages: DataFrame,
    edges: DataFrame,
    rules: Sequence[UrlRule],
    *,
    url: str = "url",
    more_seeds: DataFrame | None = None,
    damping: float = DAMPING,
    max_ratio: float = 2.0,
    min_distrust: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    The longest matching rule applies; block rules win ties. The rules also seed the link graph with
    the fractions of each host's pages that they allow and block. They are inlined in the query
    plan, so pass long host lists as ``more_seeds`` (``host``, ``trust``, ``distrust``).

    Scores are scaled to a mean of 1 per host. A page with no matching rule is blocked if its host's
    distrust is at least ``min_distrust`` and over ``max_ratio`` times its trust. A URL that is null
    or lacks ``://`` has an empty host and path, and a page without a host is blocked. Duplicate
    rows are preserved and counted.
    """
    pages_with_rules = with_struct_fields(
        pages.withColumns(
            {"host": extract_host(url), "path": _extract_url_part(url, 2)}
        ),
        _match_longest_rule(rules),
    )
    seeds = materialize(
        pages_with_rules.filter("host != ''")
        .groupBy("host")
        .agg(
            expr(f"avg(int(verdict <=> '{ALLOW}')) AS trust"),
            expr(f"avg(int(verdict <=> '{BLOCK}')) AS distrust"),
        )
    )
    num_hosts = seeds.count()
    join_key = unique_column_name(pages, "host")
    scores_col = unique_column_name(pages, "scores")
    if more_seeds is not None:
        seeds = seeds.union(more_seeds.select(*seeds.columns))
    scores = propagate_trust(edges, seeds, damping=damping).selectExpr(
        f"host AS {join_key}",
        f"struct(trust * {num_hosts} AS trust, distrust * {num_hosts} AS distrust) AS {scores_col}",
    )
    trust, distrust = (
        coalesce(col(scores_col)[name], lit(0.0)) for name in ("trust", "distrust")
    )
    should_block = (col("host") == "") | (
        (distrust >= min_distrust) & (distrust > max_ratio * trust)
    )
    verdict = coalesce("verdict", when(should_block, BLOCK).otherwise(ALLOW))
    return (
        lookup(pages_with_rules, materialize(scores), col("host") == col(join_key))
        .withColumns({"verdict": verdict, "trust": trust, "distrust": distrust})
        .drop(join_key, scores_col)
    )


def extract_host(url: str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(_extract_url_part(url, 1))


def _extract_url_part(url: str, group: int) -> Column:
    return coalesce(
        regexp_extract(col(url).cast("string"), _HOST_AND_PATH_PATTERN, group), lit("")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` for a row's host and path, or null if no rule matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'.")
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
