"""Test URL rule matching, and validate reputation propagation against a matrix-power PageRank reference."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import rows
from tillhouse.frames import create_small_df
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    RULE_SCHEMA,
    PropagationSettings,
    filter_urls,
    build_host_edges,
    parse_pages,
)

# All hosts in these tests are fictional.
SEED_RULES = [("good.test", "/", "allow"), ("bad.test", "/", "block")]


def pages(spark, records):
    return create_small_df(spark, records, "page_id bigint, url string, html string")


def make_linked_pages(graph):
    return [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="https://{target}/x">x</a>' for target in targets),
        )
        for page_id, (host, targets) in enumerate(graph.items())
    ]


def run_url_filter(spark, records, rules, **propagation_options):
    pages_df = with_conflicting_columns(pages(spark, records))
    return filter_urls(
        pages_df,
        create_small_df(spark, rules, RULE_SCHEMA),
        PropagationSettings(**propagation_options),
    )


def test_longest_matching_rule_takes_precedence(spark, as_if_large):
    cases = [
        (
            "https://A.Example.ORG/en/17?x=/es/",
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("https://a.example.org/en/27#top", "a.example.org", "/en/27", "org/", "allow"),
        ("https://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        # No rule matches an empty path, but this host's only other page is blocked.
        ("https://example.org?next=http://x.com/de/", "example.org", "", None, "block"),
        ("x://com/de/a\nb", "com", "/de/a\nb", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "/", "block"),
    ]
    verdicts_df = run_url_filter(
        spark, [(page_id, case[0], None) for page_id, case in enumerate(cases)], rules
    )
    assert rows(verdicts_df.drop("trust", "distrust")) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    graph = {
        "good.test": ["news.test"],
        "bad.test": ["victim.test"],
        "news.test": ["bad.test"],
        "farm.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
    }
    blocked_df = run_url_filter(spark, make_linked_pages(graph), SEED_RULES).filter(
        "verdict = 'block'"
    )
    assert rows(blocked_df, "host") == [("bad.test",), ("farm.test",), ("feeder.test",)]


def test_scores_match_reference_pagerank(spark, as_if_large):
    rng = Random(4)
    hosts = ["good.test", "bad.test", *(f"h{i}.test" for i in range(40))]
    graph = {host: rng.sample(hosts, rng.randrange(5)) for host in hosts}
    for host in hosts[::3]:
        graph[host] += ["h0.test", "bad.test"]
    adjacency = np.array(
        [
            [target in graph[host] and target != host for target in hosts]
            for host in hosts
        ],
        float,
    )

    def pagerank(matrix, seed):
        transition = 0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return 0.15 * sum(
            np.linalg.matrix_power(transition, power)[seed] for power in range(6)
        )

    actual = np.array(
        rows(
            run_url_filter(spark, make_linked_pages(graph), SEED_RULES, steps=5),
            "page_id",
            "trust",
            "distrust",
        )
    )
    assert actual[:, 1] == pytest.approx(pagerank(adjacency, 0), abs=1e-9)
    assert actual[:, 2] == pytest.approx(pagerank(adjacency.T, 1), abs=1e-9)


def test_only_links_to_other_hosts_are_edges(spark):
    html = """<A class=x HREF = 'HTTP://B.test?q'><a href=//c.test><a href="/d.test"><a href="http://a.test/self">
        <a data-href="http://e.test"><img src="http://f.test"><a href="mailto:x@g.test">"""
    records = [(1, "http://a.test/", "x" * 2_000_000 + html * 2), (2, None, html)]
    assert rows(build_host_edges(parse_pages(pages(spark, records)))) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_handles_duplicate_rows_and_empty_tables(spark):
    assert (
        rows(
            run_url_filter(spark, [(None, "http://a.test/", "")] * 2, []),
            "page_id",
            "verdict",
        )
        == [(None, "allow")] * 2
    )
    assert run_url_filter(spark, [], SEED_RULES).isEmpty()
