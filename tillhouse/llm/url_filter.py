"""Rule-based URL filtering that falls back to host trust and distrust scores propagated over the link graph.

Each host is seeded with the fraction of its pages that rules allow or block. Trust propagates from the seeds
along links by personalised PageRank. Distrust propagates the same way along reversed links, since a host
controls its outbound links to bad hosts but not its inbound links from them.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tillhouse.frames import union_all
from tillhouse.functions import ColumnOrName
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import join_dimension
from tillhouse.session import configure_session
from tillhouse.storage import ScratchDirectory, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class PropagationSettings:
    """PageRank parameters and the distrust thresholds for blocking a host."""

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.02
    """Scores are not normalised by graph size: a fully blocked host gets ``1 - damping`` from its seed alone."""
    min_distrust_share: float = 0.75
    """Minimum ``distrust / (trust + distrust)`` required to block a host."""


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Classify the URL of every row in ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, ``verdict``, and the host's
    ``trust`` and ``distrust``. A rule matches URLs on its host and all subdomains by path prefix. The longest
    match wins, with ties going to block rules; rules containing a null are ignored. A URL that
    is null or lacks ``://`` has an empty host and path, is excluded from the graph, and is allowed.
    """
    configure_session(pages.sparkSession)
    with ScratchDirectory(pages.sparkSession) as scratch:
        parsed = scratch.store(parse_pages(pages))
        urls = scratch.store(_with_matching_rule(parsed.drop("targets"), rules))
        reputation = scratch.store(
            compute_host_reputation(
                _compute_seed_mass(urls), build_host_edges(parsed), propagation, scratch
            )
        )
        return materialize(
            urls.join(reputation, "host", "left").select(
                "page_id",
                "host",
                "path",
                "rule",
                coalesce("rule_verdict", "verdict", lit(ALLOW)).alias("verdict"),
                *[null_to_zero(name).alias(name) for name in ("trust", "distrust")],
            )
        )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path`` and the distinct hosts it links to as ``targets``."""
    host, path = (
        coalesce(regexp_extract("url", URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(LINK_PATTERN)), _lower_ascii)
    )
    return pages.select(
        "page_id",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        targets.alias("targets"),
    )


def build_host_edges(parsed: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``target``) edges of the host link graph, excluding self-loops."""
    links = parsed.filter(col("host") != "").select(
        "host", explode("targets").alias("target")
    )
    return links.filter(col("host") != col("target")).distinct()


def compute_host_reputation(
    seeds: DataFrame,
    edges: DataFrame,
    propagation: PropagationSettings,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for each ``host`` reachable from ``seeds`` (host, kind, mass).

    Each iteration propagates only the mass received in the previous one. Mass at dangling nodes is not redistributed.
    """
    forward_edges = edges.select(lit(ALLOW).alias("kind"), "host", "target")
    all_edges = scratch.store(
        forward_edges.union(edges.select(lit(BLOCK), "target", "host"))
    )
    weights = all_edges.groupBy("kind", "host").agg(
        (propagation.damping / count("*")).alias("share")
    )
    weighted_edges = scratch.store(join_dimension(all_edges, weights, ["kind", "host"]))

    deltas = [scratch.store(seeds)]
    for _ in range(propagation.steps):
        contributions = weighted_edges.join(deltas[-1], ["kind", "host"]).groupBy(
            "kind", col("target").alias("host")
        )
        deltas.append(
            scratch.store(
                contributions.agg(F.sum(col("mass") * col("share")).alias("mass"))
            )
        )
        if deltas[-1].isEmpty():
            break

    def score(kind: str) -> Column:
        mass = null_to_zero(F.sum(when(col("kind") == kind, col("mass"))))
        return F.round((1 - propagation.damping) * mass, 12)

    scores = (
        union_all(deltas)
        .groupBy("host")
        .agg(score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"))
    )
    total_score = col("trust") + col("distrust")
    threshold = greatest(
        lit(propagation.min_distrust), propagation.min_distrust_share * total_score
    )
    return scores.withColumn(
        "verdict", when(col("distrust") >= threshold, BLOCK).otherwise(ALLOW)
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``rule_verdict``. Rules are joined once per host, not once per page."""
    rule_name = concat("host", "path")
    entry = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .select(col("host").alias("domain"), entry.alias("entry"))
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*[substring_index("host", ".", -1 - i) for i in range(max_labels)])
    )
    hosts = (
        urls.filter(col("host") != "")
        .select("host")
        .distinct()
        .withColumn("domain", explode(domains))
    )
    rules_by_host = (
        hosts.join(rules, "domain")
        .groupBy("host")
        .agg(collect_set("entry").alias("entries"))
    )
    best_match = array_max(
        F.filter("entries", lambda rule: col("path").startswith(rule["path"]))
    )
    joined = join_dimension(urls, rules_by_host, "host", "left").withColumn(
        "winner", best_match
    )
    return joined.select(*urls.columns, "winner.name", "winner.verdict").toDF(
        *urls.columns, "rule", "rule_verdict"
    )


def _compute_seed_mass(urls: DataFrame) -> DataFrame:
    fractions = [
        avg(col("rule_verdict").eqNullSafe(kind).cast("int")).alias(kind)
        for kind in (ALLOW, BLOCK)
    ]
    return (
        urls.groupBy("host")
        .agg(*fractions)
        .unpivot("host", [ALLOW, BLOCK], "kind", "mass")
        .filter(col("mass") > 0)
    )


def _lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
