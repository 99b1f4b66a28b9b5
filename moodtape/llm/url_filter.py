"""Allowing and blocking URLs by explicit rules and by the reputation of their hosts, in native expressions only.

A host's rate of bad pages has a beta prior centred on that of its registered domain, whose own prior is
centred on that of its suffix, and that on the rate of all pages. How much each prior weighs is estimated
from how much siblings differ (empirical Bayes). A host with few labels is thus judged by its relatives.
"""

import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cosh,
    count,
    count_if,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    reduce,
    regexp_extract,
    regexp_replace,
    sequence,
    sinh,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from moodtape.llm.tasks import ScratchStore, workspace
from moodtape.operators.skew import lookup_join
from moodtape.session import materialize

log = logging.getLogger(__name__)

# Common public suffixes of more than one label. Pass the whole Public Suffix List where it is at hand.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# The weight of a prior, in pages: where no siblings can be compared, at least, and at most.
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0

# A posterior is credited with at least this many bad and good pages, so that none is ever a certainty.
_LEAST_BAD, _LEAST_GOOD = 1e-6, 0.25

# A posterior is summed over this many cells on either side of its peak, which widen at this rate.
_CELLS, _WIDENING = 56, 0.125

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Fits a host and its subdomains, where the path starts with the rule's."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def read_compound_suffixes(path: str) -> list[str]:
    """The compound suffixes in a file of the Public Suffix List's format. Wildcards and exceptions are left out."""
    rules = (
        line.split()[0].lower()
        for line in Path(path).read_text(encoding="utf-8").splitlines()
        if line.strip()
    )
    return sorted(
        {
            rule
            for rule in rules
            if "." in rule and not rule.startswith(("//", "*", "!"))
        }
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` for every row.

    ``outcomes`` has the ``url`` of labelled pages and whether each is ``bad``; null labels are ignored
    and repeated ones count. The longest rule that fits decides, the first listed on a tie. Without one, a
    page is blocked if its host's posterior rate of bad pages is above ``max_bad_rate`` with the given
    ``confidence``, that is, if its ``beta_lower_bound`` is. Without any labels only rules block.

    A URL that is null or lacks ``://`` has an empty host and path, and that host is judged like any other.
    URLs of any length count whole, other columns are ignored, and an empty table gives no rows.
    """
    pages = pages.select(
        col(id_col).alias("page_id"), *_parse_host_and_path(col(url_col))
    )
    labels = outcomes.select(_parse_host_and_path(col("url"))[0], "bad")
    tallies = (
        pages.select("host")
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("host")
    )
    hosts = tallies.agg(count("bad").alias("labelled"), count_if("bad").alias("bad"))
    with workspace(pages.sparkSession) as store:
        hosts = _compute_posteriors(
            store(_with_domain_and_suffix(hosts, compound_suffixes), "hosts"), store
        )
        rate = col("bad_rate")
        evidence = col("evidence")
        bound = beta_lower_bound(rate * evidence, (1 - rate) * evidence, confidence)
        hosts = materialize(
            hosts.select("host", rate, bound.alias("bad_rate_bound")), "repute"
        )

    by_repute = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    return (
        lookup_join(pages, hosts, ["host"])
        .withColumn("fitting", _match_rule(rules))
        .withColumn("verdict", coalesce("fitting.verdict", by_repute))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            "verdict",
            "bad_rate",
            "bad_rate_bound",
        )
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with the given ``confidence``.

    A host with few labels has a lopsided posterior, which no normal curve fits. So the density of the log
    odds is summed from the left until it reaches the share that ``confidence`` leaves.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"the confidence must lie between 0 and 1, not {confidence}")
    alpha, beta = greatest(alpha, lit(_LEAST_BAD)), greatest(beta, lit(_LEAST_GOOD))
    spread = least(sqrt(1 / alpha + 1 / beta), lit(1.0))

    def from_peak(cell: Column) -> Column:
        return spread * sinh(cell * _WIDENING)

    def mass(cell: Column) -> Column:
        shift, total = from_peak(cell), alpha + beta
        return exp(alpha * shift - total * log1p(alpha / total * expm1(shift))) * cosh(
            cell * _WIDENING
        )

    def advance(reached: Column, in_cell: Column) -> Column:
        missing = reached["missing"]
        share = (
            when(missing <= 0, 0.0)
            .when(missing < in_cell, missing / in_cell)
            .otherwise(1.0)
        )
        return struct(
            (missing - in_cell).alias("missing"),
            (reached["edge"] + share).alias("edge"),
        )

    masses = transform(sequence(lit(-_CELLS), lit(_CELLS)), mass)
    tail = (1 - confidence) * reduce(
        masses, lit(0.0), lambda so_far, in_cell: so_far + in_cell
    )
    edge = reduce(
        masses, struct(tail.alias("missing"), lit(-_CELLS - 0.5).alias("edge")), advance
    )["edge"]
    return 1 - 1 / (1 + alpha / beta * exp(from_peak(edge)))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return translate(host, _UPPER, _UPPER.lower()).alias("host"), path.alias("path")


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix``, ignoring a user name, port or final dot. An IP address is its own domain."""
    name = col("name")
    suffix_labels = lit(1)
    for labels in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        is_listed = substring_index(name, ".", -labels).isin(*compound_suffixes)
        suffix_labels = when(is_listed, labels).otherwise(suffix_labels)
    is_address = name.rlike(r"^(\[.*\]|[0-9.]+)$")
    return (
        hosts.withColumn(
            "name",
            regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", ""),
        )
        .withColumn("labels", suffix_labels)
        .withColumn(
            "domain",
            when(is_address, name).otherwise(
                expr("substring_index(name, '.', -labels - 1)")
            ),
        )
        .withColumn(
            "suffix",
            when(is_address, "").otherwise(expr("substring_index(name, '.', -labels)")),
        )
        .drop("name", "labels")
    )


def _compute_posteriors(hosts: DataFrame, store: ScratchStore) -> DataFrame:
    """The hosts with the mean ``bad_rate`` of their beta posterior, and its two parameters' sum as ``evidence``."""
    sums = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    domains = store(hosts.groupBy("suffix", "domain").agg(*sums), "domains")
    (overall,) = domains.agg(
        zeroifnull(try_divide(F.sum("bad"), F.sum("labelled")))
    ).first()
    suffixes = domains.groupBy(lit("").alias("web"), "suffix").agg(*sums)
    above = _apply_shrinkage(
        suffixes.withColumn("prior", lit(overall)),
        estimate_prior_strength(suffixes, "web"),
    )
    for level, parent in ((domains, "suffix"), (hosts, "domain")):
        strength = estimate_prior_strength(level, parent)
        log.info("the prior from the %s weighs as much as %.1f pages", parent, strength)
        priors = store(above.select(parent, col("bad_rate").alias("prior")), "priors")
        above = _apply_shrinkage(lookup_join(level, priors, [parent]), strength)
    return above


def _apply_shrinkage(counts: DataFrame, strength: float) -> DataFrame:
    evidence = col("labelled") + strength
    return counts.withColumns(
        {
            "evidence": evidence,
            "bad_rate": (col("bad") + strength * col("prior")) / evidence,
        }
    )


def estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """The method-of-moments estimate of alpha + beta, from the ``labelled`` and ``bad`` counts of siblings.

    With a correlation r = 1 / (alpha + beta + 1) between the pages of a child, the chi-square statistic of
    a family exceeds its degrees of freedom by r times what is called ``room`` here.
    """
    labelled = col("labelled").cast("double")
    bad = col("bad").cast("double")
    total = F.sum(labelled)
    rate = F.sum(bad) / F.sum(labelled)
    freedom = count("*") - 1
    chi_square = try_divide(
        F.sum(bad * bad / labelled) - total * rate * rate, rate * (1 - rate)
    )
    families = (
        children.filter(labelled > 0)
        .groupBy(parent)
        .agg(
            (chi_square - freedom).alias("excess"),
            (total - F.sum(labelled**2) / total - freedom).alias("room"),
        )
    )
    excess, room = (
        families.filter("excess is not null and room > 1e-9")
        .agg(F.sum("excess"), F.sum("room"))
        .first()
    )
    if room is None:
        return DEFAULT_STRENGTH
    return (
        min(max(room / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )
