"""Tests for URL rules and host reputation. The hosts and their labels are synthetic."""

import re
from collections import defaultdict
from itertools import product
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import col

from moodtape.llm import jobs
from moodtape.llm.url_filter import (
    DEFAULT_STRENGTH,
    UrlRule,
    beta_lower_bound,
    classify_urls,
    estimate_prior_strength,
    read_compound_suffixes,
)
from tests.builders import create_df
from tests.compare import assert_rows, collect_rows, collect_sql_rows
from tests.llm.corpus import with_conflicting_columns


def run_url_filter(
    spark,
    pages: list[tuple],
    label_counts: dict[str, tuple[int, int]],
    rules=(),
    **options,
):
    """Classify the URLs in ``pages``. ``label_counts`` maps each host to its (bad, good) page counts."""
    labelled_urls = [
        (f"http://{host}/", is_bad)
        for host, (num_bad, num_good) in label_counts.items()
        for is_bad in [True] * num_bad + [False] * num_good + [None]
    ]
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", pages)
    )
    return classify_urls(
        pages,
        create_df(spark, "url string, bad boolean", labelled_urls),
        rules,
        **options,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/de/" + "x" * 100_000
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?to=/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://Ä.planet/\nhttp://a.net/": (
            "Ä.planet",
            "/\nhttp://a.net/",
            None,
            "allow",
        ),
        f"http://www.example.com{long_path}": (
            "www.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    verdicts_df = run_url_filter(spark, pages, {}, jobs.URL_RULES).drop(
        "bad_rate", "bad_rate_bound"
    )
    assert_rows(verdicts_df, [(page_id, *cases[url]) for page_id, url in pages])


def test_hosts_with_few_labels_shrink_toward_parent_domain_rate(spark, no_broadcasts):
    label_counts = {
        f"h{host}.fine{domain}.co.uk": (1, 19)
        for domain in range(6)
        for host in range(4)
    }
    label_counts |= {f"h{host}.spam.co.uk": (19, 1) for host in range(4)}
    label_counts |= {f"d{domain}.junk": (30, 0) for domain in range(9)}
    label_counts |= {"unlucky.fine0.co.uk": (1, 0), "hacked.fine1.co.uk": (60, 0)}
    expected = {
        "h0.fine0.co.uk": "allow",
        "unlucky.fine0.co.uk": "allow",
        "hacked.fine1.co.uk": "block",
        "h0.fine1.co.uk": "allow",
        "user@new.spam.co.uk.:8080": "block",
        "unheard-of.co.uk": "allow",
        "unheard-of.junk": "block",
        "10.0.0.1": "allow",
    }
    verdicts_df = run_url_filter(
        spark, [(0, f"https://{host}/") for host in expected], label_counts
    )
    assert dict(collect_rows(verdicts_df, "host", "verdict")) == expected


def test_posterior_matches_worked_example(spark):
    # With no sibling hosts or domains to compare, every prior has the default strength and the global mean of 0.9.
    verdicts_df = run_url_filter(
        spark,
        [(1, "http://a.org/"), (2, "http://a.org/fr/")],
        {"a.org": (9, 1)},
        jobs.URL_RULES,
    )
    assert_rows(
        verdicts_df.select("page_id", "verdict", "bad_rate"),
        [(1, "block", 0.9), (2, "allow", 0.9)],
    )

    # The posterior is then Beta(18, 2), whose CDF is a polynomial.
    assert DEFAULT_STRENGTH == 10
    ((bound,),) = set(collect_rows(verdicts_df, "bad_rate_bound"))
    assert 19 * bound**18 - 18 * bound**19 == pytest.approx(0.05, abs=0.001)


@pytest.mark.parametrize("confidence", [0.8, 0.95, 0.99])
def test_lower_bounds_match_sampled_posterior_quantiles(spark, confidence):
    beta_params = list(
        product(
            [0.01, 0.5, 1.0, 2.0, 3.0, 8.0, 40.0, 1e6], [0.25, 0.5, 1.0, 3.0, 40.0, 1e6]
        )
    )
    bound = beta_lower_bound(col("alpha"), col("beta"), confidence)
    rng = np.random.default_rng(0)
    for alpha, beta, actual in collect_rows(
        create_df(spark, "alpha double, beta double", beta_params).withColumn(
            "bound", bound
        )
    ):
        assert actual == pytest.approx(
            np.quantile(rng.beta(alpha, beta, 200_000), 1 - confidence), abs=0.006
        )


def test_lower_bound_is_defined_when_alpha_or_beta_is_zero(spark):
    params_df = create_df(spark, "alpha double, beta double", [(0.0, 5.0), (3.0, 0.0)])
    (all_good,), (all_bad,) = collect_rows(
        params_df.select(beta_lower_bound(col("alpha"), col("beta"), 0.95).alias("low"))
    )
    assert all_good == 0 and 0.5 < all_bad < 0.7


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 60, 4000)
    rows = zip(
        (np.arange(4000) % 50).tolist(),
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(6, 14, 4000)).tolist(),
    )
    hosts_df = create_df(spark, "domain int, labelled bigint, bad bigint", list(rows))
    assert estimate_prior_strength(hosts_df, "domain") == pytest.approx(20, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], {}).isEmpty()


def test_job_avoids_python_udfs_and_uses_labels_of_linked_documents(
    spark, sample_dir, capsys
):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.findall("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    pages = collect_sql_rows(sample_dir, "SELECT page_id, url FROM pages")
    assert collect_rows(verdicts_df, "page_id", "host", "path") == [
        (page_id, *urlsplit(url)[1:3]) for page_id, url in pages
    ]
    from_clause = (
        r"FROM pages JOIN labels ON doc_id = regexp_extract(url, '/(\d+)', 1)::BIGINT"
    )
    ((overall_rate,),) = collect_sql_rows(
        sample_dir, f"SELECT avg((quality = 0 OR toxic = 1)::INT) {from_clause}"
    )
    assert np.mean(collect_rows(verdicts_df, "bad_rate")) == pytest.approx(
        overall_rate, abs=0.02
    )


def expected_prior_strength(groups: list[np.ndarray]) -> float:
    """Estimate prior strength from Pearson's chi-squared statistic on each group's rows of (bad, good) page counts."""
    excess_chi2 = max_excess = 0
    for group in (rows[rows.any(axis=1)] for rows in groups):
        if len(group) > 1 and group.sum(axis=0).all():
            sizes = group.sum(axis=1)
            expected = np.outer(sizes, group.sum(axis=0)) / sizes.sum()
            excess_chi2 += ((group - expected) ** 2 / expected).sum() - (len(group) - 1)
            max_excess += sizes.sum() - sizes @ sizes / sizes.sum() - (len(group) - 1)
    return np.clip(max_excess / excess_chi2 - 1, 2, 1000)


def test_reputation_matches_reference_hierarchical_shrinkage(spark, tmp_path):
    rng = np.random.default_rng(0)
    label_counts = {}
    hierarchy = {}
    for suffix, suffix_rate in {
        "test": 0.15,
        "pages.test": 0.45,
        "example": 0.75,
    }.items():
        for site, site_rate in enumerate(
            rng.beta(8 * suffix_rate, 8 * (1 - suffix_rate), 6)
        ):
            for host_index, rate in enumerate(
                rng.beta(9 * site_rate, 9 * (1 - site_rate), 4)
            ):
                host, pages = f"h{host_index}.site{site}.{suffix}", int(
                    rng.choice([0, 2, 15, 40])
                )
                num_bad = int(rng.binomial(pages, rate))
                label_counts[host], hierarchy[host] = (num_bad, pages - num_bad), (
                    "",
                    suffix,
                    f"site{site}.{suffix}",
                    host,
                )

    posteriors = {"": np.sum(list(label_counts.values()), axis=0)}
    for level in (1, 2, 3):
        groups = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
        for host, names in hierarchy.items():
            groups[names[level - 1]][names[level]] += label_counts[host]
        strength = expected_prior_strength(
            [np.array(list(group.values())) for group in groups.values()]
        )
        for parent, group in groups.items():
            prior = strength * posteriors[parent] / posteriors[parent].sum()
            posteriors |= {name: prior + counts for name, counts in group.items()}

    (tmp_path / "suffixes.dat").write_text(
        "// A comment.\n\ntest\nPages.test  remark\n*.other\n!www.other\n"
    )
    pages = [(page_id, f"http://{host}/") for page_id, host in enumerate(label_counts)]
    verdicts_df = run_url_filter(
        spark,
        pages,
        label_counts,
        compound_suffixes=read_compound_suffixes(tmp_path / "suffixes.dat"),
    )
    actual = collect_rows(verdicts_df, "host", "bad_rate", "bad_rate_bound", "verdict")
    for host, rate, bound, verdict in actual:
        assert rate == pytest.approx(posteriors[host][0] / posteriors[host].sum())
        assert bound == pytest.approx(
            np.quantile(rng.beta(*posteriors[host], 100_000), 0.05), abs=0.01
        )
        assert verdict == ("block" if bound > 0.5 else "allow")
    assert 5 < sum(verdict == "block" for *_, verdict in actual) < 40


def test_first_rule_takes_precedence_when_lengths_are_equal(spark):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/x/")]
    verdicts = [
        collect_rows(
            run_url_filter(spark, [(1, "http://a.test/x/")], {}, rules[::step]),
            "verdict",
        )
        for step in (1, -1)
    ]
    assert verdicts == [[("block",)], [("allow",)]]
