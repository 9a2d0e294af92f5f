"""Tests for URL filtering. All URLs and credentials are fictitious."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adprism.llm import queries
from adprism.llm.reputation import beta_lower_bound, is_junk_page, classify_urls
from adprism.llm.urls import public_suffix, registered_domain, normalize_host
from adprism.operators import keys
from tests.llm.support import count_python_operators
from tests.support import collect_by_key, session_settings, table, to_pandas

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_pages, n_bad) in host_counts.items()
        for page in range(n_pages)
    ]
    return table(
        spark,
        OUTCOMES_SCHEMA,
        [*rows, (None, True), ("no host", True), ("http://unlabelled.org/", None)],
    )


def reference_posteriors(host_counts):
    """Compute the beta posterior parameters of each suffix, domain and host.

    Assumes that every host has three labels and at least one page.
    """

    def sum_counts(name):
        return np.sum(
            [
                counts
                for host, counts in host_counts.items()
                if f".{host}".endswith(f".{name}") or not name
            ],
            axis=0,
        )

    n_pages, n_bad = sum_counts("")
    posteriors = {"": (n_bad + 1, n_pages - n_bad + 1)}
    for depth in (1, 2, 3):
        names = sorted({".".join(host.split(".")[-depth:]) for host in host_counts})
        parents = [name.partition(".")[2] for name in names]
        (n_pages, n_bad), (parent_pages, parent_bad) = (
            np.array(list(map(sum_counts, level))).T for level in (names, parents)
        )
        within_var = np.sum(n_bad * (1 - n_bad / n_pages)) / np.sum(n_pages - 1)
        excess_ss = (
            np.sum(n_pages * (n_bad / n_pages - parent_bad / parent_pages) ** 2)
            - (len(names) - len(set(parents))) * within_var
        )
        between_var = excess_ss / np.sum(n_pages * (1 - n_pages / parent_pages))
        dispersion = np.clip(between_var / (between_var + within_var), 1 / 201, 1 / 3)
        for name, parent, node_pages, node_bad in zip(
            names, parents, n_pages, n_bad, strict=True
        ):
            concentration = sum(posteriors[parent])
            prior = (
                np.array(posteriors[parent])
                / concentration
                * (1 / (dispersion + (1 - dispersion) / (concentration + 1)) - 1)
            )
            posteriors[name] = tuple(prior + (node_bad, node_pages - node_bad))
    return posteriors


def test_rates_bounds_and_verdicts_match_reference_posteriors(spark):
    rng, host_counts = np.random.default_rng(0), {}
    for suffix, suffix_logit in (("com", -2), ("org", -1), ("xyz", 1)):
        for domain in range(5):
            domain_logit = suffix_logit + rng.normal()
            for host in "abcd":
                n_pages = int(rng.integers(1, 40))
                rate = 1 / (1 + np.exp(-domain_logit - rng.normal() / 2))
                host_counts[f"{host}.site{domain}.{suffix}"] = n_pages, int(
                    rng.binomial(n_pages, rate)
                )
    outcomes_df = make_outcomes_df(spark, host_counts)
    posteriors = reference_posteriors(host_counts)
    classified = classify_urls(
        outcomes_df.where("url LIKE '%/0'"), outcomes_df
    ).collect()
    assert (
        len(classified) == 60
        and 5 < sum(page.verdict == "block" for page in classified) < 30
    )
    for page in classified:
        alpha, beta = posteriors[page.host]
        bound = np.quantile(rng.beta(alpha, beta, 100_000), 0.05)
        assert page.bad_rate == pytest.approx(alpha / (alpha + beta))
        assert page.bad_rate_bound == pytest.approx(bound, abs=0.01)
        assert (
            page.verdict == ("block" if bound > 0.5 else "allow")
            or abs(bound - 0.5) < 0.01
        )


@pytest.mark.usefixtures("as_if_large")
def test_hot_paths_and_null_urls_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 0)
    url_expr = "CASE WHEN id % 2 = 0 THEN 'http://video.org/watch?v=' || id WHEN id % 4 = 1 THEN 'http://a' || id % 99 END"
    pages_df = spark.range(120_000).selectExpr(
        "id", f"{url_expr} AS url", "map(1, id) AS unhashable"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        classified_df = classify_urls(
            pages_df, make_outcomes_df(spark, {"video.org": (3, 0)})
        )
        partition_ids = classified_df.selectExpr(
            "verdict", "spark_partition_id() AS task"
        ).toArrow()["task"]
    assert len(partition_ids) == 120_000 and np.bincount(partition_ids).max() < 25_000


def test_url_verdicts_blocks_only_injected_junk_host(spark, sample_dir, folder):
    junk_rows = [
        (-n, f"http://win.prizes.xyz/{n}", "<p>$$$ win ### !!!" if n > 2 else "<p>Hi")
        for n in range(1, 40)
    ]
    pages_df = queries.read_table(spark, sample_dir, "pages")
    pages_df.union(
        table(spark, "page_id long, url string, html string", junk_rows)
    ).write.parquet(f"{folder}/pages.parquet")
    blocked_df = queries.url_verdicts(spark, folder).where(
        "rule IS NULL AND verdict = 'block'"
    )
    assert collect_by_key(blocked_df, "page_id", "host") == {
        page_id: "win.prizes.xyz" for page_id, *_ in junk_rows
    }


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/es/" + "b" * 10**6
    expected = {
        "https://WWW.Example.com/en/a?x=/1#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://blog.example.com/en/": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://É.NET/fr/\nb#c": ("É.net", "/fr/\nb", "net/fr/", "block"),
        "http://planet/es/": ("planet", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
    }
    pages_df = table(spark, "url string", [[url] for url in expected])
    classified_df = classify_urls(
        pages_df, table(spark, OUTCOMES_SCHEMA, []), queries.URL_RULES
    )
    assert (
        collect_by_key(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "user:secret@a.b.shop.com.:8080": ("shop.com", "com"),
        "www.shop.co.uk": ("shop.co.uk", "co.uk"),
        "www.shop.com.tw": ("shop.com.tw", "com.tw"),
        "www.shop.tw": ("shop.tw", "tw"),
        "a.someone.github.io": ("someone.github.io", "github.io"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", ""),
    }
    domain = registered_domain(normalize_host("host"))
    hosts_df = table(spark, "host string", [[host] for host in expected])
    assert (
        collect_by_key(
            hosts_df.withColumns({"d": domain, "s": public_suffix(domain)}),
            "host",
            "d",
            "s",
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_host_rates_shrink_toward_parent_domain(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", broadcast_rows)
    host_counts = {
        f"{host}.good{i}.org": (30, i % 3) for i in range(8) for host in "abc"
    }
    host_counts |= {f"{host}.spam.org": (30, 28) for host in "abcd"}
    host_counts |= {"unlucky.good0.org": (2, 2), "hacked.good1.org": (400, 380)}
    expected = {
        "a.good0.org": "allow",
        "unlucky.good0.org": "allow",
        "unseen.org": "allow",
        "unseen.xyz": "allow",
    }
    expected |= {"a.spam.org": "block", "hacked.good1.org": "block"}

    pages_df = table(
        spark,
        "url string",
        [[f"http://{host}/"] for host in [*expected, "new.spam.org", "new.good0.org"]],
    )
    actual = collect_by_key(
        classify_urls(pages_df, make_outcomes_df(spark, host_counts)),
        "host",
        "verdict",
        "bad_rate",
        "bad_rate_bound",
    )
    assert {host: actual[host][0] for host in expected} == expected
    assert (
        actual["new.good0.org"][1]
        < 0.1
        < actual["unseen.org"][1]
        < 0.8
        < actual["new.spam.org"][1]
    )
    assert all(0 <= bound <= rate <= 1 for _, rate, bound in actual.values())


def test_unseen_subdomain_inherits_verdict_of_homogeneous_siblings(spark):
    host_counts = {
        f"{host}.{domain}.org": (30, n_bad)
        for domain, n_bad in (("good", 1), ("spam", 28))
        for host in "abcd"
    }
    pages_df = table(
        spark, "url string", [["http://new.spam.org/"], ["http://new.good.org/"]]
    )
    verdicts = collect_by_key(
        classify_urls(pages_df, make_outcomes_df(spark, host_counts)), "host", "verdict"
    )
    assert verdicts == {"new.spam.org": "block", "new.good.org": "allow"}


def test_estimated_prior_approximates_true_prior(spark):
    rng = np.random.default_rng(0)
    n_pages = rng.integers(5, 60, 600)
    n_bad = rng.binomial(n_pages, rng.beta(4, 16, len(n_pages)))
    outcomes_df = make_outcomes_df(
        spark,
        {
            f"h{n}.site.org": (int(n_pages[n]), int(n_bad[n]))
            for n in range(len(n_pages))
        },
    )
    rates = collect_by_key(
        classify_urls(outcomes_df.where("url LIKE '%/0'"), outcomes_df),
        "host",
        "bad_rate",
    )
    assert [rates[f"h{n}.site.org"] for n in range(len(n_pages))] == pytest.approx(
        (n_bad + 4) / (n_pages + 20), abs=0.025
    )


def test_beta_quantiles_match_simulation(spark):
    rng = np.random.default_rng(0)
    shapes = [
        (a, b)
        for a in (0.01, 0.3, 1.0, 2.5, 30.0, 4000.0)
        for b in (1.0, 2.5, 30.0, 4000.0)
    ]
    quantiles_df = table(spark, "a double, b double", shapes).withColumn(
        "q", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for a, b, quantile in quantiles_df.collect():
        assert quantile == pytest.approx(
            np.quantile(rng.beta(a, b, 100_000), 0.05), abs=0.01
        )
        assert quantile <= a / (a + b)


def test_preserves_duplicates_and_extra_columns_and_handles_empty_input(spark):
    pages_df = table(
        spark,
        "url string, site string, page int, verdict int",
        [("http://a.org/", "mine", None, 5)] * 2,
    )
    classified_df = classify_urls(pages_df, make_outcomes_df(spark, {"a.org": (3, 0)}))
    assert (
        classified_df.select("site", "page", "verdict").collect()
        == [("mine", None, "allow")] * 2
    )
    assert (
        classify_urls(pages_df.limit(0), table(spark, OUTCOMES_SCHEMA, [])).collect()
        == []
    )


def test_junk_detection_uses_only_visible_text(spark):
    expected = {
        "<p>Plain words, and more.</p><script>$$$({[]});</script><!-- ### --> &amp;": False,
        "<p>win$$$ now### !!!</p>": True,
        "<style>p{}</style> <br>": None,
        None: None,
    }
    pages_df = table(spark, "html string", [[html] for html in expected])
    assert (
        collect_by_key(
            pages_df.withColumn("junk", is_junk_page("html")), "html", "junk"
        )
        == expected
    )


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    classified_pdf = to_pandas(
        result_df.join(
            queries.read_table(spark, sample_dir, "pages"), "page_id", "full"
        )
    )
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert classified_pdf.page_id.is_unique and count_python_operators(result_df) == 0
    for page in classified_pdf.itertuples():
        assert page.url.split("://")[1].startswith(page.host + page.path)
        assert page.verdict == rule_verdicts.get(
            page.rule, "block" if page.bad_rate_bound > 0.5 else "allow"
        )
