"""Tests for robots.txt rules and base URL probing. All sites and their files are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sitegauge.cli import main
from sitegauge.operators.joins import salted_join
from sitegauge.operators.robots import find_blocked_urls
from sitegauge.plans.discovery import probed_site_discovery, robots_blocked_pages
from sitegauge.stores.tables import load
from tests.support import (
    time_after_start,
    make_df,
    make_response,
    scan,
    collect_tuples,
    urlset,
    write_tables,
)

SITE_URL = "https://a.example"


def make_robots_fetch(fetch_id, site, body, status=200):
    return (fetch_id, f"{site}/robots.txt", time_after_start(), status, body)


def blocked(spark, fetches, urls):
    pages_df = make_df(spark, "url string", zip(urls))
    fetches_df = make_df(spark, "robots_fetches", fetches)
    return dict(collect_tuples(find_blocked_urls(pages_df, fetches_df), "url", "rule"))


def test_only_wildcard_user_agent_groups_apply(spark):
    body = (
        "\ufeffUSER-AGENT : * # all\rCrawl-delay: 1\r\n\nuser-agent: other\n disallow: /a # why\n"
        "User-agent: other\nDisallow: /b\nUser-agent: *\nDisallow:\nUser-agent: x\nDisallow: /c\n"
        "User-agent: x\nUser-agent: *\nSitemap: /s\nDisallow: /d\nDisallow: e"
    )
    fetches = [
        make_robots_fetch(1, SITE_URL, body),
        make_robots_fetch(2, "http://b", "Disallow: /"),
    ]
    urls = [f"{SITE_URL}/{page}" for page in "abcde"] + [
        "http://b/",
        "HTTPS://A.example/a",
        "/a",
    ]
    assert blocked(spark, fetches, urls) == {
        urls[0]: "/a",
        urls[3]: "/d",
        urls[6]: "/a",
    }


def test_wildcard_rule_join_spreads_skewed_site_across_partitions(
    spark, cluster_like, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        "sitegauge.operators.robots.salted_join",
        lambda *args: joined_dfs.append(salted_join(*args)) or joined_dfs[-1],
    )
    body = "User-agent: *" + "".join(f"\nDisallow: /*/{i}$" for i in range(20))
    urls = [f"{SITE_URL}/page/{i}" for i in range(20_000)]
    assert blocked(spark, [make_robots_fetch(1, SITE_URL, body)], urls) == {
        urls[n]: f"/*/{n}$" for n in range(20)
    }
    partition_sizes = [
        count
        for _, count in collect_tuples(
            joined_dfs[0].groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 20 * len(urls)
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_longest_percent_encoded_pattern_wins_and_allow_breaks_ties(spark):
    rules = ["Disallow: /é", "Allow: /*x", "Disallow: /t", "Allow: /t", "Disallow: /$"]
    rules += ["Disallow: /q*", "Disallow: /q?", "Disallow: /%c3%bc", "Disallow: /a+[$b"]
    expected = {
        "/%C3%A9x": "/é",
        "": "/$",
        "/#top": "/$",
        "/q?1": "/q*",
        "/a+[$bc": "/a+[$b",
    }
    urls = [SITE_URL + path for path in [*expected, "/t", "/ü", "/?"]]
    actual = blocked(
        spark,
        [make_robots_fetch(1, SITE_URL, "\n".join(["User-agent: *", *rules]))],
        urls,
    )
    assert actual == {SITE_URL + path: rule for path, rule in expected.items()}


def test_failed_or_empty_latest_fetch_blocks_nothing(spark):
    disallow_all = "User-agent: *\nDisallow: /"
    fetches = [
        make_robots_fetch(1, SITE_URL, disallow_all),
        make_robots_fetch(2, SITE_URL, disallow_all, 503),
        make_robots_fetch(3, "http://b", None),
    ]
    assert blocked(spark, fetches, [SITE_URL, "http://b", "http://c"]) == {}


def test_random_patterns_match_regex_reference(spark):
    rng, fetches, expected = random.Random(1), [], {}

    def random_path(alphabet):
        return "/" + "".join(rng.choices(alphabet, k=rng.randint(0, 5)))

    def matches(rule, page):
        parts = map(re.escape, rule.removesuffix("$").split("*"))
        return re.match(".*".join(parts) + r"\Z" * rule.endswith("$"), page)

    for site in (f"http://site{i}" for i in range(60)):
        rules = [
            (rng.choice(["Allow", "Disallow"]), random_path("ab**$")) for _ in range(5)
        ]
        body = "\n".join(["user-agent:*", *map(":".join, rules)])
        fetches.append(make_robots_fetch(len(fetches), site, body))
        for page in {random_path("aabb$") for _ in range(30)}:
            matching_rules = [
                (directive, rule) for directive, rule in rules if matches(rule, page)
            ]
            directive, rule = min(
                matching_rules, key=lambda r: (-len(r[1]), r[0]), default=("Allow", "")
            )
            expected[site + page] = rule if directive == "Disallow" else None
    actual = blocked(spark, fetches, expected)
    assert {url: actual.get(url) for url in expected} == expected


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        scans=[
            scan(1, base_url="a.example", max_urls=2),
            scan(2, base_url="silent.example"),
            scan(3, base_url="a.example", max_urls=-1),
        ],
        responses=[
            make_response(1, SITE_URL, "<html>"),
            make_response(
                2,
                f"{SITE_URL}/map.xml",
                urlset(f"{SITE_URL}/c", f"{SITE_URL}/b", f"{SITE_URL}/a"),
            ),
            make_response(
                3,
                "http://a.example/sitemap.xml",
                urlset(f"{SITE_URL}/a", f"{SITE_URL}/plain"),
            ),
            make_response(4, "http://silent.example/robots.txt", None, status=None),
            make_response(5, "http://silent.example/sitemap.xml", urlset("quiet")),
        ],
        robots_fetches=[
            make_robots_fetch(
                1, SITE_URL, "Sitemap: map.xml\nUser-agent: *\nDisallow: /a"
            ),
            make_robots_fetch(2, "http://silent.example", "Sitemap: /unused.xml"),
        ],
    )


def test_probing_discovers_pages_from_responding_base_url(spark, data_dir, tmp_path):
    assert collect_tuples(probed_site_discovery(spark, data_dir, str(tmp_path))) == [
        (1, SITE_URL, True, 1, f"{SITE_URL}/a", True),
        (1, SITE_URL, True, 2, f"{SITE_URL}/b", True),
        (1, SITE_URL, True, 3, f"{SITE_URL}/c", False),
        (2, "http://silent.example", False, 1, "quiet", True),
    ]
    assert collect_tuples(load(spark, f"{tmp_path}/unanswered_scans")) == [
        (2, "http://silent.example")
    ]
    assert collect_tuples(load(spark, f"{tmp_path}/page_counts")) == [
        (1, 3, 2),
        (2, 1, 1),
        (3, 3, 0),
    ]
    errors = collect_tuples(
        load(spark, f"{tmp_path}/fetch_errors"), "scan_id", "role", "error"
    )
    assert errors == [(2, "robots", "no_answer"), (2, "sitemap", "not_fetched")]


def test_blocked_pages_are_listed_for_each_scan(spark, data_dir):
    expected = [
        (scan_id, f"{SITE_URL}/a", f"{SITE_URL}/robots.txt", "/a") for scan_id in (1, 3)
    ]
    assert collect_tuples(robots_blocked_pages(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("options", "pages"),
    [
        ("", ["a", "plain"]),
        ("--probe-base-urls", ["a", "b"]),
        ("--probe-base-urls --respect-robots", ["b", "c"]),
    ],
)
def test_plan_probing_and_robots_filtering_are_opt_in(
    spark, data_dir, tmp_path, options, pages
):
    main(["plan", "--input", data_dir, "--output", str(tmp_path), *options.split()])
    tasks_df = load(spark, f"{tmp_path}/tasks").filter(
        "scan_id = 1 AND mode = 'desktop'"
    )
    assert collect_tuples(tasks_df, "url") == [
        (f"{SITE_URL}/{page}",) for page in pages
    ]
