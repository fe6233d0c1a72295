"""Tests for URL rules, features and the tree-based classifier. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from sitegauge.llm import queries, recipe
from sitegauge.llm.url_features import entropy, lexical_features, url_suffixes
from sitegauge.llm.url_filter import (
    UrlModel,
    filter_urls,
    fit_url_model,
    label_by_host_words,
    cross_validate_by_host,
)
from sitegauge.llm.url_rules import Rule
from tests.llm.support import get_physical_plan, add_conflicting_columns
from tests.support import make_df, collect_tuples

RULES = [Rule(*rule) for rule in recipe.URL_RULES]
RULES_SCHEMA = "verdict string, host string, path string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
WORDS = "river mill town garden library museum bakery harbour school forest".split()


def pages(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def generate_labelled_urls(seed, count):
    """Generate benign URLs and three classes of blocked URLs, each differing in one feature type."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        name = "".join(rng.sample(WORDS, 3))
        tld = rng.choice(["org", "com"])
        path, num_params = "/".join(rng.sample(WORDS, rng.randint(1, 3))), rng.randint(
            0, 2
        )
        kind = i % 10
        if kind == 0:
            name = "".join(
                rng.choices(string.ascii_lowercase + string.digits * 2, k=len(name))
            )
        tld, num_params = "biz" if kind == 1 else tld, num_params + 4 * (kind == 2)
        query_string = "&".join(f"{word}=1" for word in WORDS[:num_params])
        rows.append(
            (f"https://{'ab'[seed % 2]}.{name}.{tld}/{path}?{query_string}", kind < 3)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(0, 1500)),
        600,
        trees=5,
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_parses_host_and_path_and_applies_longest_matching_rule(spark, as_table):
    expected = {
        "HTTPS://M.Example.NET/en/A?x#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?next=/en/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://É.org/fr/?u=http://b.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "?a#b://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = make_df(spark, RULES_SCHEMA, RULES) if as_table else RULES
    verdicts_df = filter_urls(pages(spark, expected), UrlModel(), rules)
    actual = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert {row.url: row[1:] for row in actual} == expected
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(verdicts_df, UrlModel(), [Rule("maybe", "net")])


def test_rule_lists_and_tables_match_brute_force(spark, cluster_like):
    rng = random.Random(5)

    def generate_host_and_path(label_count_range, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "Ab", "c"], k=rng.randint(*label_count_range))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xé/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    def brute_force_match(host, path):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain.lower() + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".lower().endswith(f".{domain}".lower())
            and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else ("allow", None)

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path((2, 3), 3))
        for _ in range(60)
    ]
    rules += [
        Rule("allow", "a.a", "/x"),
        Rule("block", "A.a", "/x"),
        Rule("block", "c", "/x/"),
    ]
    url_parts = [generate_host_and_path((1, 5), 5) for _ in range(1500)]
    expected = [
        (page_id, *brute_force_match(*parts)) for page_id, parts in enumerate(url_parts)
    ]
    urls_df = pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    for rule_source in (rules, make_df(spark, RULES_SCHEMA, rules)):
        verdicts_df = filter_urls(urls_df, UrlModel(), rule_source)
        assert collect_tuples(verdicts_df, "page_id", "verdict", "rule") == expected


def test_host_with_many_pages_and_rules_avoids_join_explosion(spark, cluster_like):
    ids_df = spark.range(200_000)
    urls_df = ids_df.select(
        F.format_string("http://m.big.example/%d/x", "id").alias("url")
    )
    rules_df = ids_df.filter("id % 2 = 0").selectExpr(
        "'block' AS verdict",
        "'big.example' AS host",
        "format_string('/%d/', id) AS path",
    )
    counts_df = filter_urls(urls_df, UrlModel(), rules_df).groupBy("verdict").count()
    assert collect_tuples(counts_df) == [("allow", 100_000), ("block", 100_000)]


def test_handles_duplicate_empty_and_invalid_rule_tables(spark, model):
    edge_case_df = add_conflicting_columns(
        pages(spark, [None, "http://a.org/", "http://a.org/"])
    )
    rules_df = make_df(spark, RULES_SCHEMA, [("block", "org", None)] * 2)
    verdicts_df = filter_urls(edge_case_df, model, rules_df)
    assert verdicts_df.columns == filter_urls(edge_case_df, model).columns
    assert collect_tuples(verdicts_df, "page_id", "rule") == [
        (0, None),
        (1, "org/"),
        (2, "org/"),
    ]
    assert (
        collect_tuples(filter_urls(edge_case_df, UrlModel(), rules_df.limit(0)), "rule")
        == [(None,)] * 3
    )
    for invalid_rule in [
        ("maybe", "org", "/"),
        (None, "org", "/"),
        ("block", None, "/"),
    ]:
        with pytest.raises(ValueError, match="verdict"):
            filter_urls(
                edge_case_df, UrlModel(), make_df(spark, RULES_SCHEMA, [invalid_rule])
            )


def test_features_match_hand_computed_values(spark):
    url = F.col("url")
    features = lexical_features(url) | url_suffixes(url)
    [row] = (
        pages(spark, ["http://a-1.B.co:8/x/y2.PDF?k=%20&&m#?z"])
        .withColumns(features)
        .collect()
    )
    expected = {
        "host_length": 10,
        "path_length": 9,
        "query_length": 8,
        "host_digit_ratio": 0.2,
        "host_depth": 3,
        "path_depth": 2,
        "host_hyphens": 1,
        "escapes": 1,
        "parameters": 2,
        "top_level": "co",
        "domain": "b.co",
        "extension": "pdf",
    }
    assert {name: row[name] for name in expected} == expected
    texts = ["", "aaaa", "abab", "a\nb🙂🙂é", "xyz" * 100_000]
    for text, entropy_bits in pages(spark, texts).select(url, entropy(url)).collect():
        probabilities = [count / len(text) for count in Counter(text).values()]
        assert entropy_bits == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_classifies_unseen_hosts_accurately_without_shuffle(spark, model):
    verdicts_df = filter_urls(
        make_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1, 1000)), model
    )
    confusion_matrix = Counter(collect_tuples(verdicts_df, "blocked", "verdict"))
    assert (
        confusion_matrix[True, "block"] >= 0.97 * 300
        and confusion_matrix[False, "allow"] >= 0.99 * 700
    )
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("hashpartitioning", "Python")
    )


def test_saved_model_on_stream_matches_fitted_model_on_batch(spark, model, tmp_path):
    model.save(f"{tmp_path}/model")
    batch_df = pages(
        spark, [None, "http://a.net/", *dict(generate_labelled_urls(1, 50))]
    )
    batch_df.write.parquet(f"{tmp_path}/queue")
    stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/queue")
    verdicts_df = filter_urls(
        stream_df, UrlModel.load(spark, f"{tmp_path}/model"), RULES
    )
    writer = verdicts_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out")) == collect_tuples(
        filter_urls(batch_df, model, RULES)
    )
    with pytest.raises(Exception, match="already exists"):
        model.save(f"{tmp_path}/model")
    with pytest.raises(ValueError, match="no trees"):
        UrlModel().save(f"{tmp_path}/unfitted")


def test_rules_override_model_predictions(spark, model):
    urls = [url for url, _ in generate_labelled_urls(1, 4)]
    rules = [Rule("allow", "biz"), Rule("block", urls[3].split("/")[2])]
    results = filter_urls(pages(spark, urls), model, rules).orderBy("page_id").collect()
    assert [row.risk > 0.5 for row in results] == [True, True, True, False]
    assert [row.verdict for row in results] == ["block", "allow", "block", "block"]


def test_fit_is_independent_of_partitioning_and_duplicates(spark, model):
    rows = generate_labelled_urls(0, 1500)
    reordered_df = make_df(
        spark,
        LABELLED_URLS_SCHEMA,
        rows[::-1] + rows[:1] * 700 + [(None, True), ("x", None)],
    )
    refitted_model = fit_url_model(reordered_df.repartition(5), 600, trees=5)
    test_rows = generate_labelled_urls(1, 50)
    predictions = [
        collect_tuples(filter_urls(make_df(spark, LABELLED_URLS_SCHEMA, test_rows), m))
        for m in (model, refitted_model)
    ]
    assert predictions[0] == predictions[1]


def test_page_verdicts_match_rules_or_fall_back_to_labels(spark, medium_data):
    verdicts_df = queries.page_url_verdicts(spark, medium_data)
    actual = collect_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/pages.parquet").create_view("pages")
    expected = collect_tuples(
        connection.sql(queries.URL_RULE_VERDICTS_SQL).to_arrow_table()
    )
    assert [(*row[:4], row[3] and row[4]) for row in actual] == expected

    unmatched = [
        (f"x://{host}", verdict) for _, host, _, rule, verdict in actual if not rule
    ]
    labels_df = label_by_host_words(
        pages(spark, dict(unmatched)), recipe.SPAM_HOST_WORDS
    )
    blocked_by_url = dict(labels_df.collect())
    assert {(blocked_by_url[url], verdict) for url, verdict in unmatched} == {
        (True, "block"),
        (False, "allow"),
    }


def test_host_words_match_plurals_but_not_substrings(spark):
    expected = {
        "x://top-bets.org": True,
        "x://bet9.org": True,
        "x://alphabets.org/bet": False,
    }
    assert (
        dict(label_by_host_words(pages(spark, expected), ["bet"]).collect()) == expected
    )


def test_cross_validation_predicts_labels_of_held_out_hosts(spark, medium_data):
    labelled_df = label_by_host_words(
        recipe.read(spark, medium_data, "pages"), recipe.SPAM_HOST_WORDS
    )
    predictions = cross_validate_by_host(labelled_df, trees=3).collect()
    confusion_matrix = Counter((row.blocked, row.risk >= 0.5) for row in predictions)
    assert len(predictions) == labelled_df.count()
    assert confusion_matrix[True, True] > 9 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 99 * confusion_matrix[False, True]


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    urls = [None, "", "://", *["http://a.org/" + "x9/" * 300_000] * 2]
    edge_case_df = add_conflicting_columns(pages(spark, urls)).withColumnsRenamed(
        {
            "row": "features",
            "count": "probability",
            "rank": "prediction",
            "size": "risk",
        }
    )
    results = (
        filter_urls(edge_case_df, model, RULES)
        .drop("url", "path")
        .orderBy("page_id")
        .collect()
    )
    assert all(
        0 <= row.risk <= 1 and row.features == row["with.dot"] == "extra"
        for row in results
    )
    assert len(results) == len(urls) and results[-1][1:] == results[-2][1:]
    assert filter_urls(edge_case_df.limit(0), model, RULES).count() == 0
    for labelled_df in (
        label_by_host_words(edge_case_df, []),
        label_by_host_words(edge_case_df.limit(0), ["a"]),
    ):
        assert fit_url_model(labelled_df) == UrlModel()
