"""Tests for hierarchical token budget allocation and sampling by domain, language and source."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitegauge.llm import queries, recipe
from sitegauge.llm.mixing import (
    AVAILABLE_TOKENS_COLUMN,
    select_sampled_documents,
    allocate_leaf_budgets,
    sample_weighted_mix,
    weights_by_name,
)
from tests.llm.support import get_physical_plan
from tests.support import make_df

SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"


def make_corpus(spark, tokens_by_leaf):
    """Build a corpus of ten-token documents with the given token total for each leaf."""
    leaves = [
        leaf for leaf, tokens in tokens_by_leaf.items() for _ in range(tokens // 10)
    ]
    return make_df(
        spark, SCHEMA, [(n, *leaf.split("/"), 10) for n, leaf in enumerate(leaves)]
    )


def make_hierarchy_weights():
    return {
        "domain": weights_by_name("domain", {"web": 0.5, "books": 0.3, "code": 0.2}),
        "lang": weights_by_name("lang", {"en": 3, "de": 1}),
        "source": F.lit(1),
    }


def sum_sampled_tokens_by(rows, *columns):
    totals = Counter()
    for row in rows:
        totals["/".join(str(row[column]) for column in columns)] += row.tokens_taken
    return totals


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    available = {"web/en/a": 100, "web/en/b": 5000, "web/de/c": 5000, "web/fr/d": 5000}
    available |= {
        "books/en/e": 120,
        "books/de/f": 40,
        "books/fr/g": 5000,
        "code/en/h": 5000,
    }
    rows = sample_weighted_mix(
        make_corpus(spark, available), make_hierarchy_weights(), 1000
    ).collect()
    # Books can fill only 160 of their 300 tokens, so web and code split the other 840 at 5:2. web/en
    # gets 450, and source a's shortfall against its 225 goes entirely to b. French has no weight.
    assert sum_sampled_tokens_by(rows, "source") == {
        "a": 100,
        "b": 350,
        "c": 150,
        "e": 120,
        "f": 40,
        "h": 240,
    }


def test_small_leaves_repeat_up_to_max_epochs_and_last_document_is_truncated(spark):
    docs = make_corpus(spark, {"web/en/a": 200, "books/en/b": 30, "code/en/c": 500})
    rows = sample_weighted_mix(
        docs, make_hierarchy_weights(), 797, max_epochs=3
    ).collect()
    expected = {
        "a/0": 200,
        "a/1": 200,
        "a/2": 105,
        "b/0": 30,
        "b/1": 30,
        "b/2": 30,
        "c/0": 202,
    }
    assert sum_sampled_tokens_by(rows, "source", "epoch") == expected
    assert sorted(row.tokens_taken for row in rows if row.tokens_taken < 10) == [2, 5]
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def reference_budgets(available, budget, epochs, path=()):
    """Compute leaf budgets by recursive water-filling, weighting each node by its name's last digit."""

    def get_capacity(node):
        leaves = [leaf for leaf in available if leaf[: len(node)] == node]
        return epochs * sum(
            available[leaf] for leaf in leaves if all(n[-1] != "0" for n in leaf)
        )

    if path in available:
        return {path: budget}
    children = {
        leaf[: len(path) + 1] for leaf in available if leaf[: len(path)] == path
    }
    weights, shares = {
        node: int(node[-1][-1]) for node in children if get_capacity(node)
    }, {}
    while weights:
        per_weight = (budget - sum(shares.values())) / sum(weights.values())
        capped = {
            node: get_capacity(node)
            for node in weights
            if per_weight * weights[node] >= get_capacity(node)
        }
        shares |= capped or {
            node: per_weight * weight for node, weight in weights.items()
        }
        weights = {
            node: weight for node, weight in weights.items() if node not in shares
        }
    child_budgets = (
        reference_budgets(available, share, epochs, node)
        for node, share in shares.items()
    )
    return {
        leaf: tokens for budgets in child_budgets for leaf, tokens in budgets.items()
    }


@pytest.mark.parametrize(("epochs", "share"), [(1, 0.4), (3, 1.5)])
def test_random_hierarchies_match_recursive_reference(
    spark, cluster_like, epochs, share
):
    rng = random.Random(epochs)
    levels = ["domain", "lang", "source"]
    paths = [
        tuple(str(rng.randrange(size)) for size in (30, 5, 12)) for _ in range(500)
    ]
    available = {path: int(10 ** rng.uniform(1, 5)) for path in paths}
    docs = make_df(
        spark, SCHEMA, [(n, *path, available[path]) for n, path in enumerate(available)]
    )
    weights = {level: F.col(level).cast("int") % 10 for level in levels}
    budget = int(share * sum(available.values()))
    sampled_tokens = sum_sampled_tokens_by(
        sample_weighted_mix(docs, weights, budget, epochs).collect(), *levels
    )
    expected = reference_budgets(available, budget, epochs)
    assert sampled_tokens.total() == budget
    assert all(
        abs(sampled_tokens["/".join(path)] - expected.get(path, 0)) <= 3
        for path in available
    )
    assert (
        50
        < sum(tokens == epochs * available[path] for path, tokens in expected.items())
        < 300
    )


def test_budget_allocation_scales_to_many_sibling_sources(spark):
    path = F.array(F.col("id").cast("string"))
    available = 1 + F.col("id") % 1000
    leaves = (
        spark.range(200_000)
        .select(path, available)
        .toDF("path", AVAILABLE_TOKENS_COLUMN)
    )
    start = time.monotonic()
    budgets = allocate_leaf_budgets(
        leaves, {"source": F.lit(1)}, 75_050_000, max_epochs=1
    )
    assert (
        budgets.filter(
            F.col("budget") == F.least(AVAILABLE_TOKENS_COLUMN, F.lit(500))
        ).count()
        == 200_000
    )
    assert time.monotonic() - start < 60


def test_sample_is_a_prefix_of_an_order_determined_only_by_seed(spark, cluster_like):
    docs = make_corpus(spark, {"web/en/a": 3000})

    def sample_ids(df, budget, seed):
        sampled_df = sample_weighted_mix(df, {"source": F.lit(1)}, budget, seed=seed)
        return {row.doc_id for row in sampled_df.collect()}

    baseline_ids = sample_ids(docs, 500, seed=1)
    assert len(baseline_ids) == 50 and baseline_ids != sample_ids(docs, 500, seed=2)
    assert baseline_ids < sample_ids(
        docs.repartition(7), F.col(AVAILABLE_TOKENS_COLUMN) / 2, seed=1
    )


def test_sampled_documents_are_selected_without_a_shuffle(spark, cluster_like):
    docs = make_corpus(spark, {"web/en/a": 200, "web/fr/b": 50, "code/en/c": 900})
    sampled_df = sample_weighted_mix(
        docs, make_hierarchy_weights(), 655, max_epochs=3, seed=4
    )
    selected_df = select_sampled_documents(
        docs, sampled_df, make_hierarchy_weights(), seed=4
    ).select("doc_id", "epoch")
    assert sorted(selected_df.collect()) == sorted(
        sampled_df.select("doc_id", "epoch").collect()
    )
    assert "hashpartitioning" not in get_physical_plan(selected_df)


def test_source_mix_query_matches_domain_weights(spark, medium_data):
    sampled_tokens = sum_sampled_tokens_by(
        queries.weighted_source_mix(spark, medium_data).collect(), "domain"
    )
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        assert abs(sampled_tokens[domain] - weight * sampled_tokens.total()) <= 1


def test_edge_case_rows_and_empty_inputs(odd_documents):
    docs = odd_documents
    levels = {"lang": F.lit(1), "source": F.sqrt(AVAILABLE_TOKENS_COLUMN)}
    full_sample = sample_weighted_mix(
        docs, levels, 10**9, tokens_column="n_chars"
    ).collect()
    assert sorted(row.doc_id for row in full_sample) == [3, 4, 5, 6, 7]
    assert all(row.tokens_taken == row.n_chars for row in full_sample)
    assert sample_weighted_mix(docs, levels, 0, tokens_column="n_chars").count() == 0
    assert (
        sample_weighted_mix(docs.limit(0), levels, 9, tokens_column="n_chars").count()
        == 0
    )
