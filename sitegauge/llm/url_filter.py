"""Allow or block pages by URL alone, before anything is downloaded or parsed.

Rules and blocklists take precedence. Other URLs are classified by gradient-boosted trees using
lexical features and *suffix statistics*: a target encoding of how often labelled hosts with the
same top-level domain, domain or file extension were blocked.

Hosts are hashed into folds, and a URL's statistics are computed out-of-fold. This keeps a host's
own label from leaking into its features, so seen and unseen hosts are scored the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize, materialize_with_metric
from sitegauge.llm.ids import sample_per_class
from sitegauge.llm.texts import make_temp_column_name
from sitegauge.llm.url_features import (
    lexical_features,
    url_suffixes,
    url_host,
    url_path,
)
from sitegauge.llm.url_rules import ALLOW, BLOCK, Rule, with_best_rule
from sitegauge.operators.frames import with_pinned_column
from sitegauge.operators.joins import MAX_BROADCAST_IDS

# Approximate maximum number of training URLs sampled per class (blocked and allowed).
EXAMPLES_PER_LABEL = 20_000

# URLs with a risk at or above this threshold are blocked.
BLOCK_THRESHOLD = 0.5

_NUM_FOLDS = 4
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class UrlModel:
    """The model returned by `fit_url_model`. If `trees` is None, every URL has a risk of 0."""

    trees: GBTClassificationModel | None = None
    suffix_counts: DataFrame | None = None

    def save(self, folder: str) -> None:
        """Write the model to a new `folder`, for batch and streaming jobs to `load`.

        Raises `ValueError` if the model has no trees, as those jobs would silently allow every URL.
        """
        if self.trees is None:
            raise ValueError(
                "The model has no trees. Fit it on blocked and allowed URLs."
            )
        self.suffix_counts.write.parquet(f"{folder}/suffix_counts")
        self.trees.save(f"{folder}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlModel:
        """Load the model saved in `folder`. Its risk scores are identical to the original's."""
        suffix_counts = spark.read.parquet(f"{folder}/suffix_counts")
        trees = GBTClassificationModel.load(f"{folder}/trees")
        return cls(trees, _broadcast_if_small(suffix_counts, suffix_counts.count()))


def label_by_host_words(
    pages: DataFrame, keywords: Iterable[str], url_column: str = "url"
) -> DataFrame:
    """Bootstrap (url, blocked) labels for an unlabelled crawl from a keyword blocklist.

    A URL is blocked if its host contains a keyword, or its -s plural, delimited by non-letters.
    """
    pattern = "|".join(re.escape(keyword.lower()) for keyword in keywords) or "(?!)"
    has_keyword = url_host(F.col(url_column)).rlike(
        f"(?<![a-z])(?:{pattern})s?(?![a-z])"
    )
    return pages.select(F.col(url_column).alias("url"), has_keyword.alias("blocked"))


def fit_url_model(
    labelled: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    trees: int = 20,
    depth: int = 4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Fit gradient-boosted trees on a stratified sample, weighted to represent all labelled URLs.

    Null URLs and labels are ignored. URLs are deduplicated, and one with conflicting labels counts
    as blocked. If either class has no examples, as with empty input, the model has no trees. The
    result does not depend on row order or partitioning.
    """
    url = F.col("url")
    url_labels = (
        labelled.groupBy(F.col(url_column).cast("string").alias("url"))
        .agg(F.max(F.col(label_column).cast("boolean")).alias("blocked"))
        .dropna()
    )
    examples, (num_examples, num_blocked) = materialize_with_metric(
        sample_per_class(materialize(url_labels), "blocked", url, examples_per_label),
        F.struct(F.count("*"), F.count_if("blocked")),
    )
    if not 0 < num_blocked < num_examples:
        return UrlModel()
    suffix_counts = _broadcast_if_small(
        *materialize_with_metric(_count_suffixes_out_of_fold(examples), F.count("*"))
    )
    train_df = (
        _with_features(examples, url, suffix_counts, "features")
        .withColumn("label", F.col("blocked").cast("double"))
        .repartition(1 + num_examples // _EXAMPLES_PER_TASK, url)
        .sortWithinPartitions(url)
    )
    classifier = GBTClassifier(
        weightCol="stands_for", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0
    )
    return UrlModel(classifier.fit(materialize(train_df)), suffix_counts)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    block_threshold: float = BLOCK_THRESHOLD,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule`, predicted `risk` and final `verdict`.

    A matching rule determines the verdict. Otherwise it is "block" if the risk is at least
    `block_threshold`, else "allow". If several rules match, the longest takes precedence, then the
    one with the longer host, then a block rule. A DataFrame of rules is joined, which scans `pages`
    twice and shuffles it, so drop large columns first. With a list of rules, `pages` may also be a
    streaming DataFrame, such as a crawler's queue.

    Every row is kept and evaluated independently on its full URL, so duplicate rows get the same
    result and empty input gives empty output. A URL that is null or has no "://" gets an empty host
    and path, and no rule. Existing columns with the same names are overwritten.
    """
    url = F.col(url_column).cast("string")
    rule_column = make_temp_column_name("rule")
    url_parts = {"host": url_host(url), "path": url_path(url)}
    scored = _with_risk(pages, url, model).withColumns(url_parts)
    model_verdict = F.when(F.col("risk") >= block_threshold, BLOCK).otherwise(ALLOW)
    output_columns = {
        "rule": F.col(rule_column)[0],
        "verdict": F.coalesce(F.col(rule_column)[1], model_verdict),
    }
    return (
        with_best_rule(scored, rules, rule_column)
        .withColumns(output_columns)
        .drop(rule_column)
    )


def cross_validate_by_host(
    labelled: DataFrame, num_folds: int = 3, **fit_options: int
) -> DataFrame:
    """Return out-of-fold predictions (url, blocked, risk), with folds grouped by host.

    Scores on training hosts are optimistic, so use these risks to choose `block_threshold`. Rows
    with a null URL or label are dropped, duplicates are kept, and empty input gives empty output.
    """
    url = F.col("url")
    df = materialize(labelled.select(url, F.col("blocked").cast("boolean")).dropna())
    fold = F.crc32(url_host(url)) % num_folds
    fold_predictions = (
        _with_risk(
            df.filter(fold == i),
            url,
            fit_url_model(df.filter(fold != i), **fit_options),
        )
        for i in range(num_folds)
    )
    return reduce(DataFrame.unionByName, fold_predictions)


def _with_risk(pages: DataFrame, url: Column, model: UrlModel) -> DataFrame:
    if model.trees is None:
        return pages.withColumn("risk", F.lit(0.0))
    features_column = make_temp_column_name("features")
    probability_column = make_temp_column_name("chances")
    trees = (
        model.trees.copy()
        .setFeaturesCol(features_column)
        .setProbabilityCol(probability_column)
    )
    trees.setRawPredictionCol("").setPredictionCol("")
    scored = trees.transform(
        _with_features(pages, url, model.suffix_counts, features_column)
    )
    return scored.withColumn("risk", vector_to_array(probability_column)[1]).drop(
        features_column, probability_column
    )


def _broadcast_if_small(suffix_counts: DataFrame, row_count: int) -> DataFrame:
    return (
        F.broadcast(suffix_counts) if row_count <= MAX_BROADCAST_IDS else suffix_counts
    )


def _assign_fold(url: Column) -> Column:
    return F.pmod(F.xxhash64(url_host(url)), F.lit(_NUM_FOLDS)).cast("int")


def _suffix_keys(url: Column) -> list[Column]:
    return [
        F.xxhash64(F.lit(kind), suffix) for kind, suffix in url_suffixes(url).items()
    ]


def _count_suffixes_out_of_fold(examples: DataFrame) -> DataFrame:
    """For each suffix and fold, count the blocked and allowed hosts in the other folds.

    Counting hosts rather than URLs keeps one large site from dominating its suffix.
    """
    url, blocked = F.col("url"), F.col("blocked")
    out_of_fold_masks = (F.col("fold") != fold for fold in range(_NUM_FOLDS))
    counts = (
        F.array(F.count_if(mask & blocked), F.count_if(mask & ~blocked))
        for mask in out_of_fold_masks
    )
    suffix = F.explode(F.array(*_suffix_keys(url))).alias("suffix")
    return (
        examples.select(
            suffix, F.xxhash64(url_host(url)), _assign_fold(url).alias("fold"), blocked
        )
        .distinct()
        .groupBy("suffix")
        .agg(F.array(*counts).alias("counts"))
    )


def _with_features(
    df: DataFrame, url: Column, suffix_counts: DataFrame, output_column: str
) -> DataFrame:
    """Add the feature vector as `output_column`. Unseen suffixes get 0 hosts and a 0.5 block rate."""
    features, temp_columns = list(lexical_features(url).values()), [
        make_temp_column_name("fold")
    ]
    df = df.withColumn(temp_columns[0], _assign_fold(url))
    for suffix_key in _suffix_keys(url):
        key_column, counts_column = make_temp_column_name(
            "suffix"
        ), make_temp_column_name("counts")
        df = df.join(
            suffix_counts.toDF(key_column, counts_column),
            suffix_key == F.col(key_column),
            "left",
        )
        blocked, allowed = (
            F.zeroifnull(F.col(counts_column)[F.col(temp_columns[0])][i])
            for i in (0, 1)
        )
        features += [(blocked + 1) / (blocked + allowed + 2), blocked + allowed]
        temp_columns += [key_column, counts_column]
    features_df = with_pinned_column(
        df, output_column, F.array(*(feature.cast("double") for feature in features))
    )
    return features_df.withColumn(output_column, array_to_vector(output_column)).drop(
        *temp_columns
    )
