"""Licence detection by Dice similarity over word bigrams, using only Spark SQL functions.

A licence may be a whole document or a small part of one, so templates are compared against
*passages*: the full text, each paragraph, each line and each sentence.

For sets of a and b bigrams, Dice = 2 * shared / (a + b). A threshold t can only be reached if the
smaller set is at least t / (2 - t) times the size of the larger. This size filter selects a
passage's candidate templates through an equi-join on size.

The same bound limits how many of a template's bigrams a match can miss. If it can miss m, it must
contain at least one of any m + 1 (prefix filtering). The longest bigrams form the prefix, stored in
the `telling` column, because they are rare in ordinary prose. A text with no prefix bigram is
dropped before it is split into passages. Document text is never shuffled.

A short notice is mostly boilerplate, which can reach the threshold on its own. A template may
therefore list required *names*, such as the licence name and version. A passage must then contain
all their bigrams and must not add a negation such as "not".
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.llm.license_templates import LicenseTemplate, default_templates
from sitegauge.operators.frames import with_pinned_column

MIN_DICE = 0.8

# Caps the size of the template broadcast. The full SPDX list is about a third of this.
MAX_TEMPLATE_CHARS = 16 << 20

# Text that varies between copies of a licence: copyright lines, URLs and list markers.
_VARIABLE_PARTS_PATTERN = (
    r"(?m)(?:copyright|©)[ ©(c)]{0,8}\d{4}[^\n]{0,100}?(?=all rights reserved|\.\s|$)"
    r"|https?://\S+"
    r"|^[^\w\n]{0,12}(?:\d{1,2}|[a-d])[.)](?= )"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.\d+)?"

# Words that negate a notice. Tokenisation splits on apostrophes, hence "isn" and "aren".
_NEGATION_WORDS = [
    "not",
    "never",
    "no",
    "neither",
    "nor",
    "isn",
    "aren",
    "formerly",
    "previously",
]

# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?|]\s")

# Prevents rounding error from dropping a pair that lies exactly on a bound.
_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate | tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect the licences in each document, returning its id, `license`, `dice` and `matches`.

    `templates` are (licence id, text) pairs, and a licence may have several. Each passage matches
    the template with the highest coefficient, if that reaches `min_dice`. `matches` lists every
    detected licence with its best coefficient, ordered by the most bigrams shared with a passage,
    so a full text ranks above a short notice. `license` and `dice` come from the first match. All
    ties go to the smaller licence id.

    A document with no match, including a null or empty one, has a null `license`, a `dice` of 0 and
    empty `matches`. Rows with the same id, or with a null id, are grouped as one document. Empty
    input gives empty output. Other columns are ignored, and texts are not truncated.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    size_ratio = min_dice / (2 - min_dice) - _TOLERANCE
    templates = (
        default_templates()
        if templates is None
        else [LicenseTemplate(*t) for t in templates]
    )
    template_df = _build_template_df(docs.sparkSession, templates, size_ratio)
    docs = docs.select(id_column, F.col(text_column).cast("string")).toDF("id", "text")

    min_size = F.ceil(F.col("template_size") * size_ratio).cast("int")
    max_size = F.floor(F.col("template_size") / size_ratio).cast("int")
    templates_by_size = template_df.select(
        "template", F.explode(F.sequence(min_size, max_size)).alias("size")
    )
    matched_pairs = (
        _extract_passages(docs, template_df, size_ratio)
        .join(F.broadcast(templates_by_size), "size")
        .join(F.broadcast(template_df), "template")
        .filter(F.size(F.array_except("required", "bigrams")) == 0)
        .filter(
            (F.size("required") == 0)
            | (F.size(F.array_except("denials", "own_denials")) == 0)
        )
        .withColumn("shared", F.size(F.array_intersect("bigrams", "template_bigrams")))
        .withColumn(
            "dice", 2 * F.col("shared") / (F.col("size") + F.col("template_size"))
        )
        .filter(F.col("dice") >= min_dice - _TOLERANCE)
    )
    return _aggregate_matches_by_document(docs, matched_pairs).withColumnRenamed(
        "id", id_column
    )


def normalise(text: Column) -> Column:
    """Lowercase the text, unify licence/license and strip variable parts, keeping line breaks."""
    standardised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(standardised, _VARIABLE_PARTS_PATTERN, " ")


def _add_words(rows: DataFrame, passage: Column) -> DataFrame:
    return with_pinned_column(rows, "words", _words(passage))


def _words(passage: Column) -> Column:
    return F.regexp_extract_all(passage, F.lit(_WORD_PATTERN), 0)


def _find_negations() -> Column:
    return F.array_intersect(F.lit(_NEGATION_WORDS), "words")


def _map_bigrams(
    func: Callable[[Column, Column], Column], words: Column | None = None
) -> Column:
    """Apply `func` to each adjacent pair in `words`, which defaults to the "words" column."""
    words = F.col("words") if words is None else words
    next_words = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(next_words, lambda word, i: func(words[i], word))


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate], size_ratio: float
) -> DataFrame:
    """Build each template's distinct, prefix (`telling`) and `required` bigrams as 64-bit hashes."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARS} characters.")
    templates_json = json.dumps(
        [[license_id, text, *names] for license_id, text, names in templates]
    )
    exploded = F.posexplode(F.from_json(F.lit(templates_json), "array<array<string>>"))
    raw_df = spark.range(1, numPartitions=1).select(exploded.alias("template", "parts"))
    name_words = F.transform(
        F.slice("parts", 3, F.size("parts")), lambda name: _words(normalise(name))
    )
    required = F.flatten(
        F.transform(name_words, lambda words: _map_bigrams(F.xxhash64, words))
    )
    length_hash_pairs = _map_bigrams(
        lambda a, b: F.struct(F.length(F.concat(a, b)), F.xxhash64(a, b))
    )
    longest_first = F.sort_array(F.array_distinct(length_hash_pairs), asc=False)["col2"]
    size = F.size("bigrams")
    max_missing = size - F.ceil(size * size_ratio).cast("int")
    longest_required = F.slice(F.array_intersect("bigrams", "required"), 1, 1)
    prefix_bigrams = F.when(F.size(longest_required) > 0, longest_required).otherwise(
        F.slice("bigrams", 1, max_missing + 1)
    )
    return materialize(
        _add_words(raw_df, normalise(F.col("parts")[1]))
        .transform(with_pinned_column, "bigrams", longest_first)
        .filter(size > 0)
        .withColumn("required", required)
        .select(
            "template",
            F.col("parts")[0].alias("license"),
            F.col("bigrams").alias("template_bigrams"),
            size.alias("template_size"),
            prefix_bigrams.alias("telling"),
            "required",
            _find_negations().alias("own_denials"),
        )
    )


def _extract_passages(
    docs: DataFrame, template_df: DataFrame, size_ratio: float
) -> DataFrame:
    """Return each passage's `size` and the subset of its `bigrams` that occur in any template.

    Only that subset can be shared, so the size bound applies to it too and prunes ordinary prose.
    """
    text = F.col("text")
    bigram_hashes = _map_bigrams(F.xxhash64)
    passages = F.concat(
        F.array(text), *(F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
    )
    return (
        with_pinned_column(docs, "text", normalise(text))
        .transform(_add_words, text)
        .withColumn("bigrams", bigram_hashes)
        .filter(F.size(_filter_known_bigrams(template_df, "telling")) > 0)
        .select("id", F.explode(F.array_distinct(passages)).alias("text"))
        .transform(_add_words, text)
        .transform(with_pinned_column, "bigrams", F.array_distinct(bigram_hashes))
        .withColumn("size", F.size("bigrams"))
        .transform(
            with_pinned_column,
            "bigrams",
            _filter_known_bigrams(template_df, "template_bigrams"),
        )
        .filter(F.size("bigrams") >= F.col("size") * size_ratio)
        .select("id", "size", "bigrams", _find_negations().alias("denials"))
        .withColumn("passage", F.xxhash64("size", "bigrams", "denials"))
    )


def _filter_known_bigrams(template_df: DataFrame, column: str) -> Column:
    """Filter a row's `bigrams` to those that appear in `column` of any template."""
    vocabulary = template_df.select(F.explode(column)).distinct().collect()
    sql_literals = ", ".join(f"{row[0]}L" for row in vocabulary) or "NULL"
    return F.expr(f"filter(bigrams, bigram -> bigram IN ({sql_literals}))")


def _aggregate_matches_by_document(
    docs: DataFrame, matched_pairs: DataFrame
) -> DataFrame:
    best_match = F.min_by(
        F.struct("license", "dice", "shared"), F.struct(-F.col("dice"), "license")
    )
    per_license = (
        matched_pairs.groupBy("id", "passage")
        .agg(best_match.alias("closest"))
        .groupBy("id", "closest.license")
        .agg(
            (-F.max("closest.shared")).alias("order"),
            F.max("closest.dice").alias("dice"),
        )
        .select("id", F.struct("order", "license", "dice").alias("match"))
    )
    sorted_matches = F.transform(
        F.sort_array(F.collect_list("match")), lambda m: m.dropFields("order")
    )
    top_match = F.get("matches", 0)
    return (
        per_license.unionByName(docs.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(sorted_matches.alias("matches"))
        .select(
            "id",
            top_match["license"].alias("license"),
            F.coalesce(top_match["dice"], F.lit(0.0)).alias("dice"),
            "matches",
        )
    )
