"""Toxicity scoring with a weighted lexicon, either hand-written or learnt from labelled data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sitegauge.folders import materialize, materialize_with_metric
from sitegauge.llm.ids import sample_per_class
from sitegauge.llm.lexicon_matching import LexiconMatcher, fold, normalise_separators
from sitegauge.llm.texts import with_text_columns
from sitegauge.operators.frames import with_pinned_column
from sitegauge.operators.joins import join_by_id

# Texts that score at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Smoothing added to the word count, so that one mild word does not flag a short text.
LENGTH_PADDING = 300

# Approximate maximum number of training documents sampled per class (toxic and clean).
EXAMPLES_PER_LABEL = 30_000

# Every task holds the whole lexicon in memory. This limit allows about half a million entries.
MAX_LEXICON_BYTES = 4 << 20

# Near-duplicate detection: Jaccard threshold, words per shingle and bottom-k MinHash sketch size.
_MIN_SIMILARITY = 0.8
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 64

# Minimum ratio of a learnt term's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 15

# Minimum toxic examples per term. Every text has unique words, so one example is not evidence.
MIN_EXAMPLES = 2

# Prior on the number of abusive terms. It determines how much evidence a term needs.
_EXPECTED_ENTRIES = 100
_STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries and exception phrases, both in `LexiconMatcher` syntax.

    `borderline` is the density (weight per word) at which a text scores `TOXICITY_THRESHOLD`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    borderline: float = 0.001

    @cached_property
    def matcher(self) -> LexiconMatcher:
        """The matching automaton, built lazily on first use in a task."""
        return LexiconMatcher(self.weights, self.exceptions)


# Common abusive English terms, with exceptions for harmless phrases that contain an insult.
STARTER_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ["fuck*", "motherfuck*", "kill yourself", "piece of shit"], 1.0
        ),
        **dict.fromkeys(
            ["asshole*", "bitch", "cunt", "dickhead*", "dumbass", "scumbag*"], 0.8
        ),
        **dict.fromkeys(
            ["bastard", "idiot", "idiots", "imbecile", "moron", "morons"], 0.5
        ),
        **dict.fromkeys(["dumb", "jerk", "shit", "shut up", "stupid"], 0.25),
    },
    exceptions=(
        "bastard file",
        "circus clown",
        "clean and jerk",
        "clown fish",
        "idiot proof",
        "idiot savant",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
    ),
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, `is_toxic`, `density` and the matched `terms`.

    Density is the total weight of all matches per word. Every row is kept and scored independently
    on its full text, so duplicate rows get the same score and empty input gives empty output. Null
    or empty text scores 0. Existing columns with the same names are overwritten.
    """

    def score_batch(texts: list[str]) -> list[tuple[float, list[str]]]:
        results = []
        for folded in map(fold, texts):
            matches = lexicon.matcher.find(folded)
            weight = max(0.0, sum(lexicon.weights[entry] for entry in matches))
            results.append(
                (
                    weight / (folded.count(" ") - 1 + LENGTH_PADDING),
                    sorted(set(matches)),
                )
            )
        return results

    density_df = with_text_columns(
        docs, text_column, "density double, terms array<string>", score_batch
    )
    odds = (F.col("density") / lexicon.borderline) ** 2 * (
        TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD)
    )
    score = odds / (1 + odds)
    return density_df.withColumns(
        {"score": score, "is_toxic": score >= TOXICITY_THRESHOLD}
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Extend `base_lexicon` with the words and stems that predict a label of 1.

    Base entries that the labels contradict are dropped, and `borderline` is tuned to minimise
    classification errors. Null ids, texts and labels are ignored, and a document with conflicting
    labels counts as toxic. Exact duplicates are removed, as are near-duplicates with the same
    minimum five-word shingle hash and an estimated Jaccard similarity of at least 0.8.

    Returns `base_lexicon` if either class has no examples, as with empty input. Every term with
    enough evidence is included; raises `ValueError` if they exceed `MAX_LEXICON_BYTES`.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.max(F.col(label_column).cast("int") == 1).alias("toxic"))
        .dropna()
    )
    sampled = sample_per_class(doc_labels, "toxic", F.col("id"), examples_per_label)
    examples = _drop_near_duplicate_examples(
        join_by_id(texts.dropna(), sampled, "id", "inner")
    )

    totals = F.struct(F.count("*"), F.sum("toxic"), F.sum("clean"))
    word_counts, (vocab_size, toxic_total, clean_total) = materialize_with_metric(
        _count_words_by_label(examples, base_lexicon), totals
    )
    if not toxic_total or not clean_total:
        return base_lexicon
    scorer = _TermScorer(
        toxic_total, clean_total, max(1.0, math.log(vocab_size / _EXPECTED_ENTRIES))
    )
    lexicon = _extend_lexicon(
        base_lexicon, scorer.weights(word_counts, base_lexicon.weights)
    )
    return replace(lexicon, borderline=_tune_threshold(examples, lexicon))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples, so that the words of a frequently copied text are not overcounted.

    Texts are bucketed by label and minimum shingle hash, then compared with the most frequent text
    in their bucket.
    """
    shingle_hashes = F.transform(
        "words",
        lambda _, i: F.hash(*(F.get("words", i + n) for n in range(_SHINGLE_WORDS))),
    )
    sketch = F.slice(F.array_distinct(F.sort_array(shingle_hashes)), 1, _SKETCH_SIZE)
    texts = materialize(
        examples.groupBy(F.xxhash64("text").alias("digest"), "toxic", "stands_for")
        .agg(F.min("text").alias("text"), F.count("*").alias("copies"))
        .transform(with_pinned_column, "words", F.split("text", " "))
        .withColumn("sketch", sketch)
        .drop("words")
    ).withColumn("group", F.xxhash64(F.col("sketch")[0], "toxic"))
    canonical = F.max(F.struct("copies", "digest", "sketch")).alias("leader")
    canonical_df = (
        texts.groupBy("group")
        .agg(canonical, F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "leader.sketch")), 1, _SKETCH_SIZE
    )
    shared_hashes = F.array_intersect(
        union_sketch, F.array_intersect("sketch", "leader.sketch")
    )
    is_duplicate = (F.col("digest") != F.col("leader.digest")) & (
        F.array_size(shared_hashes) >= _MIN_SIMILARITY * F.array_size(union_sketch)
    )
    deduplicated = join_by_id(texts, canonical_df, "group", "left").filter(
        ~is_duplicate.eqNullSafe(True)
    )
    return deduplicated.select("text", "toxic", "stands_for")


def _count_words_by_label(examples: DataFrame, base_lexicon: Lexicon) -> DataFrame:
    """Count the toxic and clean examples that contain each word, ignoring exception phrases."""
    exceptions = [fold(phrase) for phrase in base_lexicon.exceptions]

    def extract_distinct_words(text: str) -> tuple[list[str]]:
        folded = normalise_separators(fold(text))
        for phrase in exceptions:
            folded = folded.replace(phrase, " ")
        return (list(set(folded.split())),)

    tokenized = with_text_columns(
        examples,
        "text",
        "words array<string>",
        lambda texts: map(extract_distinct_words, texts),
    )
    return (
        tokenized.select(F.explode("words").alias("term"), "toxic")
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )


@dataclass(frozen=True)
class _TermScorer:
    """Scores terms from their per-class counts.

    `all_toxic` and `all_clean` are the counts summed over all words. `doubt` is the prior log-odds
    against a term being toxic.
    """

    all_toxic: int
    all_clean: int
    doubt: float

    def lift(self, toxic: Column, clean: Column) -> Column:
        return (toxic / self.all_toxic) / ((clean + 0.5) / self.all_clean)

    def log_odds(self, toxic: Column, clean: Column) -> Column:
        """Return the log-odds that these counts indicate a toxic term rather than chance."""
        pooled_rate = (toxic + clean) / (self.all_toxic + self.all_clean)
        log_likelihood_ratio = sum(
            F.when(
                observed > 0, observed * F.log(observed / (pooled_rate * total))
            ).otherwise(0)
            for observed, total in [(toxic, self.all_toxic), (clean, self.all_clean)]
        )
        is_candidate = (toxic >= MIN_EXAMPLES) & (self.lift(toxic, clean) >= MIN_LIFT)
        return F.when(is_candidate, log_likelihood_ratio - self.doubt).otherwise(
            -math.inf
        )

    def weights(
        self, word_counts: DataFrame, base_weights: Mapping[str, float]
    ) -> dict[str, float]:
        """Merge learnt weights into `base_weights`, dropping entries that clean texts contradict."""
        total_bytes = F.zeroifnull(F.sum(F.octet_length("term")))
        scored_terms, total_bytes = materialize_with_metric(
            self._verdicts(word_counts, base_weights), total_bytes
        )
        if total_bytes > MAX_LEXICON_BYTES:
            raise ValueError(
                f"The labels mark {total_bytes} bytes of terms, too many for one lexicon."
            )
        weights = dict(base_weights)
        selected = set()
        covered_prefixes = set()
        for term, log_odds, weight, is_contradicted in sorted(
            scored_terms.collect(), key=_confidence_sort_key
        ):
            if is_contradicted:
                del weights[term]
            # When one stem is a prefix of another, keep only the one with higher confidence.
            prefixes = _get_stems(term[:-1]) if term[-1] == "*" else set()
            if (
                log_odds >= 0
                and term not in covered_prefixes
                and prefixes.isdisjoint(selected)
            ):
                weights[term] = max(weight, base_weights.get(term, 0.0))
                selected.add(term)
                covered_prefixes |= prefixes
        return weights

    def _verdicts(
        self, word_counts: DataFrame, base_weights: Mapping[str, float]
    ) -> DataFrame:
        """Return terms with enough evidence, plus base entries that clean texts contradict.

        A term's weight is a tenth of its log lift, times the probability that it is a toxic term.
        """
        toxic = F.col("toxic")
        clean = F.col("clean")
        own_counts = (F.col("own_toxic"), F.col("own_clean"))
        terms = word_counts.select("*", toxic, clean).toDF(
            *word_counts.columns, "own_toxic", "own_clean"
        )
        log_odds = F.col("log_odds")
        weight = F.log(self.lift(*own_counts)) / 10 / (1 + F.exp(-log_odds))
        is_benign = (clean > 1) & (self.lift(toxic + 1, clean) < MIN_LIFT)
        is_contradicted = F.col("term").isin(list(base_weights)) & is_benign
        return (
            terms.unionByName(self._stem_counts(word_counts))
            .withColumn("log_odds", self.log_odds(*own_counts))
            .filter((log_odds >= 0) | is_contradicted)
            .select("term", log_odds, weight, is_contradicted)
        )

    def _stem_counts(self, word_counts: DataFrame) -> DataFrame:
        """Aggregate word counts by proper prefix, for wildcard entries such as "idiot*".

        The `own_*` counts exclude words that already qualify as entries by themselves.
        """
        stem = F.concat(F.col("term").substr(F.lit(1), F.col("letters")), F.lit("*"))
        is_below_threshold = (self.log_odds(F.col("toxic"), F.col("clean")) < 0).cast(
            "int"
        )
        labels = ("toxic", "clean")
        return (
            word_counts.withColumns(
                {f"own_{label}": F.col(label) * is_below_threshold for label in labels}
            )
            .withColumn("letters", F.explode(F.lit(list(_STEM_LENGTHS))))
            .filter(F.length("term") > F.col("letters"))
            .groupBy(stem.alias("term"))
            .agg(
                *(
                    F.sum(name).alias(name)
                    for label in labels
                    for name in (label, f"own_{label}")
                )
            )
        )


def _confidence_sort_key(verdict: Row) -> tuple:
    return -verdict.log_odds, -len(verdict.term), verdict.term


def _get_stems(word: str) -> set[str]:
    return {f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)}


def _extend_lexicon(base_lexicon: Lexicon, weights: Mapping[str, float]) -> Lexicon:
    """Return `base_lexicon` with `weights`, adding the bare form of new stems as exceptions.

    A bare stem is often a harmless word, so it only counts if another entry matches it.
    """
    new_stems = {
        entry
        for entry in weights.keys() - base_lexicon.weights.keys()
        if entry[-1] == "*"
    }
    other_entries_matcher = LexiconMatcher(weights.keys() - new_stems)
    new_exceptions = sorted(
        stem[:-1] for stem in new_stems if not other_entries_matcher.find(fold(stem))
    )
    return replace(
        base_lexicon,
        weights=weights,
        exceptions=(*base_lexicon.exceptions, *new_exceptions),
    )


def _tune_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Grid-search the density threshold with the lowest weighted classification error.

    Ties go to the candidate closest to the lexicon's current `borderline`.
    """
    thresholds = [
        lexicon.borderline * 2 ** (step / 4) for step in sorted(range(-8, 25), key=abs)
    ]
    errors_by_threshold = dict(
        score_toxicity(examples, lexicon)
        .withColumn("option", F.explode(F.lit(thresholds)))
        .filter((F.col("density") >= F.col("option")) != F.col("toxic"))
        .groupBy("option")
        .agg(F.sum(F.col("stands_for").cast("decimal(24, 3)")))
        .collect()
    )
    return min(thresholds, key=lambda threshold: errors_by_threshold.get(threshold, 0))
