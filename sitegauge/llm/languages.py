"""Span-level language identification for mixed-language text.

A word's script rules out the languages that do not use it. The remaining languages score the word
on letter, trigram and whole-word features. The Viterbi algorithm then finds the highest-scoring
label sequence for a text's words, with a penalty for every language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.llm.ids import sample_per_class
from sitegauge.llm.texts import (
    split_on_word_boundaries,
    add_package_to_worker_path,
    iter_text_slices,
    sanitize_text,
    with_text_columns,
)
from sitegauge.llm.viterbi import viterbi_runs
from sitegauge.llm.words import NUM_FEATURE_KINDS, NUM_SCRIPTS, Words, find_words

UNDETERMINED = "und"

# Approximate cap on the number of training documents per language.
EXAMPLES_PER_LANGUAGE = 20_000
MAX_LANGUAGES = 1024

# In log-likelihood units. Each word's margin is capped at `_MAX_WORD_MARGIN`, so a span embedded
# in another language with the same script needs at least five words.
SWITCH_PENALTY = 12.0
_MAX_WORD_MARGIN = 6.0

# Letters and trigrams overlap, so they are down-weighted relative to independent observations.
_FEATURE_TYPE_WEIGHTS = np.array([0.25, 0.5, 1.0], np.float32)

# Interpolation weight of the all-language average in each language's distribution.
_SMOOTHING = 0.05

# A language uses a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.01

# Hash buckets per feature kind, across all languages. This caps the model size at 48 MB.
_TOTAL_BUCKETS = 1 << 22
_MAX_BUCKETS = 1 << 16

_PART_CHARS = 1 << 18
_SLICE_BYTES_TIMES_LANGUAGES = 32 << 20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Feature log-likelihoods and script usage per language, most frequent language first."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a word-by-language score matrix, with 0 for the best and -inf if ruled out."""
        buckets = self.log_likelihoods.shape[2]
        word_offsets = words.first_letters
        letters, trigrams, whole_words = (
            (hashes % buckets).astype(np.intp) for hashes in words.features
        )
        scores = np.array(
            [
                np.add.reduceat(table[0][letters] + table[1][trigrams], word_offsets)
                + table[2][whole_words]
                for table in self.log_likelihoods
            ]
        )
        is_known_script = self.uses_script.any(axis=0)
        script_mask = np.where(self.uses_script | ~is_known_script, 0, -np.inf).astype(
            np.float32
        )
        script_mask = script_mask[:, words.scripts]
        scores = scores * is_known_script[words.scripts]
        return (
            np.maximum(scores - (scores + script_mask).max(axis=0), -_MAX_WORD_MARGIN)
            + script_mask
        ).T


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on feature counts of labelled texts. Null labels and texts add no counts."""
    add_package_to_worker_path(docs.sparkSession)
    labelled_df = docs.select(
        F.col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    ).dropna(subset="label")
    label_counts = (
        labelled_df.groupBy("label").count().orderBy(F.desc("count"), "label")
    )
    languages = tuple(row.label for row in label_counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values."
        )
    buckets = min(_MAX_BUCKETS, _TOTAL_BUCKETS // max(1, len(languages)))
    sparse_counts = (
        sample_per_class(labelled_df, "label", F.col("text"), examples_per_language)
        .mapInArrow(
            partial(_count_features, languages=languages, buckets=buckets),
            "cell long, seen long",
        )
        .groupBy("cell")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    counts = np.zeros((len(languages), NUM_FEATURE_KINDS + 1, buckets), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["seen"].to_numpy()
    freqs = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    feature_freqs = freqs[:, :NUM_FEATURE_KINDS]
    script_freqs = freqs[:, NUM_FEATURE_KINDS, :NUM_SCRIPTS]
    background_freqs = feature_freqs.sum(axis=0) / max(1, len(languages)) + 1 / buckets
    smoothed = (1 - _SMOOTHING) * feature_freqs + _SMOOTHING * background_freqs
    log_likelihoods = np.log(smoothed) * _FEATURE_TYPE_WEIGHTS[:, None]
    return LanguageModel(languages, log_likelihoods, script_freqs >= _MIN_SCRIPT_SHARE)


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language, kind and bucket. Scripts count as an extra kind."""
    counts = np.zeros((len(languages), NUM_FEATURE_KINDS + 1, buckets), np.int64)
    for batch in batches:
        for language in pc.unique(batch["label"]).to_pylist():
            tables = counts[languages.index(language)]
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["label"], language))
            ):
                for _, chunk in split_on_word_boundaries(" ".join(texts), _PART_CHARS):
                    words = find_words(chunk)
                    for table, hashes in zip(tables, [*words.features, words.scripts]):
                        table += np.bincount(
                            hashes % np.uint32(buckets), minlength=buckets
                        )
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "seen": counts.flat[nonzero_idx]})


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's `spans`, its main language `lang_pred` and a `score` from 0 to 1.

    Spans are (start, end, lang) in code points and cover the whole text. The score is the fraction
    of letters in spans of the main language, with each span weighted by its label's confidence.
    Ties go to the language with more training examples.

    A text that is null or has no letters is `UNDETERMINED`, with score 0 and no spans, as is every
    text if the model has no languages. A text written only in scripts unseen in training gets the
    most frequent language and score 0. Every row is kept and labelled independently on its full
    text, so duplicate rows get the same result and empty input gives empty output. Existing columns
    with the same names as the output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        text_column,
        _RESULT_SCHEMA,
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        _SLICE_BYTES_TIMES_LANGUAGES // max(4, len(model.languages)),
    )


def _identify_batch(
    texts: list[str], model: LanguageModel, switch_penalty: float
) -> Iterator[tuple]:
    if not model.languages:
        yield from [(UNDETERMINED, 0.0, [])] * len(texts)
        return
    chunk_results = []
    for offset, chunk in split_on_word_boundaries(" ".join([*texts, ""]), _PART_CHARS):
        words = find_words(chunk)
        scores = model.word_scores(words)
        chunk_results.append(
            (words.starts + offset, words.lengths, words.scripts, scores)
        )
    starts, lengths, scripts, scores = map(np.concatenate, zip(*chunk_results))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_offsets = np.searchsorted(starts, text_starts)
    known_script_lengths = lengths * model.uses_script.any(axis=0)[scripts]
    for text, text_start, runs in zip(
        texts, text_starts, viterbi_runs(scores, word_offsets, switch_penalty)
    ):
        if not runs:
            yield UNDETERMINED, 0.0, []
            continue
        weighted_letter_counts = np.zeros(len(model.languages))
        for start, end, label in runs:
            run_scores = scores[start:end].sum(axis=0, dtype=np.float64)
            confidence = np.exp(run_scores[label] - np.logaddexp.reduce(run_scores))
            weighted_letter_counts[label] += (
                confidence * known_script_lengths[start:end].sum()
            )
        boundaries = [
            0,
            *(int(starts[start] - text_start) for start, _, _ in runs[1:]),
            len(text),
        ]
        spans = list(
            zip(
                boundaries,
                boundaries[1:],
                (model.languages[label] for _, _, label in runs),
            )
        )
        main_fraction = (
            weighted_letter_counts.max() / lengths[runs[0][0] : runs[-1][1]].sum()
        )
        yield model.languages[weighted_letter_counts.argmax()], min(
            1.0, main_fraction
        ), spans
