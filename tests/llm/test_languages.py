"""Tests for language identification. The sample sentences are synthetic."""

from itertools import product

import numpy as np
import pytest

from sitegauge.llm import queries
from sitegauge.llm.languages import fit_language_model, identify_languages
from sitegauge.llm.viterbi import viterbi_runs
from sitegauge.llm.words import find_words
from tests.llm.support import (
    SENTENCE,
    collect_by_id,
    documents,
    make_documents_df,
    read_table_rows,
)

SAMPLES = {
    "en": f"{SENTENCE} where the children play with their friends",
    "de": "der Fluss fließt an der alten Mühle vorbei und durch die stille Stadt mit ihren Häusern",
    "ru": "река течёт мимо старой мельницы в тихий город",
    "zh": "河水流过古老的磨坊 进入安静的小镇",
    "ja": "川は古い水車のそばを流れて静かな町に入ります",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in SAMPLES.items()]
    return fit_language_model(documents(spark, [*rows, rows[0], (1, "no label", None)]))


def collect_language_predictions(spark, model, *texts):
    return (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )


def test_find_words_splits_on_script_change_and_keeps_combining_marks():
    text = "\u0301 cafe\u0301, 42x мирpeace हिन्दी 😀𠀀"
    words = find_words(text)
    actual = [
        text[start : start + length]
        for start, length in zip(words.starts, words.lengths)
    ]
    assert actual == ["cafe\u0301", "x", "мир", "peace", "हिन्दी", "𠀀"]


@pytest.mark.parametrize("stretch_words", [1, 2, 512])
def test_viterbi_matches_brute_force(stretch_words):
    rng, penalty = np.random.default_rng(1), 1.5
    bounds = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(size=(bounds[-1], 3)) * 2
    scores[::5, 0] = -np.inf

    def score_path(first, labels):
        switches = sum(a != b for a, b in zip(labels, labels[1:]))
        return (
            sum(scores[i, label] for i, label in enumerate(labels, first))
            - penalty * switches
        )

    decoded = viterbi_runs(scores, bounds, penalty, stretch_words)
    for first, end, runs in zip(bounds, bounds[1:], decoded):
        best = max(
            product(range(3), repeat=end - first),
            key=lambda path: score_path(first, path),
        )
        assert (
            tuple(label for start, stop, label in runs for _ in range(start, stop))
            == best
        )


@pytest.mark.parametrize("clarity", [0.0, 0.01, 0.5, 5.0])
def test_chunked_viterbi_matches_single_pass_at_any_score_scale(clarity):
    scores = (np.random.default_rng(2).normal(size=(3000, 4)) * clarity).astype(
        np.float32
    )
    bounds = np.array([0, 0, 64, 2900, 3000, 3000])
    single_pass_runs = list(
        viterbi_runs(scores, bounds, 12.0, stretch_words=len(scores))
    )
    assert (
        list(viterbi_runs(scores, bounds, 12.0, stretch_words=32)) == single_pass_runs
    )


def test_detects_short_span_at_end_of_long_text(spark, model):
    english = f"{SAMPLES['en']}. " * 50_000
    (result,) = collect_language_predictions(spark, model, english + SAMPLES["de"])
    assert result.spans == [
        (0, len(english), "en"),
        (len(english), len(result.text), "de"),
    ]


def test_segments_mixed_language_text_but_ignores_loanwords(spark, model):
    parts = [f"🙂 {SAMPLES['en']}. ", f"{SAMPLES['de']}! ", "город ", SAMPLES["en"]]
    mixed, loanword = collect_language_predictions(
        spark, model, "".join(parts), f"{SENTENCE} Mühle {SENTENCE}"
    )
    spans = [(mixed.text[span.start : span.end], span.lang) for span in mixed.spans]
    assert spans == list(zip(parts, ["en", "de", "ru", "en"]))
    assert mixed.lang_pred == "en" and 0.6 < mixed.score < 0.8
    assert [span.lang for span in loanword.spans] == ["en"] and loanword.score > 0.99


def test_script_restricts_candidate_languages(spark, model):
    unseen, han, kana, unknown = collect_language_predictions(
        spark, model, "щщщ", "安静的河水", "ぬぬ水", "ποτάμι"
    )
    assert (unseen.lang_pred, unseen.score) == ("ru", 1.0)
    assert (han.lang_pred, kana.lang_pred) == ("zh", "ja")
    assert (unknown.lang_pred, unknown.score) == ("en", 0.0)


def test_handles_partition_without_letters(spark, model):
    assert [
        row.lang_pred
        for row in collect_language_predictions(spark, model, None, "", "12 ?")
    ] == ["und"] * 3


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_data, "documents")
    }
    rows = queries.document_languages(spark, medium_data).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in rows) >= 0.98 * len(rows) > 0
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_empty_inputs(odd_documents):
    rows = identify_languages(
        odd_documents, fit_language_model(odd_documents)
    ).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        has_letters = row.doc_id not in (1, 2, 3, 4)
        expected = (
            ("en", 1.0, [(0, len(row.text), "en")]) if has_letters else ("und", 0.0, [])
        )
        assert (row.lang_pred, row.score, row.spans) == expected
    untrained = fit_language_model(odd_documents.limit(0))
    assert set(
        collect_by_id(
            identify_languages(odd_documents, untrained), "lang_pred"
        ).values()
    ) == {"und"}
    assert identify_languages(odd_documents.limit(0), untrained).count() == 0
