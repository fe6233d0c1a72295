"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import random
import time

import pytest

from sitegauge.llm.periodic_runs import find_periodic_runs
from sitegauge.llm.square_catching import catch_runs
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    SENTENCE,
    make_documents_df,
    get_physical_plan,
)


def reference_periodic_runs(words, min_length=12):
    """Return the sorted (start, length, period) of every run, found by trying every period."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, 2 * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((*span, period) for span, period in periods.items())


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def generate_repetitive_words(rng, count):
    """Generate words in which earlier spans repeat fully, partially or with one word substituted."""
    words = []
    while len(words) < count:
        words += rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 5))
        suffix = words[-rng.randint(1, len(words)) :]
        words += (suffix * 3)[: rng.randint(0, 3 * len(suffix))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
    return words[:count]


def fibonacci_word(count):
    previous, current = "a", "ab"
    while len(current) < count:
        previous, current = current, current + previous
    return list(current[:count])


@pytest.mark.parametrize("min_length", [0, 2, 5, 12, 31])
def test_detected_runs_match_brute_force(min_length):
    rng = random.Random(min_length)
    texts = [
        generate_repetitive_words(rng, rng.choice([0, 1, 12, 40, 130, 400]))
        for _ in range(200)
    ]
    texts += [fibonacci_word(700), [number.bit_count() % 2 for number in range(700)]]
    for words in texts:
        assert sorted(catch_runs(words, min_length)) == reference_periodic_runs(
            words, min_length
        )


@pytest.mark.parametrize("period", [6, 7, 14, 15, 30, 31, 62, 63, 127, 128, 1000])
def test_detects_exact_square_at_any_offset_but_not_truncated_square(period):
    for offset in range(0, 2 * period, 1 + period // 40):
        words = [*range(-offset, 0), *range(period), *range(period)]
        assert list(catch_runs(words, 12)) == [(offset, 2 * period, period)]
        assert not list(catch_runs(words[:-1], 12))


def test_run_is_yielded_before_later_words_are_read():
    unhashable = []
    runs = catch_runs([*"ab" * 40, "end", unhashable], 12)
    assert next(runs) == (0, 80, 2)
    with pytest.raises(TypeError):
        next(runs)


def test_detection_scales_to_texts_with_many_near_squares():
    start, half = time.process_time(), ["a"] * 30_000
    assert list(catch_runs([*half, "b", *half], 12)) == [
        (0, 30_000, 1),
        (30_001, 30_000, 1),
    ]
    assert len(list(catch_runs(fibonacci_word(50_000), 12))) > 5000
    assert time.process_time() - start < 30


def test_runs_are_sorted_and_collapsed_without_a_shuffle(spark):
    rng = random.Random(9)
    texts = [generate_repetitive_words(rng, 150) for _ in range(30)]
    texts.append(["é\xa0b", "É\xa0b"] * 6 + ["\x1c"])
    joined_texts = [
        "".join(word + rng.choice([" ", "\r\n", "\t\v\f"]) for word in t) for t in texts
    ]
    runs_df = find_periodic_runs(make_documents_df(spark, joined_texts))
    for row, words in zip(runs_df.orderBy("doc_id").collect(), texts):
        runs = sorted(reference_periodic_runs(words), key=lambda run: (run[0], run[2]))
        assert runs and row.runs == runs and row.collapsed == collapsed(words, runs)
        assert row.n_words == len(words) == row.n_dropped + row.collapsed.count(" ") + 1
    assert "Exchange" not in get_physical_plan(runs_df)


def test_edge_case_rows_and_empty_inputs(spark, odd_documents):
    rows = find_periodic_runs(odd_documents.withColumnRenamed("row", "runs")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert (row.runs, row.n_dropped, row["with.dot"]) == ([], 0, "extra")
        assert row.collapsed == " ".join((row.text or "").split())
    [repeated_row] = find_periodic_runs(
        make_documents_df(spark, [f"{LONG_TEXT} {LONG_TEXT} {SENTENCE}"])
    ).collect()
    assert (
        repeated_row.runs == [(0, repeated_row.n_words, 84_000)]
        and repeated_row.collapsed == LONG_TEXT
    )
    assert find_periodic_runs(odd_documents.limit(0)).count() == 0
