"""Detect consecutively repeated passages, as produced by looping generators and broken templates."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from sitegauge.llm.square_catching import PeriodicRun, catch_runs
from sitegauge.llm.texts import with_text_columns

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = """
    runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string,
    n_words bigint, n_dropped bigint"""


def find_periodic_runs(
    docs_df: DataFrame, min_words: int = MIN_RUN_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add each text's `runs`, its `collapsed` form, and the counts `n_words` and `n_dropped`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run spans at least
    `min_words` words and at least twice its smallest period, and is maximal: no adjacent word
    extends it. Runs may overlap or nest, and are sorted by start, then period. The collapsed text
    drops every word after the first period of any run and joins the rest with single spaces.

    Every row is kept and searched independently and in full, for periods of any length, so
    duplicate rows get the same result and empty input gives empty output. A null, empty or blank
    text has no runs and collapses to an empty string. Existing columns with the output names are
    overwritten.
    """

    def process_batch(texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            words = text.encode().split()
            runs = sorted(
                catch_runs(words, min_words), key=lambda run: (run.start, run.period)
            )
            collapsed_words = _collapse_repeats(words, runs)
            yield runs, b" ".join(collapsed_words), len(words), len(words) - len(
                collapsed_words
            )

    return with_text_columns(docs_df, text_column, _RESULT_SCHEMA, process_batch)


def _collapse_repeats(words: list[bytes], runs: list[PeriodicRun]) -> list[bytes]:
    collapsed_words, position = [], 0
    for repeat_start, repeat_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed_words += words[position:repeat_start]
        position = max(position, repeat_end)
    return collapsed_words + words[position:]
