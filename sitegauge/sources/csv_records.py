"""Read ordered records from CSV files of any size.

Spark's CSV reader assigns a whole file to one task in multiline mode. This module reads files by
byte range, regardless of file name, and reassembles only the records that span chunk boundaries.
"""

from __future__ import annotations

import posixpath
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import to_arrow_uri, materialize_with_metric
from sitegauge.functions.cells import ends_inside_quotes, split_records
from sitegauge.functions.text import concat_ordered
from sitegauge.operators.frames import repartition_evenly
from sitegauge.operators.joins import join_by_id
from sitegauge.sources.file_tree import Batches

CHUNK_BYTES = 1 << 20
_LOOK_AHEAD_BYTES = 4096

# A record must fit in a single value in one task. Only an unclosed quote produces one this large.
MAX_RECORD_BYTES = 128 << 20


def read_chunks(
    files: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read `files` (`path` relative to `root`, `size`) as line-aligned (file, piece, text) chunks.

    A chunk holds the lines that start in its byte range, so tasks can read chunks independently.
    """
    uri = to_arrow_uri(files.sparkSession, root)

    def find_line_start(stream: pa.NativeFile, offset: int) -> int:
        while 0 < offset < stream.size():
            if match := re.search(
                rb"[\r\n]", stream.read_at(_LOOK_AHEAD_BYTES, offset - 1)
            ):
                return offset + match.start()
            offset += _LOOK_AHEAD_BYTES
        return min(offset, stream.size())

    def read_partition(batches: Batches) -> Batches:
        (filesystem, base_path), rows, buffered_bytes = (
            fs.FileSystem.from_uri(uri),
            [],
            0,
        )
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(
                posixpath.join(base_path, row["file"])
            ) as stream:
                start, end = (
                    find_line_start(stream, (row["piece"] + n) * chunk_bytes)
                    for n in (0, 1)
                )
                text = stream.read_at(end - start, start)
            rows.append(
                row | {"text": text if start else text.removeprefix("\ufeff".encode())}
            )
            if (buffered_bytes := buffered_bytes + len(text)) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    chunk_indexes = F.sequence(F.lit(0), F.floor(F.col("size") / chunk_bytes))
    ranges = files.select(
        F.col("path").alias("file"), F.explode(chunk_indexes).alias("piece")
    )
    chunks = repartition_evenly(ranges, "file", "piece").mapInArrow(
        read_partition, "file string, piece long, text binary"
    )
    return chunks.withColumn("text", F.col("text").cast("string"))


def parse_csv_records(
    chunks: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Split `read_chunks` output into (file, record_no, record) rows, numbered from 1 per file.

    Each chunk is split independently. Only its first and last records can be fragments, and only
    fragments are shuffled for reassembly. If the chunks fully inside a record exceed
    `max_record_bytes`, the job fails with an error naming the record, before any task assembles it.
    """
    chunks_with_id = chunks.withColumn("piece_id", F.monotonically_increasing_id())
    chunks, has_split_files = materialize_with_metric(
        chunks_with_id, F.max("piece") > 0
    )
    columns = ["file", "record_no", "record"]
    if not has_split_files:
        initial_state = {"before": F.lit(0).cast("long"), "starts_inside": F.lit(False)}
        return _split_into_records(chunks.withColumns(initial_state)).select(*columns)

    resolved_chunks = join_by_id(
        chunks, _resolve_chunk_boundaries(chunks, max_record_bytes), "piece_id", "inner"
    )
    record_no = F.col("record_no")
    ends_inside = F.col("ends_inside")
    is_fragment = (record_no == F.col("before")) | (
        ends_inside & (record_no == F.col("through"))
    )
    reassembled = (
        _split_into_records(
            resolved_chunks.filter(F.col("starts_inside") | ends_inside)
        )
        .filter(is_fragment)
        .groupBy("file", "record_no")
        .agg(concat_ordered("record", "piece").alias("record"))
    )
    return (
        _split_into_records(resolved_chunks)
        .filter(~is_fragment)
        .select(*columns)
        .unionByName(reassembled)
    )


def _split_into_records(resolved_chunks: DataFrame) -> DataFrame:
    """Return one row per record or fragment in each chunk, with its `record_no` in the file."""
    starts_inside = F.col("starts_inside")
    record = F.col("record")
    text = F.when(starts_inside, _prepend_open_quote()).otherwise(F.col("text"))
    record_no = F.col("before") + F.col("place") + (~starts_inside).cast("long")
    original_record = F.when(
        record_no == F.col("before"), F.substr(record, F.lit(2))
    ).otherwise(record)
    records = resolved_chunks.select(
        "*", F.posexplode(split_records(text)).alias("place", "record")
    )
    return records.withColumns({"record_no": record_no, "record": original_record})


def _prepend_open_quote() -> Column:
    """Prefix a chunk's text with a quote so that parsing starts inside a quoted cell."""
    return F.concat(F.lit('"'), "text")


def _resolve_chunk_boundaries(chunks: DataFrame, max_record_bytes: int) -> DataFrame:
    """Compute each chunk's start and end quote state and its cumulative record counts.

    `before` counts the records that start before the chunk; `through` also includes its own.

    Each chunk is parsed twice, starting outside and inside quotes. If both parses end in the same
    state, the end state is independent of earlier chunks. Otherwise the chunk preserves or toggles
    its start state. The windows process only two flags and three counts per chunk, not its text.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    # A chunk that starts inside a quoted cell and contains no quotes also ends inside that cell.
    has_no_quotes = ~F.col("text").contains('"')
    records_after_first = F.array_size(split_records(_prepend_open_quote())) - 1
    chunk_stats = chunks.select(
        "piece_id",
        "file",
        "piece",
        F.octet_length("text").alias("bytes"),
        ends_inside_quotes(F.col("text")).alias("from_outside"),
        (has_no_quotes | ends_inside_quotes(_prepend_open_quote())).alias(
            "from_inside"
        ),
        F.array_size(split_records("text")).alias("begun_from_outside"),
        F.when(has_no_quotes, 0)
        .otherwise(records_after_first)
        .alias("begun_from_inside"),
    )
    running_window = Window.partitionBy("file").orderBy("piece")
    starts_inside = F.col("starts_inside")
    toggle_parity = (
        F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    anchor_state = F.when(from_outside == from_inside, from_outside != F.col("flipped"))
    last_anchor_state = F.coalesce(
        F.last(anchor_state, ignorenulls=True).over(running_window), F.lit(False)
    )
    records_started = F.when(starts_inside, F.col("begun_from_inside")).otherwise(
        F.col("begun_from_outside")
    )
    enclosed_bytes = F.sum(
        F.when(starts_inside & (records_started == 0), F.col("bytes"))
    )
    is_oversized = (
        enclosed_bytes.over(Window.partitionBy("file", "through")) > max_record_bytes
    )
    error_message = F.format_string(
        "Record %d of %s seems to lack a closing quote.", "through", "file"
    )
    records_before = F.when(is_oversized, F.raise_error(error_message)).otherwise(
        F.col("through") - records_started
    )
    return (
        chunk_stats.withColumn("flipped", toggle_parity)
        .withColumn("ends_inside", last_anchor_state != F.col("flipped"))
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(running_window)
        )
        .withColumn("through", F.sum(records_started).over(running_window))
        .select(
            "piece_id",
            "starts_inside",
            "ends_inside",
            records_before.alias("before"),
            "through",
        )
    )
