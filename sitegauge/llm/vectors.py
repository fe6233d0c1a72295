"""What the vector searches share: clean input, blocks as matrices, and the final ranking.

Queries and candidates both grow with the data, so neither is broadcast. Each side is dealt into
blocks, and a task searches one *cell* at a time: a block of queries against a block of candidates.
Query blocks are taken in *waves*, which bounds the copies of the candidates in any one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitegauge.folders import materialize_with_metric, new_scratch_path
from sitegauge.llm.texts import add_package_to_worker_path

BLOCK_PAIR_KEY = ["query_block", "block"]

# Wide vectors get fewer rows per block, so that a block's matrix stays within 32 MB.
MAX_BLOCK_VALUES = 1 << 22
QUERY_BLOCKS_PER_WAVE = 8


class VectorBlock(NamedTuple):
    """One side of a cell, in ascending id. `rows` also holds any further columns."""

    ids: np.ndarray
    vectors: np.ndarray
    rows: pa.Table


Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def is_finite(number: Column) -> Column:
    """Whether the number is neither null, NaN nor infinite."""
    return number.isNotNull() & (F.abs(number.cast("double")) < math.inf)


def prepare_vectors(
    rows: DataFrame, id_column: str, vector_column: str, element: str, block_rows: int
) -> tuple[DataFrame, int]:
    """The rows that can take part, stored as (id, vector), and how many blocks they fill.

    Rows without an id or a finite vector are left out. Of rows that share an id, the one with the
    smallest vector counts.
    """
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{element}>").alias("vector"),
    )
    usable = vectors.where(F.col("id").isNotNull() & F.forall("vector", is_finite))
    once = usable.groupBy("id").agg(F.min("vector").alias("vector"))
    extent = F.struct(F.count("*"), F.zeroifnull(F.max(F.array_size("vector"))))
    stored, (count, width) = materialize_with_metric(once, extent)
    return stored, max(
        1, math.ceil(max(count / block_rows, count * width / MAX_BLOCK_VALUES))
    )


def search_in_batches(
    queries: DataFrame, query_blocks: int, answer: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """The hits of all waves. `answer` gets queries with a `query_block`, and the block count."""
    waves = math.ceil(query_blocks / QUERY_BLOCKS_PER_WAVE)
    per_wave = math.ceil(query_blocks / waves)
    dealt = queries.withColumn("query_block", assign_block(per_wave))
    folder = new_scratch_path(queries.sparkSession, "hits")
    for wave in range(waves):
        hits = answer(
            dealt.where(F.floor(assign_block(waves * per_wave) / per_wave) == wave),
            per_wave,
        )
        hits.write.mode("append").parquet(folder)
    return queries.sparkSession.read.schema(hits.schema).parquet(folder)


def assign_block(blocks: int) -> Column:
    """A row's block by the hash of its id, so that copies of a vector spread evenly."""
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def replicate_to_blocks(blocks: int) -> Column:
    """Repeats a row for every block of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[VectorBlock, VectorBlock], Hits],
    score: str,
) -> DataFrame:
    """Run `search` in every cell, giving (query_id, vec_id, score) with a score of type `score`.

    Shorter vectors are padded with zeros.
    """
    add_package_to_worker_path(queries.sparkSession)
    fields = StructType.fromDDL(f"query_id long, vec_id long, score {score}")
    schema = to_arrow_schema(fields)

    def search_cell(asking: pa.Table, offered: pa.Table) -> pa.Table:
        if not asking.num_rows or not offered.num_rows:
            return schema.empty_table()
        lengths = [
            pc.max(pc.list_value_length(s["vector"])).as_py() for s in (asking, offered)
        ]
        width = max(1, *lengths)
        return pa.table(
            list(
                search(
                    _to_vector_block(asking, width), _to_vector_block(offered, width)
                )
            ),
            schema=schema,
        )

    # Fresh column identities, as the two sides may stem from one table.
    left, right = (
        side.toDF(*side.columns).groupBy(*BLOCK_PAIR_KEY)
        for side in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(search_cell, fields)


def top_k_per_query(hits: DataFrame, k: int, best_first: Column) -> DataFrame:
    """Each query's first `k` hits, ties to the smaller id: (query_id, rank, vec_id, score)."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _to_vector_block(rows: pa.Table, width: int) -> VectorBlock:
    rows = rows.sort_by("id")
    values = pc.list_flatten(rows["vector"]).to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((rows.num_rows, width), values.dtype)
    vectors[np.arange(width) < lengths[:, None]] = values
    return VectorBlock(rows["id"].to_numpy(), vectors, rows)
