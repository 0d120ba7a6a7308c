"""Exact nearest vectors by inner product, with most of the table pruned.

Vectors are kept in blocks of neighbouring ids.  For each block the highest and
lowest value of every dimension bound the score that any of its vectors can
reach for a query.  Each query first scores its most promising block, which
gives a score that its k-th best result reaches at least.  Then it scores, the
most promising first, only those blocks whose bound does not fall below that.

Queries travel in packs of bounded size and meet the blocks in joins, so no
table has to fit anywhere as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.frames import stored
from lakeshelf.plans.inputs import read_table

BLOCK_ROWS = 1024
PACK_ROWS = 256
_EXACT = 2.0**53


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(rows, -1)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer products left @ right.T; in floating point where that is exact, as it is faster."""
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    high = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if high < _EXACT:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _terms(queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
    shared = min(queries.shape[1], len(limits))
    return queries[:, :shared].astype(float) @ limits[:shared].astype(float)


def _blocks(vectors: DataFrame, rows: int, label: str) -> DataFrame:
    """Vectors (vec_id, vector) as blocks of up to ``rows`` of neighbouring ids, with each dimension's range."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                ids = np.array(batch.column(0)[start:start + rows].to_pylist(), np.int64)
                vectors = batch.column(1)[start:start + rows].to_pylist()
                matrix = np.zeros((len(ids), max(map(len, vectors))), np.int64)
                for i, v in enumerate(vectors):
                    matrix[i, :len(v)] = v
                # A longer query meets zeros beyond the block's last dimension.
                high, low = np.maximum(matrix.max(axis=0), 0), np.minimum(matrix.min(axis=0), 0)
                row = {"ids": ids.tobytes(), "vectors": matrix.tobytes(), "ranges": np.stack((high, low)).tobytes()}
                yield pa.record_batch([pa.array([int(ids[0])]), *(pa.array([v], pa.binary()) for v in row.values())], ["first_id", *row])

    found = stored(vectors.sparkSession, vectors.mapInArrow(build, "first_id long, ids binary, vectors binary, ranges binary"), label)
    return stored(vectors.sparkSession, found.withColumn("number", F.monotonically_increasing_id()), label)


def _packs_and_ranges(packs: DataFrame, blocks: DataFrame, shares: int) -> DataFrame:
    """Every pack of queries with the ranges of every block; a pack goes once to each share of the blocks.

    The join is shuffled on purpose: Spark estimates the packs' copies by the
    size of one, and would send all of them through the driver.
    """
    asked = packs.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    ranges = blocks.select("number", "ranges", F.pmod(F.xxhash64("number"), F.lit(shares)).cast("int").alias("share"))
    return asked.join(ranges.hint("merge"), "share")


def _score(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of one block for each wanted query of one pack, if they reach the query's least score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                wanted, least = np.array(row["wanted"]), np.array(row["least"])
                scores = _product(_matrix(row["queries"], len(query_ids))[wanted], _matrix(row["vectors"], len(ids)))
                other = ids != query_ids[wanted][:, None]
                out = []
                for q, found, ok, floor in zip(wanted, scores, other, least):
                    at = np.flatnonzero(ok & (found >= floor))
                    at = at[np.lexsort((ids[at], -found[at]))[:k]]
                    out.append((np.full(len(at), q), np.full(len(at), query_ids[q]), ids[at], found[at]))
                slot, query, vec, score = (np.concatenate(c) for c in zip(*out))
                yield pa.record_batch([pa.array(np.full(len(slot), row["pack"])), pa.array(slot), pa.array(query), pa.array(vec), pa.array(score)], ["pack", "slot", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "pack long, slot long, query_id long, vec_id long, score long")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k vectors of highest inner product: (query_id, rank, vec_id, score).

    Both tables hold (vec_id long, vector array<long>).  Ties go to the smaller
    vec_id.  A query never finds vectors of its own vec_id.  Shorter vectors count
    as filled up with zeros; rows with a null take no part; repeated rows count
    as often as they occur, as queries too.  Products must fit 64 bits.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    spark = vectors.sparkSession
    blocks = _blocks(vectors.where(usable).repartitionByRange("vec_id").sortWithinPartitions("vec_id"), BLOCK_ROWS, "vector-blocks")
    packs = _blocks(queries.where(usable).sortWithinPartitions("vec_id"), PACK_ROWS, "query-packs")
    packs = packs.select(F.col("number").alias("pack"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    shares = max(1, math.ceil(blocks.count() / 8))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = _matrix(row["queries"], len(row["query_ids"]) // 8)
                high, low = _matrix(row["ranges"], 2)
                # No term is negative, so the rounding errors are small beside the sum.
                most = (_terms(np.maximum(queries, 0), high) + _terms(np.minimum(queries, 0), low)) * (1 + 1e-12)
                size = len(queries)
                yield pa.record_batch([pa.array(np.full(size, row["pack"])), pa.array(np.arange(size)), pa.array(np.full(size, row["number"])), pa.array(most)], ["pack", "slot", "number", "bound"])

    bounds = stored(spark, _packs_and_ranges(packs, blocks, shares).mapInArrow(bound, "pack long, slot long, number long, bound double"), "block-bounds")

    def meet(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("pack", "number").agg(F.collect_list(F.struct("slot", "least")).alias("w"))
        wanted = wanted.select("pack", "number", F.col("w.slot").alias("wanted"), F.col("w.least").alias("least"))
        return wanted.join(packs, "pack").join(blocks.select("number", "ids", "vectors"), "number")

    first = bounds.groupBy("pack", "slot").agg(F.max_by("number", F.struct("bound", "number")).alias("number"))
    lowest = F.lit(-(2**63)).cast("long")
    by_query = Window.partitionBy("pack", "slot").orderBy(F.desc("score"), "vec_id")
    reached = _score(meet(first.withColumn("least", lowest)), k).groupBy("pack", "slot").agg(F.count("*").alias("found"), F.min("score").alias("score"))
    reached = reached.where(F.col("found") >= k).select("pack", "slot", F.col("score").alias("least"))
    promising = bounds.join(reached, ["pack", "slot"], "left").withColumn("least", F.coalesce("least", lowest)).where("bound >= least")
    ranked = _score(meet(promising), k).withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, by the inner product
    of the components in steps of 1/1024."""
    table = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = table.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
