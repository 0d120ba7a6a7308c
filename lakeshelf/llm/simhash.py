"""Near copies of documents by SimHash fingerprints.

Two fingerprints that differ in few bits also have similar bit counts in every
segment.  The counts of 2-bit segments make a grid: the Manhattan distance
between two grid points never exceeds the number of differing bits.  With the
segments dealt to ``max_bits // 2 + 1`` groups, two close fingerprints are at
most one step apart in at least one group.  So each fingerprint is stored in
its own cell of each group and looked up in the neighbouring cells, and the
candidates are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.components import connected_components
from lakeshelf.llm.frames import free_name, shielded, stored
from lakeshelf.plans.inputs import read_table

SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    names = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    bits = np.unpackbits(names.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * bits > len(names), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row; a null text has no words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(of, "doc_id long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a < b of different fingerprints that differ in at most ``max_bits`` bits.

    The join is shuffled on purpose: Spark estimates the cells by the size of
    the fingerprints, and would send all of them through the driver.
    """
    groups = max_bits // 2 + 1
    value, other, low = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1), F.lit(0x5555555555555555)
    one, two = value.bitwiseXOR(other).bitwiseAND(low), value.bitwiseAND(other).bitwiseAND(low)
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    cells = prints.select("fingerprint", counts.alias("counts"))
    segments = [range(g, 32, groups) for g in range(groups)]
    own = F.array(*[_cell(g, F.col("counts"), s) for g, s in enumerate(segments)])
    near = F.array(*[_cell(g, c, s) for g, s in enumerate(segments) for c in _steps(F.col("counts"), s)])
    stored_in = cells.select(F.col("fingerprint").alias("a"), F.explode(own).alias("cell"))
    looked_up = cells.select(F.col("fingerprint").alias("b"), F.explode(F.array_compact(near)).alias("cell"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return stored_in.join(looked_up.hint("merge"), (stored_in["cell"] == looked_up["cell"]) & close).select("a", "b").distinct()


def _cell(group: int, counts: Column, segments: range) -> Column:
    """The counts of one group's segments, with the group's number."""
    return F.xxhash64(F.lit(group), counts.bitwiseAND(_long(sum(3 << 2 * s for s in segments))))


def _steps(counts: Column, segments: range) -> list[Column]:
    """The counts, and those with one segment's count one higher or lower; null where there is none."""
    out = [counts]
    for s in segments:
        count = F.shiftrightunsigned(counts, 2 * s).bitwiseAND(F.lit(3))
        # 0 and 1 change places by their low bit, 1 and 2 by both.
        out += [F.when(count < 2, counts.bitwiseXOR(_long(1 << 2 * s))), F.when(count > 0, counts.bitwiseXOR(_long(3 << 2 * s)))]
    return out


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links lead to, the document
    itself included.  Rows with equal fingerprints are one node of the graph, so
    thousands of copies make no pairs.  Null and empty texts share fingerprint
    0.  A null doc_id is never a component's id, unless the component has no
    other.
    """
    prints, rooted = _linked(docs, shingle, max_bits, doc_id, text)
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _linked(docs: DataFrame, shingle: int, max_bits: int, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) of every row; and each fingerprint's smallest doc_id and the root of its component."""
    spark = docs.sparkSession
    prints = stored(spark, fingerprints(docs, shingle, doc_id, text), "fingerprints")
    classes = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(spark, close_pairs(classes, max_bits))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    return prints, rooted


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest
    doc_id, and of the smallest fingerprint if that id has several.

    Rows are told apart by doc_id and fingerprint together, so different texts
    under one doc_id all stay.  A row with a null doc_id stays only if its group
    has no other id.

    Documents are matched with the ids that go, not with those that stay: there
    are fewer, so whole texts are shuffled only if those are too many to broadcast.
    Only rows whose id is null or repeated are looked at one by one.
    """
    return shielded(docs, ["listed_id", "rows", "firsts", "first_id", "first_print"], lambda own: _first_of_groups(own, shingle, max_bits, doc_id, text))


def _first_of_groups(docs: DataFrame, shingle: int, max_bits: int, doc_id: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    prints, rooted = _linked(docs, shingle, max_bits, doc_id, text)
    first = F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "fingerprint")).alias("first")
    firsts = rooted.groupBy("root").agg(first).select("first.first_id", F.col("first.fingerprint").alias("first_print"))
    is_first = F.col("first_print").isNotNull() & F.col("doc_id").eqNullSafe(F.col("first_id"))
    found = prints.join(firsts, F.col("fingerprint") == F.col("first_print"), "left").groupBy(F.col("doc_id").alias("listed_id"))
    counts = found.agg(F.count("*").alias("rows"), F.count_if(is_first).alias("firsts"))
    listed = stored(spark, counts.where("listed_id is null or rows > 1 or firsts = 0"), "near-copies")
    kept = docs.where(docs[doc_id].isNotNull()).join(listed, docs[doc_id] == F.col("listed_id"), "left_anti")
    shared = listed.where("firsts > 0")
    if not shared.isEmpty():
        own = free_name(docs.columns, "own_print")
        rows = docs.join(shared, docs[doc_id].eqNullSafe(F.col("listed_id")), "left_semi").withColumn(own, _prints_of(shingle)(F.col(text).cast("binary")))
        rows = rows.join(firsts, (F.col(own) == F.col("first_print")) & rows[doc_id].eqNullSafe(F.col("first_id")), "left_semi")
        kept = kept.union(rows.dropDuplicates([own]).drop(own))
    return kept


def _prints_of(shingle: int) -> Callable[[Column], Column]:
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return F.arrow_udf(of, "long")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint of 3-word shingles, and the group of near
    copies (3 bits at most from link to link) that it belongs to."""
    found = near_copy_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
