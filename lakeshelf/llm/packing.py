"""Pack tokenised documents into training sequences of fixed length.

Best fit over three capacities: each sequence has room for so many tokens, so
many documents, and so much attention cost (the sum of the squared piece
lengths).  A piece goes to the open sequence, among those with room in every
respect, that its placement leaves fullest, or whose free room points most in
the piece's own direction.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import words
from lakeshelf.llm.frames import stored
from lakeshelf.llm.merges import shared_encoder, split_white
from lakeshelf.llm.token_counts import TOKENIZER, tokenizer_file
from lakeshelf.plans.inputs import read_table

END_OF_DOCUMENT = 1
#: Pieces packed together: enough that a group's last, part-filled sequences hardly count.
GROUP_PIECES = 16_384


def token_pieces(docs: DataFrame, tokenizer: str | None = None, tokens: int = 4096, keep_ids: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``tokens``.

    Returns (doc_id, piece, start, length, ids_crc32) and, if asked for, the
    ids themselves as little-endian unsigned 32-bit integers.  Each document
    ends with id 1, so a null or empty text is one piece of one token.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, TOKENIZER))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for first, last in words.slices(batch.column(1)):
                texts = [split_white(t or "") for t in batch.column(1)[first:last].to_pylist()]
                known = encoder.encode(texts)
                rows = []
                for name, text in zip(batch.column(0)[first:last].to_pylist(), texts):
                    ids = b"".join([*map(known.__getitem__, text), end])
                    for number, at in enumerate(range(0, len(ids), 4 * tokens)):
                        part = ids[at:at + 4 * tokens]
                        rows.append((name, number, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)])
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, tokens: int, documents: int, attention: float, weights: tuple[float, float, float], by: str) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, the longest pieces first."""
    most = np.array([tokens, documents, attention], float)
    scale = np.array(weights) / most
    free = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)
    opened = count = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        room = free[:opened]
        fits = np.flatnonzero((room[:, 0] >= need[0]) & (room[:, 1] >= 1) & (room[:, 2] >= need[2]))
        if len(fits):
            if by == "norm":
                at = fits[np.argmin((((room[fits] - need) * scale) ** 2).sum(axis=1))]
            else:
                at = fits[np.argmax(room[fits] @ (need * scale * scale))]
        else:
            at = opened
            free[at], number[at] = most, count
            opened, count = opened + 1, count + 1
        sequence[i], offset[i] = number[at], tokens - free[at, 0]
        free[at] -= need
        if free[at, 0] < 1 or free[at, 1] < 1 or free[at, 2] < 1:  # full: the last open sequence takes its place
            opened -= 1
            free[at], number[at] = free[opened], number[opened]
    return sequence, offset


def pack(pieces: DataFrame, tokens: int = 4096, documents: int | None = None, attention: float | None = None,
         weights: tuple[float, float, float] = (1.0, 0.001, 0.001), by: str = "norm") -> DataFrame:
    """``pieces`` with the sequence that each goes to and its offset there.

    ``documents`` and ``attention`` limit the pieces of a sequence and the sum
    of their squared lengths; by default only ``tokens`` limits.  ``weights``
    says how much each kind of room counts in the choice, ``by`` whether the
    "norm" of the room left or the "dot" product with the piece decides.  Pieces
    longer than a sequence, or costlier than its attention, raise an error.

    The pieces are dealt at random to groups of a size that does not grow with
    the table, and each group is packed by itself.
    """
    if by not in ("norm", "dot"):
        raise ValueError("by must be norm or dot")
    documents = documents or tokens
    attention = attention or float(tokens) ** 2
    pieces = stored(pieces.sparkSession, pieces.drop("sequence_id", "offset", "pack_group"), "token-pieces")
    size, longest = pieces.agg(F.count("*"), F.max("length")).first()
    if longest and (longest > tokens or longest ** 2 > attention):
        raise ValueError(f"a piece of {longest} tokens fits no sequence")
    groups = max(1, math.ceil(size / GROUP_PIECES))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), tokens, documents, attention, weights, by)
        sequence += table["pack_group"][0].as_py() << 32
        return table.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents")))
