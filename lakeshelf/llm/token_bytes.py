"""Byte-level BPE ids for whole corpora, and back to bytes.

A corpus has far fewer different words than words.  Blocks of documents note
which of their words stands where; the words of all blocks meet by name in a
shuffle, where each different word is encoded once; its ids return to the
blocks that asked, which put them in place.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import words
from lakeshelf.llm.frames import stored_by, text_size
from lakeshelf.llm.token_counts import tokenizer_file
from lakeshelf.plans.inputs import read_table

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose words share one numbering: the more, the fewer words are asked for twice.
BLOCK_BYTES = 8 << 20
#: Text whose words one unit of work encodes.
BUCKET_BYTES = 4 << 20
#: Spark's own limit is 100,000; with more blocks than buckets, a task places several, one by one.
MOST_TABLE_BUCKETS = 20_000

_WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not 28 <= ord(c) < 32)
#: A word with the space before it, or white space.  The split pattern never joins what this parts.
_UNIT = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file's lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@lru_cache(maxsize=1)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The library's encoder, built once per Python process."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})


def _packed(*arrays: np.ndarray, data: bytes = b"") -> bytes:
    """Unsigned 32-bit numbers, then ``data``, compressed.  The numbers' low bytes
    stand together, then the next ones, and so on, as those are alike."""
    numbers = np.concatenate(arrays).astype("<u4")
    return zstandard.ZstdCompressor(6).compress(len(numbers).to_bytes(8, "little") + numbers.view(np.uint8).reshape(-1, 4).T.tobytes() + data)


def _unpacked(packed: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    stop = 8 + 4 * int.from_bytes(raw[:8], "little")
    return np.ascontiguousarray(np.frombuffer(raw[8:stop], np.uint8).reshape(4, -1).T).view("<u4").ravel(), raw[stop:]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` one behind the other."""
    stops = np.cumsum(sizes)
    return data[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)]


def encode(docs: DataFrame, ranks: str | None = None, pattern: str = PATTERN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) for every row of ``docs``, as tiktoken encodes ordinary text.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``ranks`` is the path
    of a rank file.  A null or empty text has no tokens.  ``pattern`` must not
    join what stands on both sides of white space, but for one space before a word.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_file(ranks, RANKS))
    size = text_size(docs, text)
    buckets = max(1, math.ceil(size / BUCKET_BYTES))

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch.column(1), BLOCK_BYTES):
                yield _block(batch.column(0)[first:last], batch.column(1)[first:last], buckets)

    def learn(table: pa.Table) -> pa.Table:
        encoder = _encoding(content.value, pattern)
        known: dict[bytes, list[int]] = {}
        answers = []
        for part in table["data"].to_pylist():
            asked = _words(part)
            for word in asked:
                if word not in known:
                    known[word] = encoder.encode_ordinary(word.decode())
            ids = list(map(known.__getitem__, asked))
            sizes = np.fromiter(map(len, ids), np.uint32, len(ids))
            answers.append(_packed(np.array([len(ids)], np.uint32), sizes, np.array([i for w in ids for i in w], np.uint32)))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "data": pa.array(answers, pa.binary())})

    def place(noted: pa.Table, answers: pa.Table) -> pa.Table:
        row = noted.to_pylist()[0]
        bucket, _ = _unpacked(row["data"])
        sizes, starts, ids, at = np.zeros(len(bucket), np.int64), np.zeros(len(bucket), np.int64), [], 0
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number, data in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist()):
            part, _ = _unpacked(data)
            count = int(part[0])
            own = order[bounds[number]:bounds[number + 1]]
            sizes[own] = part[1:count + 1]
            starts[own] = at + np.cumsum(sizes[own]) - sizes[own]
            ids.append(part[count + 1:])
            at += len(ids[-1])
        sequence, _ = _unpacked(row["sequence"])
        ids = np.concatenate(ids) if ids else sequence
        texts = np.split(sequence, np.cumsum(row["units"])[:-1])
        found = [_gather(ids, starts[own], sizes[own]).tobytes() for own in texts]
        counts = pa.array([len(f) // 4 for f in found], pa.int64())
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": counts, "ids": pa.array(found, pa.binary())})

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    noted = source.mapInArrow(note, "block long, bucket int, data binary, doc_ids array<long>, units array<long>, sequence binary")
    noted = stored_by(spark, noted, "token-blocks", "block", min(MOST_TABLE_BUCKETS, 1 + 2 * math.ceil(size / BLOCK_BYTES)))
    answers = noted.where("bucket >= 0").select("block", "bucket", "data").groupBy("bucket").applyInArrow(learn, "block long, bucket int, data binary")
    return noted.where("bucket < 0").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(place, "doc_id long, n_tokens long, ids binary")


def _block(doc_ids: pa.Array, texts: pa.Array, buckets: int) -> pa.RecordBatch:
    """One row with the place of every word of some documents, and rows with their different words by bucket."""
    number: dict[str, int] = {}
    counts, parts = [], []
    for text in texts.to_pylist():
        units = _UNIT.findall(text or "")
        for unit in set(units).difference(number):
            number[unit] = len(number)
        counts.append(len(units))
        parts.append(np.fromiter(map(number.__getitem__, units), np.uint32, len(units)))
    # The most frequent words get the smallest numbers.
    sequence = np.concatenate([np.zeros(0, np.uint32), *parts])
    frequent = np.argsort(-np.bincount(sequence, minlength=len(number)), kind="stable")
    renumbered = np.empty(len(number), np.uint32)
    renumbered[frequent] = np.arange(len(number))
    units = list(number)
    data, bounds = words.text_bytes(pa.array([units[i] for i in frequent], pa.string()))
    sizes = np.diff(bounds)
    names = words.word_names(data, bounds[:-1], bounds[1:])
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], np.diff(bucket[order]) > 0))) if len(order) else order
    asked = []
    for own in np.split(order, heads[1:]) if len(order) else []:
        asked.append(_packed(sizes[own], data=_gather(data, bounds[own], sizes[own]).tobytes()))
    block = int.from_bytes(os.urandom(8), "little") >> 1
    rest = [None] * len(asked)
    return pa.record_batch({
        "block": pa.array([block] * (1 + len(asked)), pa.int64()),
        "bucket": pa.array([-1, *bucket[order[heads]].tolist()], pa.int32()),
        "data": pa.array([_packed(bucket), *asked], pa.binary()),
        "doc_ids": pa.array([doc_ids.to_pylist(), *rest], pa.list_(pa.int64())),
        "units": pa.array([counts, *rest], pa.list_(pa.int64())),
        "sequence": pa.array([_packed(renumbered[sequence]), *rest], pa.binary()),
    })


def _words(packed: bytes) -> list[bytes]:
    sizes, data = _unpacked(packed)
    stops = np.cumsum(sizes, dtype=np.int64).tolist()
    return [data[a:b] for a, b in zip([0, *stops], stops)]


def decode(encoded: DataFrame, ranks: str | None = None, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that the ids stand for.

    The ids are matched with the table of token bytes, which has one entry for
    each token of the vocabulary.  Null ids give null; an unknown id raises.
    """
    encoded = encoded.drop("decoded")
    content = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(ranks, RANKS))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(content.value)
        size = np.full(max(tokens.values()) + 1, -1)
        size[list(tokens.values())] = [len(t) for t in tokens]
        data = np.frombuffer(b"".join(sorted(tokens, key=tokens.get)), np.uint8)
        starts = np.cumsum(np.maximum(size, 0)) - np.maximum(size, 0)
        for batch in batches:
            found = []
            for value in batch.column(batch.schema.names.index(ids)):
                wanted = np.frombuffer(value.as_py() or b"", "<u4")
                if len(wanted) and (wanted.max() >= len(size) or size[wanted].min() < 0):
                    raise ValueError("an id that the vocabulary does not have")
                found.append(_gather(data, starts[wanted], size[wanted]).tobytes() if value.is_valid else None)
            yield pa.record_batch([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{schema}, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    found = decode(encode(read_table(spark, tables_dir, "documents")))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
