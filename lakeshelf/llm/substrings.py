"""Find and cut passages that occur more than once in a corpus.

A passage is a window of ``window`` consecutive words of one text.  Comparing
all windows would move many times the corpus, so the texts are first
recompressed: in a few rounds, runs of one symbol and then pairs of symbols
get a new symbol whose name depends only on its parts.  A symbol's name and
extent are settled by the words around it, so equal passages hold the same
symbols in their interior.  Spark then counts the symbols of the whole corpus.
A window that holds a settled symbol found nowhere else cannot repeat; only the
windows left over are named in full and counted exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import words
from lakeshelf.llm.frames import free_name, text_size, without
from lakeshelf.plans.inputs import read_table

ROUNDS = 4
#: Text in one unit of work, and names compared by one unit of work.
GROUP_BYTES = 2 << 20
_NONE = np.iinfo(np.int64).max // 4


def recompress(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols that the texts come down to, each with the range of words that settles it.

    Wherever the words ``start`` to ``end`` of a symbol's range occur, the
    symbol occurs too.  A symbol that also depends on where its text begins or
    ends has an empty range.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.arange(len(names))
    end = start + 1
    for level in range(rounds if len(names) else 0):
        joined = text[1:] == text[:-1]
        # Runs: a maximal run depends on the symbols beside it.
        fresh = np.concatenate(([True], (names[1:] != names[:-1]) | ~joined))
        heads = np.flatnonzero(fresh)
        lengths = np.diff(np.append(heads, len(names)))
        tails = heads + lengths - 1
        low, high = _with_neighbours(start, end, heads, tails, joined)
        names, text = names[heads], text[heads]
        names = np.where(lengths > 1, words.pair_names(names, lengths.astype(np.uint64)), names)
        start, end = low, high
        # Pairs: a symbol of the first kind joins one of the second kind behind it.
        joined = text[1:] == text[:-1]
        second = (words.mix(names + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        pairs = np.concatenate((~second[:-1] & second[1:] & joined, [False]))
        inner = np.concatenate(([False], pairs[:-1]))
        # A symbol left alone depends on the one symbol that it could have joined.
        rest = np.concatenate((joined, [False]))
        behind = np.where(rest, np.append(end[1:], 0), _NONE)
        before = np.where(np.concatenate(([False], joined)), np.append(0, start[:-1]), -_NONE)
        low = np.where(second, before, start)
        high = np.where(second, end, behind)
        at = np.flatnonzero(pairs)
        merged = names.copy()
        merged[at] = words.pair_names(names[at], names[at + 1])
        low[at], high[at] = start[at], end[at + 1]
        keep = ~inner
        names, text, start, end = merged[keep], text[keep], low[keep], high[keep]
    return names, np.maximum(start, -_NONE), np.minimum(end, _NONE)


def _with_neighbours(start, end, heads, tails, joined):
    before = np.where(np.concatenate(([False], joined))[heads], start[heads - 1], -_NONE)
    behind = np.where(np.concatenate((joined, [False]))[tails], end[np.minimum(tails + 1, len(end) - 1)], _NONE)
    return before, behind


def window_names(names: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window within one text, and its 128-bit name as two columns.

    The name joins the names of two blocks, as long as the largest power of two
    that fits, which together cover the window.
    """
    size, blocks = 1, names
    while size * 2 <= window:
        blocks = words.pair_names(blocks[:-size], blocks[size:]) if len(blocks) > size else blocks[:0]
        size *= 2
    counts = np.maximum(np.diff(first) - window + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return at, np.stack((blocks[at], blocks[at + window - size]), axis=1)


def cut_repeats(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words that lie in a repeated window.

    A word goes if any window of ``window`` consecutive words that covers it
    also starts elsewhere, in another text or in the same one.  All occurrences
    go, judged on the texts as they came in.  The words that stay keep the
    white space behind them.

    Returns every column of ``docs`` with the new text, and ``n_words`` and
    ``n_removed`` (long); columns of these names in ``docs`` are replaced.  A
    null text stays null and has no words; texts shorter than a window are
    unchanged; repeated rows count as texts of their own.

    Every step works on groups of about 2 MB of text.  A group states each of
    its names once, however often it holds it, so a passage that fills a third
    of the corpus costs one name per group.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = without(docs, ["n_words", "n_removed"])
    groups = max(1, math.ceil(text_size(docs, text) / GROUP_BYTES))
    buckets = groups
    key = free_name(docs.columns, "text_group")
    grouped = docs.withColumn(key, F.pmod(F.xxhash64(doc_id, text), F.lit(groups)))

    def symbols(table: pa.Table) -> pa.Table:
        names, first = _names(table[text])
        return _statement(recompress(names, first)[0][:, None], table[key], buckets)

    def candidates(table: pa.Table, found: pa.Table) -> pa.Table:
        if not len(table):
            return _statement(np.zeros((0, 2), np.uint64), table[key], buckets)
        names, first = _names(table[text])
        at, passages = window_names(names, first, window)
        alone = _ruled_out(names, first, window, _shared(found, 1))
        return _statement(passages[~alone[at]], table[key], buckets)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        data, bounds = words.text_bytes(table[text])
        starts, ends, first = words.split(data, bounds)
        covered = np.zeros(len(starts), bool)
        if len(found):
            at, passages = window_names(words.word_names(data, starts, ends), first, window)
            at = at[_contains(_shared(found, 2), passages)]
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + window, -1)
            covered = np.cumsum(depth)[:-1] > 0
        removed = np.concatenate(([0], np.cumsum(covered)))[first]
        table = table.drop_columns([key])
        if covered.any():
            table = table.set_column(table.column_names.index(text), text, _without_words(table[text], data, bounds, starts, covered))
        return table.append_column("n_words", pa.array(np.diff(first))).append_column("n_removed", pa.array(np.diff(removed)))

    by_group = grouped.groupBy(key)
    shared_symbols = _compare(by_group.applyInArrow(symbols, _STATEMENT), 1)
    passages = by_group.cogroup(shared_symbols.groupBy("owner")).applyInArrow(candidates, _STATEMENT)
    shared_passages = _compare(passages, 2)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return by_group.cogroup(shared_passages.groupBy("owner")).applyInArrow(cut, f"{schema}, n_words long, n_removed long")


_STATEMENT = "bucket long, owner long, names binary, repeated binary"


def _names(column) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = words.text_bytes(column)
    starts, ends, first = words.split(data, bounds)
    return words.word_names(data, starts, ends), first


def _tally(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the names (rows), where each different name begins in it, and how often it occurs."""
    order = np.lexsort(names.T[::-1])
    names = names[order]
    heads = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]).any(axis=1)))) if len(names) else order
    return order, heads, np.diff(np.append(heads, len(names)))


def _statement(names: np.ndarray, key, buckets: int) -> pa.Table:
    """One group's different names, and whether it holds each more than once, by name range."""
    order, heads, counts = _tally(names)
    names, again = names[order[heads]], (counts > 1).astype(np.uint8)
    bucket = ((names[:, 0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, np.int64)
    stops = np.append(starts[1:], len(names)) if len(starts) else starts
    return pa.table({
        "bucket": pa.array(bucket[starts].astype(np.int64)),
        "owner": pa.array(np.full(len(starts), key[0].as_py() if len(key) else 0, np.int64)),
        "names": pa.array([names[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        "repeated": pa.array([again[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
    })


def _compare(statements: DataFrame, width: int) -> DataFrame:
    """For each group, those of its names that occur at least twice in the corpus."""

    def judge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint64).reshape(-1, width) for x in table["names"]]
        repeated = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in table["repeated"]]).astype(bool)
        order, heads, counts = _tally(np.concatenate(parts))
        often = (counts > 1) | np.logical_or.reduceat(repeated[order], heads)
        shared = np.zeros(len(order), bool)
        shared[order] = np.repeat(often, counts)
        stops = np.cumsum([len(p) for p in parts])
        found = [p[shared[b - len(p):b]].tobytes() for p, b in zip(parts, stops)]
        out = pa.table({"owner": table["owner"], "names": pa.array(found, pa.binary())})
        return out.filter(pa.array([bool(f) for f in found]))

    return statements.groupBy("bucket").applyInArrow(judge, "owner long, names binary")


def _shared(found: pa.Table, width: int) -> np.ndarray:
    names = np.frombuffer(b"".join(found["names"].to_pylist()), np.uint64).reshape(-1, width)
    return names[np.lexsort(names.T[::-1])]


def _contains(known: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which rows of ``names`` are among the sorted rows ``known``."""
    if not len(known):
        return np.zeros(len(names), bool)
    low = np.searchsorted(known[:, 0], names[:, 0])
    found = np.zeros(len(names), bool)
    open_ = np.flatnonzero(low < len(known))
    while len(open_):  # names that agree in the first column stand side by side
        at = low[open_]
        same = known[at, 0] == names[open_, 0]
        found[open_] |= same & (known[at] == names[open_]).all(axis=1)
        low[open_] += 1
        open_ = open_[same & ~found[open_]]
        open_ = open_[low[open_] < len(known)]
    return found


def _ruled_out(names: np.ndarray, first: np.ndarray, window: int, shared: np.ndarray) -> np.ndarray:
    """For each word, whether the window that starts there holds a settled symbol that occurs only once."""
    symbols, start, end = recompress(names, first)
    lone = (end - start <= window) & ~_contains(shared, symbols[:, None])
    depth = np.zeros(len(names) + 1, np.int64)
    np.add.at(depth, np.maximum(end[lone] - window, 0), 1)
    np.add.at(depth, start[lone] + 1, -1)
    return np.cumsum(depth)[:-1] > 0


def _without_words(column, data, bounds, starts, covered) -> pa.Array:
    """The texts without the covered words and the white space behind them."""
    keep = np.zeros(len(data) + 1, np.int64)
    text_of = np.searchsorted(bounds, starts, "right")
    stops = np.minimum(np.append(starts[1:], len(data)), bounds[text_of])
    np.add.at(keep, starts[covered], 1)
    np.add.at(keep, stops[covered], -1)
    keep = np.cumsum(keep)[:-1] == 0
    offsets = np.concatenate(([0], np.cumsum(keep)))[bounds]
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))
    valid = column.is_valid()
    return pa.compute.if_else(valid.combine_chunks() if isinstance(valid, pa.ChunkedArray) else valid, texts.cast(pa.string()), pa.scalar(None, pa.string()))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur
    twice or more are cut: word counts and a digest of the kept words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
