"""Phrases whose words occur together more often than apart, by language.

A phrase can only be frequent if its parts are.  So words are counted first, then
pairs of frequent words, then triples of two frequent pairs.  At each level the
frequent strings go into double-array tries of bounded size, which every task
gets; numpy walks all positions of a text through them at once, and what was
counted in the parts of the corpus is summed in a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm import tries, words
from lakeshelf.llm.frames import stored
from lakeshelf.plans.inputs import read_table

#: Phrases end at these characters; words are parted by spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: ASCII letters in lower case, every piece end as a line feed, tabs as spaces.
_PLAIN = bytes(10 if b in PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = words.separator_table(b" \n")
UNKNOWN_LANGUAGE = "und"

PART_BYTES = 2 << 20
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 200_000
#: Positions whose pairs or triples are counted together.
COUNTED_POSITIONS = 4 << 20
#: Positions of the whole corpus whose counts are added up together.
BUCKET_POSITIONS = 2 << 20
#: Strings in one trie, on average, and the room for their numbers; the strings are dealt by hash.
TRIE_STRINGS, TRIE_NUMBERS = 1 << 18, 1 << 19
#: Tries that a task holds at a time; more of them take further passes.
TRIES_AT_ONCE = 6

#: A part of the corpus: what its strings begin with, its bytes, and a number (0: none) for each string in it.
Part = tuple[bytes, np.ndarray, np.ndarray]
PART_SCHEMA = "prefix binary, data binary, found binary"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """Texts of one language laid end to end, cut only where pieces end."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            plain = (text.as_py() or "").encode().translate(_PLAIN)
            lang = lang.as_py()
            while len(plain) > PART_BYTES:
                cut = plain.rfind(b"\n", 0, PART_BYTES)
                cut = plain.find(b"\n", PART_BYTES) if cut <= 0 else cut
                if cut < 0:
                    break
                yield _text_part(lang, plain[:cut])
                plain = plain[cut:]
            waiting.setdefault(lang, []).append(plain)
            size += len(plain)
            if size > PART_BYTES:
                yield from (_text_part(k, b"\n".join(v)) for k, v in waiting.items())
                waiting, size = {}, 0
    yield from (_text_part(k, b"\n".join(v)) for k, v in waiting.items())


def _text_part(lang: str, text: bytes) -> Part:
    return lang.encode() + b"\n", np.frombuffer(text, np.uint8), np.zeros(0, np.int32)


def _stored_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    for batch in batches:
        for prefix, data, found in zip(*batch.columns):
            yield prefix.as_py(), np.frombuffer(data.as_buffer(), np.uint8), np.frombuffer(found.as_buffer(), np.int32)


def _batch(*rows: Part) -> pa.RecordBatch:
    columns = [pa.array([bytes(r[i]) for r in rows], pa.binary()) for i in range(3)]
    return pa.record_batch(columns, ["prefix", "data", "found"])


def _word_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, _ = words.split(data, np.array([0, len(data)]), _IN_WORD)
    return starts, ends


def _pair_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(data) - 4, 4)
    return starts, starts + 8


def _tries(keys: DataFrame) -> list[Broadcast]:
    """``keys`` (slice, number, key) as broadcast tries, one for each slice; the driver holds one at a time."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        trie = tries.build(*words.text_bytes(table["key"]), table["number"].to_numpy())
        return pa.table({k: pa.array([getattr(trie, k).tobytes()], pa.binary()) for k in ("base", "check", "value")})

    built = stored(keys.sparkSession, keys.groupBy("slice").applyInArrow(build, "base binary, check binary, value binary"), "tries")
    context = keys.sparkSession.sparkContext
    return [context.broadcast(tries.Trie(*(np.frombuffer(v, np.int32) for v in row))) for row in built.toLocalIterator()]


def _numbered(strings: DataFrame) -> DataFrame:
    """``strings`` with a slice and a number from 1 for each; within a slice numbers rise with the key."""
    slices = max(1, math.ceil(strings.count() / TRIE_STRINGS))
    dealt = strings.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int"))
    rank = F.row_number().over(Window.partitionBy("slice").orderBy("key"))
    return stored(strings.sparkSession, dealt.withColumn("number", (F.col("slice") * TRIE_NUMBERS + rank).cast("int")), "numbered")


def _fill(parts: Iterator[Part], group: list[Broadcast], windows: Callable) -> Iterator[Part]:
    """``parts`` with the numbers of those strings that the tries of ``group`` hold."""
    for prefix, data, found in parts:
        starts, ends = windows(data)
        found = found.copy() if len(found) else np.zeros(len(starts), np.int32)
        start = np.frombuffer(prefix, np.uint8)
        for shared in group:
            trie = shared.value
            first = trie.walk(np.zeros(1, np.int64), start, np.zeros(1, np.int64), np.array([len(start)]))[0]
            states = trie.walk(np.full(len(starts), first), data, starts, ends)
            numbers = trie.value[states]
            found = np.where((states >= 0) & (numbers > 0), numbers, found)
        yield prefix, data, found


def _scan(table: DataFrame, read: Callable, keys: DataFrame, windows: Callable, emit: Callable, schema: str) -> DataFrame:
    """Look every window of the corpus up in ``keys`` and store what ``emit`` makes of the finds."""
    shared = _tries(keys)
    groups = [shared[i:i + TRIES_AT_ONCE] for i in range(0, len(shared), TRIES_AT_ONCE)] or [[]]

    def run(read: Callable, group: list[Broadcast], emit: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit(_fill(read(batches), group, windows))

    for group in groups[:-1]:
        table = stored(table.sparkSession, table.mapInArrow(partial(run, read, group, partial(map, lambda p: _batch(p))), PART_SCHEMA), "corpus-parts")
        read = _stored_parts
    result = stored(table.sparkSession, table.mapInArrow(partial(run, read, groups[-1], emit), schema), "corpus-scan")
    for trie in shared:
        trie.unpersist()
    return result


def _sequences(parts: Iterator[Part]) -> Iterator[pa.RecordBatch]:
    """The numbers of the words of each part, big-endian; a 0 wherever a phrase cannot go on."""
    for _, data, found in parts:
        starts, _ = _word_windows(data)
        piece = np.cumsum(data == 10)[starts]
        numbers = np.insert(found, np.flatnonzero(np.diff(piece)) + 1, 0)
        numbers = numbers[(numbers > 0) | (np.concatenate(([0], numbers[:-1])) > 0)]
        yield _batch((b"", numbers.astype(">i4").tobytes(), b""))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed; their low bytes stand together, then the next ones, as those are alike."""
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def _counted(keys: Iterator[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each key occurs, for some millions of positions at a time: a row of keys and counts for each bucket."""
    waiting = np.empty(COUNTED_POSITIONS, np.int64)
    size = 0

    def counts() -> Iterator[pa.RecordBatch]:
        own = waiting[:size]
        own.sort()
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        found, times = own[heads], np.diff(heads, append=size)
        bucket = (words.mix(found.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if size else []:
            row = (_packed(np.diff(found[part], prepend=0)), _packed(times[part]))
            yield pa.record_batch([pa.array(bucket[part[:1]]), *(pa.array([v], pa.binary()) for v in row)], ["bucket", "keys", "counts"])

    for key in keys:
        while len(key):
            some = key[:len(waiting) - size]
            waiting[size:size + len(some)] = some
            size, key = size + len(some), key[len(some):]
            if size == len(waiting):
                yield from counts()
                size = 0
    yield from counts()


def _summed(counted: DataFrame, least: int) -> DataFrame:
    """The keys (key, a) that occur ``least`` times or more in the whole corpus."""

    def add(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_unpacked(k)) for k in table["keys"].to_pylist()])
        times = np.concatenate([_unpacked(c) for c in table["counts"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.diff(keys[order], prepend=-1))
        total = np.add.reduceat(times[order], heads)
        return pa.table({"key": keys[order][heads][total >= least], "a": total[total >= least]})

    return counted.groupBy("bucket").applyInArrow(add, "key long, a long")


def _joint(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Both numbers in one, where neither is 0."""
    both = (left > 0) & (right > 0)
    return left[both].astype(np.int64) << 32 | right[both]


def _pairs(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = (data.view(">i4") for _, data, _ in _stored_parts(batches))
    return _counted((_joint(n[:-1], n[1:]) for n in numbers), buckets)


def _triples(buckets: int, parts: Iterator[Part]) -> Iterator[pa.RecordBatch]:
    return _counted((_joint(np.where(found[1:] > 0, found[:-1], 0), data.view(">i4")[2:]) for _, data, found in parts if len(found) > 1), buckets)


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word (lang, word, count) in ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            columns = zip(*((lang, word, n) for lang, own in counts.items() for word, n in own.items()))
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), pa.int64()))], ["lang", "word", "count"])

        counts: dict[str, Counter] = {}
        for prefix, data, _ in _texts(batches):
            counts.setdefault(prefix[:-1].decode(), Counter()).update(data.tobytes().split())
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield rows()
                counts = {}
        if any(counts.values()):
            yield rows()

    found = docs.mapInArrow(count, "lang string, word binary, count long")
    return found.groupBy("lang", F.decode("word", "UTF-8").alias("word")).agg(F.sum("count").alias("count"))


def _score(a: str, left: str, right: str) -> str:
    """SQL for floor(1000000 * a * a / (left * right)) in whole numbers of any size that counts reach."""
    wide = "cast({} as decimal(13, 0))".format
    return f"cast(({wide(a)} * {wide(a)} * 1000000) div ({wide(left)} * {wide(right)}) as long)"


def collocations(docs: DataFrame, least: int = 10, most_inside: int = 50, lang: str = "lang", text: str = "text") -> DataFrame:
    """Phrases of two and three words that occur ``least`` times or more in a language.

    Returns (lang, phrase, a, l, r, n, score): the phrase's occurrences, those of
    its two parts, all words of the language, and a * a / (l * r) in millionths,
    rounded down, for the cut that scores lowest (the first of equals).  A phrase
    is left out if at least ``most_inside`` percent of its occurrences lie in one
    longer phrase of the table.

    A null language counts as "und", a null text as empty.  Words are compared
    without regard to ASCII case; phrases don't cross punctuation or line ends.
    """
    spark = docs.sparkSession
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counts = stored(spark, word_counts(source), "word-counts")
    frequent = _numbered(counts.where(F.col("count") >= least).withColumn("key", F.encode(F.concat("lang", F.lit("\n"), "word"), "UTF-8")))
    sequences = _scan(source, _texts, frequent, _word_windows, _sequences, PART_SCHEMA)

    sizes = counts.groupBy("lang").agg(F.sum("count").alias("n"))
    buckets = math.ceil((sizes.agg(F.sum("n")).first()[0] or 1) / BUCKET_POSITIONS)
    counted = "bucket int, keys binary, counts binary"

    def half(key: str, shift: int):
        return F.shiftright(key, shift).bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")

    pairs = _summed(sequences.mapInArrow(partial(_pairs, buckets), counted), least).select(half("key", 32).alias("first"), half("key", 0).alias("second"), "a")
    big_endian = F.unhex(F.concat(*(F.lpad(F.hex(c), 8, "0") for c in ("first", "second"))))
    pairs = _numbered(stored(spark, pairs.withColumn("key", big_endian), "frequent-pairs"))
    triples = _summed(_scan(sequences, _stored_parts, pairs, _pair_windows, partial(_triples, buckets), counted), least)

    one = frequent.select(F.col("number").alias("first"), "lang", F.col("word").alias("word_1"), F.col("count").alias("f_1"))
    two = frequent.select(F.col("number").alias("second"), F.col("word").alias("word_2"), F.col("count").alias("f_2"))
    named = stored(spark, pairs.drop("key", "slice").join(one, "first").join(two, "second"), "named-pairs")
    after = named.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("number").alias("inner"),
                         F.col("a").alias("f_23"), F.col("word_2").alias("word_3"), F.col("f_2").alias("f_3"))
    threes = triples.select(half("key", 32).alias("number"), half("key", 0).alias("third"), F.col("a").alias("f_123"))
    threes = stored(spark, threes.join(named, "number").join(after, ["second", "third"]), "named-triples")

    inside = threes.select(F.explode(F.array("number", "inner")).alias("number"), "f_123").groupBy("number").agg(F.max("f_123").alias("longer"))
    alone = named.join(inside, "number", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * most_inside, F.lit(True)))
    short = alone.selectExpr("lang", "concat_ws(' ', word_1, word_2) as phrase", "a", "f_1 as l", "f_2 as r", f"{_score('a', 'f_1', 'f_2')} as score")
    cuts = threes.selectExpr("*", f"{_score('f_123', 'f_1', 'f_23')} as score_1", f"{_score('f_123', 'a', 'f_3')} as score_2")
    long = cuts.selectExpr("lang", "concat_ws(' ', word_1, word_2, word_3) as phrase", "f_123 as a", "if(score_1 <= score_2, f_1, a) as l",
                           "if(score_1 <= score_2, f_23, f_3) as r", "least(score_1, score_2) as score")
    return short.unionByName(long).join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, tables_dir: str, most: int = 2000) -> DataFrame:
    """The phrases of each language's documents whose words belong together most."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(read_table(spark, tables_dir, "documents")).withColumn("rank", F.row_number().over(best).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
