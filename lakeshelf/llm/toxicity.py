"""A small convolutional network that scores texts for toxicity.

Words are hashed into two tables of vectors, and a word's vector is the sum of
its two rows, so that two words are taken for one another only if both rows
collide.  Filters of several widths run over the words; each filter's highest
answer anywhere in the text goes into a logistic layer.  The network is trained
in numpy on all labelled texts, in parts whose results are averaged, and then
scores whole texts of any length, many at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import words
from lakeshelf.llm.frames import shielded, stored, without
from lakeshelf.plans.inputs import read_table

ROWS_BITS = 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: ASCII characters other than letters and digits part words.
_IN_WORD = words.separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


@dataclass
class ToxicityModel:
    """The network's weights, and the score from which a text counts as toxic, by language."""

    rows: np.ndarray
    filters: list[np.ndarray]
    shifts: np.ndarray
    out: np.ndarray
    base: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def answers(self, at: np.ndarray, first: np.ndarray, trace: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer in each text, and, for training, the word where it begins (-1: nowhere above 0)."""
        texts = len(first) - 1
        best = np.zeros((texts, len(self.shifts)), np.float32)
        where = np.full((texts, len(self.shifts)), -1)
        vectors = self.rows[at].sum(axis=1)
        for n, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            columns = slice(n * FILTERS, (n + 1) * FILTERS)
            counts = np.maximum(np.diff(first) - width + 1, 0)
            own = np.flatnonzero(counts)
            if not len(own):
                continue
            found = sum(vectors[k:len(vectors) - width + 1 + k] @ weights[k] for k in range(width)) + self.shifts[columns]
            heads = np.stack((first[own], first[own] + counts[own]), axis=1).ravel()
            heads = heads[:-1] if heads[-1] >= len(found) else heads
            top = np.maximum.reduceat(found, heads, axis=0)[::2]
            best[own, columns] = np.maximum(top, 0)
            if trace:
                for text, a, b in zip(own, first[own], first[own] + counts[own]):
                    where[text, columns] = np.where(best[text, columns] > 0, a + found[a:b].argmax(axis=0), -1)
        return best, where

    def score(self, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _logistic(self.answers(at, first)[0] @ self.out + self.base)


#: Texts are trained on together up to so many words; a longer text is alone.
BATCH_WORDS = 60_000


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two table rows of every word, and the number of words before each text."""
    starts, ends, first = words.split(data, bounds, _IN_WORD)
    names = words.word_names(data, starts, ends, _LOWER)
    one, two = names >> np.uint64(64 - ROWS_BITS), names & np.uint64((1 << ROWS_BITS) - 1)
    return np.stack((one, two + np.uint64(1 << ROWS_BITS)), axis=1).astype(np.int32), first


#: The arrays that the network learns: word vectors, filters, shifts, output weights and base.
_SHAPES = [(2 << ROWS_BITS, SIZE), *((w, SIZE, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS,), (1,)]
_LINES = -(-sum(math.prod(s) for s in _SHAPES) // SIZE)


def _arrays(lines: np.ndarray) -> list[np.ndarray]:
    """The learned arrays as views into the lines that hold them all."""
    ends = np.cumsum([math.prod(s) for s in _SHAPES])
    return [lines.reshape(-1)[end - math.prod(s):end].reshape(s) for s, end in zip(_SHAPES, ends)]


def _network(lines: np.ndarray) -> ToxicityModel:
    rows, *filters, shifts, out, base = _arrays(lines)
    return ToxicityModel(rows, filters, shifts, out, float(base[0]))


def _start(share: float, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """An untrained network for this share of toxic texts, and the gradient sizes to start from."""
    rng = np.random.default_rng(seed)
    lines = np.zeros((_LINES, SIZE), np.float32)
    rows, *filters, shifts, out, base = _arrays(lines)
    rows[:] = rng.normal(0, 0.02, rows.shape)
    for weights in filters:
        weights[:] = rng.normal(0, 0.5, weights.shape)
    share = np.clip(share, 0.01, 0.99)
    shifts[:], out[:], base[:] = 0.05, 0.3, np.log(share / (1 - share))
    return lines, np.full(lines.shape, 1e-4, np.float32)


def fit(lines: np.ndarray, sizes: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, passes: int, seed: int, rate: float = 0.05) -> None:
    """Train the network in ``lines`` further, on texts given as hashed words.

    Steps follow each weight's own gradient size (Adagrad), which ``sizes`` keeps.
    """
    rng = np.random.default_rng(seed)
    rows, *filters, shifts, out, base = _arrays(lines)
    row_sums, *sums, base_sum = _arrays(sizes)
    model = _network(lines)
    lengths = np.array([len(t) for t in texts], int)
    for _ in range(passes):
        for batch in _batches(rng.permutation(len(texts)), lengths):
            at = np.concatenate([texts[i] for i in batch])
            first = np.concatenate(([0], np.cumsum(lengths[batch])))
            best, where = model.answers(at, first, trace=True)
            error = (_logistic(best @ out + base) - labels[batch]).astype(np.float32) / len(batch)
            gradient = error[:, None] * out * (where >= 0)
            steps = [np.zeros_like(f) for f in filters]
            touched, moves = [], []
            for n, width in enumerate(WIDTHS):
                text, column = np.nonzero(where[:, n * FILTERS:(n + 1) * FILTERS] >= 0)
                start, push = where[text, n * FILTERS + column], gradient[text, n * FILTERS + column]
                for k in range(width):
                    vector = rows[at[start + k]].sum(axis=1)
                    np.add.at(steps[n][k].T, column, push[:, None] * vector)
                    touched.append(at[start + k].ravel())
                    moves.append(np.repeat(push[:, None] * filters[n][k][:, column].T, 2, axis=0))
            for value, total, step in zip((*filters, shifts, out, base), (*sums, base_sum), (*steps, gradient.sum(axis=0), error @ best, error.sum())):
                total += step * step
                value -= rate * step / np.sqrt(total)
            if touched:
                own, inverse = np.unique(np.concatenate(touched), return_inverse=True)
                step = np.zeros((len(own), SIZE), np.float32)
                np.add.at(step, inverse, np.concatenate(moves))
                row_sums[own] += step * step
                rows[own] -= rate * step / np.sqrt(row_sums[own])


def _batches(order: np.ndarray, lengths: np.ndarray, texts: int = 32) -> Iterator[np.ndarray]:
    """Up to ``texts`` texts at a time, with at most BATCH_WORDS words if there are several."""
    batch: list[int] = []
    size = 0
    for i in order:
        if batch and (len(batch) == texts or size + lengths[i] > BATCH_WORDS):
            yield np.array(batch)
            batch, size = [], 0
        batch.append(i)
        size += lengths[i]
    if batch:
        yield np.array(batch)


def _best_threshold(bins: list[Row]) -> float:
    """The score that parts the labels best by F1, from counts by score."""
    bins = sorted(bins, key=lambda r: -r["most"])
    texts, hits = (np.cumsum([r[name] for r in bins]) for name in ("texts", "hits"))
    best = int(np.argmax(2 * hits / (texts + hits[-1])))
    behind = bins[best + 1]["most"] if best + 1 < len(bins) else 0.0
    return float((bins[best]["least"] + behind) / 2)


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled document as hashed words, and whether it is set aside for the thresholds."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    # Only the labels are held in memory: sorting whole texts for a merge would fill it.
    texts = docs.join(usable.hint("shuffle_hash"), "doc_id").select(F.coalesce("lang", F.lit("")).alias("lang"), "toxic", aside.alias("aside"), "doc_id", "text")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in words.slices(batch.column(4)):
                at, first = hashed_words(*words.text_bytes(batch.column(4)[start:stop]))
                hashed = pa.array([at[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
                yield pa.record_batch([*(c[start:stop] for c in batch.columns[:4]), hashed], ["lang", "toxic", "aside", "doc_id", "words"])

    schema = f"lang string, toxic int, aside boolean, doc_id {texts.schema['doc_id'].dataType.simpleString()}, words binary"
    return stored(docs.sparkSession, texts.mapInArrow(prepare, schema), "labelled-texts")


def _hashed_texts(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(t.as_py(), np.int32).reshape(-1, 2) for t in column]


def train(docs: DataFrame, labels: DataFrame, rounds: int = 4, part_bytes: int = 16 << 20, least_toxic: int = 30) -> ToxicityModel | None:
    """Train on all documents with a label; None if there is none.

    In each round every task trains the shared network further on its part of
    the texts, at least ``part_bytes`` of hashed words if there are so many, and
    the results are averaged: a word's vector over the parts that moved it.  A
    part goes over its texts once a round, or three times if it is the only one.
    A fifth of the texts only sets the thresholds: one for each language with at
    least ``least_toxic`` toxic texts in that fifth, and one for all others.
    """
    spark = docs.sparkSession
    texts = _labelled_texts(docs, labels)
    count = texts.agg(F.count("*").alias("texts"), F.sum("toxic").alias("hits"), F.sum(F.octet_length("words")).alias("bytes")).first()
    if not count["texts"]:
        return None
    parts = count["bytes"] // part_bytes + 1
    passes = 3 if parts == 1 else 1
    taught = texts.where("not aside").select("doc_id", "words", "toxic").coalesce(parts)
    lines, sizes = _start(count["hits"] / count["texts"])
    columns = [f"{kind}{i}" for kind in ("weight", "size") for i in range(SIZE)]
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((lines, sizes))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            # Sorted, so that the outcome does not depend on the order in which a shuffle delivered the texts.
            rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            own_texts = [np.frombuffer(text, np.int32).reshape(-1, 2) for _, text, _ in rows]
            own, own_sizes = (x.copy() for x in shared.value)
            fit(own, own_sizes, own_texts, np.array([toxic for *_, toxic in rows], np.float32), passes, seed=turn)
            moved = np.flatnonzero((own_sizes != shared.value[1]).any(axis=1))
            values = np.concatenate((own[moved], own_sizes[moved]), axis=1)
            yield pa.record_batch([pa.array(moved), *(pa.array(v) for v in np.ascontiguousarray(values.T))], ["line", *columns])

        learned = taught.mapInArrow(learn, "line long, " + ", ".join(f"{c} float" for c in columns))
        mean = learned.groupBy("line").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
        moved = mean["line"].to_numpy()
        lines, sizes = lines.copy(), sizes.copy()
        for i in range(SIZE):
            lines[moved, i], sizes[moved, i] = mean[f"weight{i}"].to_numpy(), mean[f"size{i}"].to_numpy()
        shared.unpersist()
    model = _network(lines)
    _set_thresholds(model, texts.where("aside").select("lang", "toxic", "words"), least_toxic)
    return model


def _set_thresholds(model: ToxicityModel, texts: DataFrame, least_toxic: int) -> None:
    """Set the thresholds by texts that were not trained on, counted by language and thousandth of score."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(shared.value.score(t, np.array([0, len(t)]))[0]) for t in _hashed_texts(batch.column(2))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], ["lang", "toxic", "score"])

    judged = texts.mapInArrow(judge, "lang string, toxic int, score double").withColumn("bin", F.floor(F.col("score") * 1000))
    bins = judged.rollup("bin", "lang").agg(F.count("*").alias("texts"), F.sum("toxic").alias("hits"), F.min("score").alias("least"), F.max("score").alias("most"))
    by_language: dict[str | None, list[Row]] = {}
    for row in bins.where("bin is not null").collect():
        by_language.setdefault(row["lang"], []).append(row)
    for name, own in by_language.items():
        hits = sum(r["hits"] for r in own)
        if name is None and hits:
            model.default_threshold = _best_threshold(own)
        elif name is not None and hits >= least_toxic:
            model.thresholds[name] = _best_threshold(own)


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic``, whether it reaches the threshold of the row's language.

    The score depends on the text alone.  A null text scores like an empty one;
    without a model every score is 0.  Columns of these names are replaced.
    """
    docs = without(docs, ["score", "toxic"])
    if model is None:
        return docs.withColumn("score", F.lit(0.0)).withColumn("toxic", F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")
    lang = docs.columns.index("lang") if "lang" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for first, last in words.slices(batch.column(text)):
                part = batch.slice(first, last - first)
                found = own.score(*hashed_words(*words.text_bytes(part.column(text)))).astype(float)
                languages = part.column(lang).to_pylist() if lang is not None else [None] * len(part)
                limits = np.array([own.thresholds.get(n, own.default_threshold) for n in languages])
                yield pa.record_batch([*part.columns, pa.array(found), pa.array(found >= limits, pa.bool_())], [*part.schema.names, "score", "toxic"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, score double, toxic boolean")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def trained_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model trained without the quarter of the documents that is held out for testing."""
    return train(docs, labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs.select("doc_id", "lang", "text"), trained_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` without the rows whose text counts as toxic in their language."""
    return shielded(docs, ["score", "toxic"], lambda own: score(own, model).where(~F.col("toxic")))
