"""Find and mask personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written in full.  A skip-chain conditional random
field then looks at the other words with digits or an @, such as a phone
number that appears without its country code later on.  Neighbouring words
share a potential, and so do distant words of the same digits or letters.
Messages pass along both kinds of links until the words of a document agree.

The potentials are log ratios of counts over all documents, in which the
patterns serve as labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import words
from lakeshelf.llm.frames import without
from lakeshelf.plans.inputs import read_table

KINDS = ("email", "ip", "card", "phone")
_OTHER = len(KINDS)
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# Words with a digit or an @.  No word is looked at twice, however long it is.
_TELLING = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_EDGE = ".,;:!?\"'%$&#*|<>[]{}"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _is_card(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return 13 <= len(values) <= 19 and (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """(kind, start, end) of what the patterns find and accept, by kind and place; and what they reject."""
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    rejected = []
    if _DIGIT.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            for match in pattern.finditer(text):
                value = match.group()
                if kind == 1:
                    good = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in value.split("."))
                else:
                    digits = "".join(_DIGIT.findall(value)) if len(value) < 100 else ""
                    good = _is_card(digits) if kind == 2 else 9 <= sum(c in "0123456789" for c in value) <= 15
                if good:
                    found.append((kind, *match.span()))
                elif kind != 2 or len(value) >= 13:
                    rejected.append(match.span())
    return found, rejected


def _shape(word: str) -> str:
    """The word's form: letters as a, digits by the length of their run."""
    form = re.sub("[0-9]+", lambda m: str(min(len(m.group()), 5 + len(m.group()) // 5, 9)), re.sub(r"[^\W\d_]+", "a", word))
    return form if len(form) <= 16 else "long"


@dataclass
class _Graph:
    """The telling words of some texts, end to end, and the links between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: list[str]
    label: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _graph(texts: list[str], spans: list[list[Span]], rejected: list[list[tuple[int, int]]]) -> _Graph:
    nodes, shapes, chain, skip = [], [], [], []
    for number, text in enumerate(texts):
        if not ("@" in text or _DIGIT.search(text)):
            continue
        ordered, refused = sorted((a, b, k) for k, a, b in spans[number]), sorted(rejected[number])
        last: dict[str, int] = {}
        before, span, refusal = -9, 0, 0
        for match in _TELLING.finditer(text):
            core = match.group().strip(_EDGE)
            start = match.start() + len(match.group()) - len(match.group().lstrip(_EDGE))
            if not core:
                continue
            end = start + len(core)
            while span < len(ordered) and ordered[span][1] <= start:
                span += 1
            while refusal < len(refused) and refused[refusal][1] <= start:
                refusal += 1
            label = ordered[span][2] if span < len(ordered) and ordered[span][0] < end else _OTHER
            no = label == _OTHER and refusal < len(refused) and refused[refusal][0] < end
            here = len(nodes)
            nodes.append((number, start, end, label))
            shapes.append("refused" if no else _shape(core))
            if 0 <= start - before <= 2:
                chain.append((here - 1, here))
            digits = "".join(_DIGIT.findall(core[:40]))
            name = digits if len(digits) >= 4 else core.lower()
            if name in last:
                skip.append((last[name], here))
            last[name], before = here, end
    columns = np.array(nodes, np.int64).reshape(-1, 4).T
    return _Graph(*columns[:3], shapes, columns[3], np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2))


@dataclass
class PersonalDataModel:
    """Log potentials: of each label by word shape, and of label pairs by kind of link."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    links: np.ndarray

    def beliefs(self, graph: _Graph, rounds: int = 10) -> np.ndarray:
        """Each word's label probabilities after some rounds of messages."""
        own = np.array([self.shapes.get(s, self.unknown) for s in graph.shape]).reshape(-1, _OTHER + 1)
        edges = np.concatenate((graph.chain, graph.skip))
        kind = np.repeat([0, 1], [len(graph.chain), len(graph.skip)])
        source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
        pairs = np.concatenate((self.links[kind], self.links[kind].transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), _OTHER + 1))
        for _ in range(rounds if len(edges) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + pairs, axis=1)
            messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def train(docs: DataFrame, text: str = "text") -> PersonalDataModel:
    """Take the potentials from all documents, so that formats found in only a few of them count too.

    Spark sums the counts; only those of the word shapes and links reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for first, last in words.slices(batch.column(0)):
                texts = [t or "" for t in batch.column(0)[first:last].to_pylist()]
                spans, rejected = zip(*map(pattern_spans, texts))
                graph = _graph(texts, spans, rejected)
                labels = graph.label.tolist()
                found.update(zip(["shape"] * len(labels), graph.shape, labels, labels))
                for name, links in (("chain", graph.chain), ("skip", graph.skip)):
                    found.update(("link", name, a, b) for a, b in graph.label[links].tolist())
        columns = list(zip(*found)) or [(), (), (), ()]
        yield pa.record_batch([*(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))), pa.array(found.values(), pa.int64())], ["part", "name", "a", "b", "n"])

    counts = docs.select(F.col(text)).mapInArrow(count, "part string, name string, a long, b long, n long").groupBy("part", "name", "a", "b").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    links = np.full((2, _OTHER + 1, _OTHER + 1), 1.0)
    for row in counts:
        if row["part"] == "shape":
            shapes.setdefault(row["name"], np.array([0.02] * _OTHER + [0.5]))[row["a"]] += row["n"]
        else:
            links[int(row["name"] == "skip"), row["a"], row["b"]] += row["n"]
    total = links.sum(axis=(1, 2), keepdims=True)
    ratio = links * total / (links.sum(axis=2, keepdims=True) * links.sum(axis=1, keepdims=True))
    unknown = np.array([0.02] * _OTHER + [0.92])
    return PersonalDataModel({s: np.log(c / c.sum()) for s, c in shapes.items()}, np.log(unknown), np.clip(np.log(ratio), -2, 2))


def find_spans(texts: list[str], model: PersonalDataModel, least: float = 0.9) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, by pattern) for each text, by kind and place."""
    spans, rejected = map(list, zip(*map(pattern_spans, texts))) if texts else ([], [])
    found = [[(*s, True) for s in own] for own in spans]
    graph = _graph(texts, spans, rejected)
    if len(graph.shape):
        beliefs = model.beliefs(graph)
        kinds = beliefs.argmax(axis=1)
        for i in np.flatnonzero((graph.label == _OTHER) & (kinds != _OTHER) & (beliefs.max(axis=1) >= least)):
            own, kind, start, end = found[graph.text[i]], int(kinds[i]), int(graph.start[i]), int(graph.end[i])
            if own and not own[-1][3] and own[-1][0] == kind and start - own[-1][2] == 1:  # words of one number
                start = own.pop()[1]
            own.append((kind, start, end, False))
    return [sorted(own) for own in found]


def _mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, free = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if start >= free:
            parts += [text[free:start], f"[{KINDS[kind].upper()}]"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def _with_spans(docs: DataFrame, model: PersonalDataModel, text: str, added: str, value) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])) if added else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.slices(batch.column(at)):
                part = batch.slice(first, last - first)
                texts = part.column(at).to_pylist()
                found = list(map(value, texts, find_spans([t or "" for t in texts], shared.value)))
                columns = dict(zip(part.schema.names, part.columns)) | {added or text: pa.array(found, kind)}
                yield pa.record_batch(list(columns.values()), list(columns))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, schema + f", {added} array<struct<kind string, start int, end int, by_pattern boolean>>" * bool(added))


def find_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: kind, start and end (in code points, end
    exclusive) of each find, and whether a pattern or the model made it.

    A null or empty text has no finds.  A column of that name is replaced.
    """
    def spans(_, own):
        return [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in own]

    return _with_spans(without(docs, ["personal_data"]), model, text, "personal_data", spans)


def mask_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with each find replaced by its kind, such as [EMAIL]; other texts, and nulls, stay as they are."""
    return _with_spans(docs, model, text, "", lambda t, own: _mask(t, own) if own else t)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind the patterns find in every document, and where it and the model's finds are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs)).select("doc_id", "personal_data")
    by_pattern = F.filter("personal_data", lambda s: s["by_pattern"])
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))
