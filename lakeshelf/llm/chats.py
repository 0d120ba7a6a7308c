"""Chat records of any known layout as training text with marked turns.

Datasets of conversations name their fields in many ways.  The nested field paths
of a JSON record, hashed, tell its layout, and each layout has a declarative
mapping to turns with a role and a text.  The turns are then written in one
template, in which no text can pass for a mark, with the characters that a model
learns to produce marked.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ----------------------------------------------------------------- layouts


@dataclass(frozen=True)
class Layout:
    """How records with certain field paths turn into turns.

    ``turns`` pairs a role with the field that holds its text.  With ``each``, the
    name of a list, or ``role``, the name of a field that holds the role, there is
    one pair, and ``names`` translates the roles.  Fields of the same role in a row
    make one turn.  Records may lack the ``optional`` fields.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    role: str = ""
    names: Mapping[str, str] | None = None
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> Iterator[str]:
        """The fingerprint of every set of fields that this layout allows."""
        start = f"{self.each}[]." if self.each else ""
        fields = {start + f for f in (self.role, *(text for _, text in self.turns)) if f}
        for size in range(len(self.optional) + 1):
            for missing in combinations(self.optional, size):
                yield fingerprint(fields.difference(missing))
        if self.each:
            yield fingerprint({f"{self.each}[0]"})


_HUMAN = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout((("", "content"),), each="messages", role="role"),
    Layout((("", "value"),), each="conversations", role="from", names=_HUMAN),
    Layout((("", "text"),), role="role"),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
)


def field_paths(value: object, start: str = "") -> Iterator[str]:
    """The path of every field that holds no further fields: ``[]`` for any entry of a list, ``[0]`` for an empty list."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from field_paths(inner, f"{start}.{name}" if start else name)
    elif isinstance(value, list):
        yield from (path for inner in value for path in field_paths(inner, f"{start}[]"))
        if not value:
            yield f"{start}[0]"
    else:
        yield start


def fingerprint(paths: Iterable[str]) -> str:
    """One short name for a set of field paths, whatever their order."""
    return hashlib.blake2b("\n".join(sorted(set(paths))).encode(), digest_size=8).hexdigest()


def _text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value)


def _turns(record: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    for entry in (record[layout.each] if layout.each else [record]):
        found: list[tuple[str, str]] = []
        for role, field in layout.turns:
            if field in layout.optional and field not in entry:
                continue
            text = _text(entry.get(field))
            if layout.role:
                role = _text(entry.get(layout.role))
                role = (layout.names or {}).get(role, role)
            if found and found[-1][0] == role:
                found[-1] = (role, "\n\n".join(t for t in (found[-1][1], text) if t))
            else:
                found.append((role, text))
        yield from found


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, record: str = "record") -> DataFrame:
    """``records`` with the columns part, role and text instead of the JSON text ``record``: a row for each turn.

    ``part`` numbers a record's turns from 0.  Null and missing roles and texts are empty; a
    null record has no turns.  A record of an unknown layout, or no JSON object, fails the
    job with its field paths, as leaving it out would lose data.  Other columns stay,
    unless they are named part, role or text.
    """
    kept = [c for c in records.columns if c.lower() not in {"part", "role", "text", record.lower()}]
    known = {name: layout for layout in layouts for name in layout.fingerprints()}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], []
            for number, value in enumerate(batch.column(len(kept)).to_pylist()):
                if value is None:
                    continue
                content = json.loads(value)
                paths = sorted(set(field_paths(content)))
                layout = known.get(fingerprint(paths))
                if layout is None:
                    raise ValueError(f"no layout has exactly the fields {paths}")
                for part, turn in enumerate(_turns(content, layout)):
                    rows.append((part, *turn))
                    at.append(number)
            columns = [c.take(pa.array(at, pa.int64())) for c in batch.columns[:len(kept)]]
            parts, roles, texts = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([*columns, pa.array(parts, pa.int32()), pa.array(roles, pa.string()), pa.array(texts, pa.string())], [*kept, "part", "role", "text"])

    own = records.select([F.col(f"`{c}`") for c in kept] + [F.col(f"`{record}`")])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields[:-1])
    return own.mapInArrow(convert, f"{schema}{', ' if kept else ''}part int, role string, text string")


# ---------------------------------------------------------------- template

# Marks before and after the text of each role; any other role is written out.
MARKS = {"system": ("<<SYS>>\n", "\n<</SYS>>\n\n"), "user": ("<s>[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
OTHER_ROLE = ("<<ROLE>>", "<</ROLE>>", "</s>")
# What a text must not say: a mark's first character, backslashes, and the rest of the mark.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|</?(?:SYS|ROLE)>>)"
_ESCAPED = re.compile(_CONTROL.replace(r"(\\*)", r"\\(\\*)"))
_TURN = re.compile(r"<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n\n|<s>\[INST\] (?P<user>.*?) \[/INST\]"
                   r"|<<ROLE>>(?P<role>.*?)<</ROLE>>(?P<text>.*?)</s>| (?P<assistant>.*?) </s>", re.DOTALL)


def _escaped(text: Column) -> Column:
    """One more backslash in each control string, so that it is none and can be read back."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (role, text) with ``formatted``, its part of the training text, and the loss mask.

    The parts of a conversation, in order, are its training text.  The characters
    from ``loss_start`` up to ``loss_end`` of a part are what the model learns to
    write: the text of the assistant's turns; both are null for other turns.
    """
    role, text = F.coalesce("role", F.lit("")), _escaped(F.coalesce("text", F.lit("")))
    start = F.concat(F.lit(OTHER_ROLE[0]), _escaped(role), F.lit(OTHER_ROLE[1]))
    end = F.lit(OTHER_ROLE[2])
    for name, (before, after) in MARKS.items():
        start, end = F.when(role == name, F.lit(before)).otherwise(start), F.when(role == name, F.lit(after)).otherwise(end)
    marked = turns.withColumn("formatted", F.concat(start, text, end))
    learned = F.when(role == "assistant", F.lit(len(MARKS["assistant"][0])))
    return marked.withColumn("loss_start", learned).withColumn("loss_end", F.when(role == "assistant", F.length("formatted") - len(MARKS["assistant"][1])))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that a training text was made from."""
    at = 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        if found["role"] is not None:
            yield unescaped(found["role"]), unescaped(found["text"])
        else:
            yield found.lastgroup, unescaped(found[found.lastgroup])
        at = found.end()


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format records (conv_id, turn, record) and sum up each conversation as read back from its training text.

    Turns follow each other by ``turn``, nulls first, then by their place in the
    record; equal ones by role and text.  Returns the number of turns, a digest of
    all roles and texts, length and digest of what the loss mask covers, and the
    length of the training text.  A conversation of any length is read turn by turn.
    """
    formatted = format_turns(canonical_turns(records.select("conv_id", "turn", "record")))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts, turns, loss = None, None, None, None

        def row() -> pa.RecordBatch:
            values = [now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
            return pa.record_batch([pa.array([v]) for v in values], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if counts is None or conv_id != now:
                    if counts:
                        yield row()
                    now, counts, turns, loss = conv_id, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, said in read_turns(text):
                    counts[0] += 1
                    turns.update(f"{role}\n{said}\n".encode())
                learned = unescaped(text[start:end]) if start is not None else ""
                loss.update(learned.encode())
                counts[1] += len(learned)
                counts[2] += len(text)
        if counts:
            yield row()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
