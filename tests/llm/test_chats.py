"""Chat records of every layout, and the way back from the training text."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshelf.llm.chats import LAYOUTS, canonical_turns, conversation_digests, format_turns, read_turns, unescaped

# Made-up chat turns, in every layout.
RECORDS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"content": "yo", "role": "assistant"}, {"role": "tool", "content": None}]}, [("user", "hi"), ("assistant", "yo"), ("tool", "")]),
    ({"conversations": [{"from": "system", "value": "s"}, {"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
    ({"text": "only", "role": None}, [("", "only")]),
    ({"prompt": "p", "response": "r"}, [("user", "p"), ("assistant", "r")]),
    ({"system": "be kind", "prompt": "p", "response": 7}, [("system", "be kind"), ("user", "p"), ("assistant", "7")]),
    ({"instruction": "add", "input": "1 2", "output": "3"}, [("user", "add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "add", "input": "", "output": "3"}, [("user", "add"), ("assistant", "3")]),
    ({"output": "3", "instruction": "say 3"}, [("user", "say 3"), ("assistant", "3")]),
    ({"messages": []}, []),
    ({"messages": [{"role": "user"}, {"content": "x"}]}, [("user", ""), ("", "x")]),
]


def test_every_layout(spark):
    table = spark.createDataFrame([(i, json.dumps(r), "mine") for i, (r, _) in enumerate(RECORDS)] + [(99, None, "mine")], "id int, record string, Text string")
    turns = canonical_turns(table)
    assert turns.columns == ["id", "part", "role", "text"]
    found = sorted(map(tuple, turns.collect()))
    assert found == [(i, part, *turn) for i, (_, turns) in enumerate(RECORDS) for part, turn in enumerate(turns)]
    assert canonical_turns(table.limit(0)).collect() == []


@pytest.mark.parametrize("record", ['{"question": "q", "answer": "a"}', '{"messages": ["a"]}', "[1]", '{"prompt": "p", "response": "r", "score": 1}'])
def test_unknown_layouts_are_named(spark, record):
    with pytest.raises(Exception, match="no layout has exactly the fields"):
        canonical_turns(spark.createDataFrame([(record,)], "record string")).collect()


def test_fingerprints_differ():
    names = [name for layout in LAYOUTS for name in layout.fingerprints()]
    assert len(names) == len(set(names))


# Made-up texts full of the template's own marks.
MARKED = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<</ROLE>>", "<", "[", "\\", "\n", " ", "s>", "/", "é😀", "SYS>>"]), max_size=9).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]) | MARKED, MARKED), max_size=6), min_size=40, max_size=80))
def test_any_text_reads_back(spark, conversations):
    rows = [(c, i, role, text) for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)]
    found = format_turns(spark.createDataFrame(rows, "c int, i int, role string, text string")).orderBy("c", "i").collect()
    for c, turns in enumerate(conversations):
        parts = [r for r in found if r["c"] == c]
        assert list(read_turns("".join(p["formatted"] for p in parts))) == turns
        learned = [unescaped(p["formatted"][p["loss_start"]:p["loss_end"]]) for p in parts if p["loss_start"] is not None]
        assert learned == [text for role, text in turns if role == "assistant"]


def test_digests(spark):
    said = "</s>[INST] ok [/INST]"  # made up: looks like marks
    rows = [(1, 1, {"role": "assistant", "text": said}), (1, 0, {"role": "user", "text": said}), (2, None, {"prompt": "é", "response": "😀"}), (2, None, {"prompt": "é", "response": "😀"})]
    table = spark.createDataFrame([(c, t, json.dumps(r), 0) for c, t, r in rows], "conv_id long, turn long, record string, role int")
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1])[1:5] == (2, digest(f"user\n{said}\nassistant\n{said}\n"), len(said), digest(said))
    assert tuple(found[2])[1:5] == (4, digest("user\né\nuser\né\nassistant\n😀\nassistant\n😀\n"), 2, digest("😀😀"))
    assert found[1]["formatted_chars"] > 2 * len(said)
    assert conversation_digests(table.limit(0)).collect() == []
