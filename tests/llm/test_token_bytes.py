"""Byte-level ids against tiktoken, and the way back to the text."""

import hashlib
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshelf.llm.token_bytes import _UNIT, PATTERN, RANKS, decode, encode, encoded_documents, read_ranks
from lakeshelf.llm.token_counts import tokenizer_file
from lakeshelf.plans.inputs import read_table

LIBRARY = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(tokenizer_file(None, RANKS)), special_tokens={})
ODD = [None, "", " ", "   a   b\n\n c \t", "don't  we'LL\r\n", "é́ 漢字　x  y", "a\x1c \x85b \x00", "😀" * 5, "<|endoftext|>", "word " * 2000, "a\n b\n\n\n"]


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=30) | st.text("a '\n\t.1s ", max_size=30))
def test_units_keep_the_pattern_whole(text):
    assert [i for u in _UNIT.findall(text) for i in LIBRARY.encode_ordinary(u)] == LIBRARY.encode_ordinary(text)


def test_odd_rows_round_trip(spark):
    docs = spark.createDataFrame([(i if i % 3 else None, t, i) for i, t in enumerate(ODD * 2)], "doc_id long, text string, ids long")
    rows = decode(encode(docs)).collect()
    want = sorted(LIBRARY.encode_ordinary(t or "") for t in ODD * 2)
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows) == want
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted((t or "").encode() for t in ODD * 2)
    assert encode(docs.limit(0)).collect() == []


def test_documents(spark, medium_dir):
    want = set()
    for row in read_table(spark, medium_dir, "documents").collect():
        ids = np.array(LIBRARY.encode_ordinary(row["text"]), "<u4")
        want.add((row["doc_id"], len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(row["text"].encode()).hexdigest()))
    assert {tuple(r) for r in encoded_documents(spark, medium_dir).collect()} == want
