"""Cutting repeated passages, against a direct count of all windows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshelf.llm.substrings import cut_repeats, recompress, repeated_passages
from lakeshelf.plans.inputs import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


ODD_TEXTS = [None, "", " \t\n ", "one", "a b c d", "a  b\tc\nd", "x a b c d", "z " * 40, "é ß é c d e", "a b c d e a b c d e", "\n lead a b c tail "]


@pytest.mark.parametrize("window", [1, 2, 3, 4, 7])
def test_odd_texts_match_the_direct_count(spark, window):
    rows = [(i // 2 if i else None, t, i) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[4:6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long").withColumnRenamed("n_words", "text_group")
    got = {r["text_group"]: r for r in cut_repeats(docs, window).collect()}
    assert len(got) == len(rows)
    for (_, text, i), (n, removed, kept) in zip(rows, expected([r[1] for r in rows], window)):
        assert (got[i]["n_words"], got[i]["n_removed"]) == (n, removed)
        assert WORD.findall(got[i]["text"] or "") == kept
        assert (got[i]["text"] is None) == (text is None)
        if not removed:
            assert got[i]["text"] == text


def test_documents_match_the_direct_count(spark, medium_dir):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, medium_dir, "documents").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages(spark, medium_dir).collect()}
    want = {d: (n, removed, hashlib.sha256(" ".join(kept).encode()).hexdigest())
            for (d, _), (n, removed, kept) in zip(docs, expected([t for _, t in docs], 35))}
    assert got == want
    assert sum(r[1] for r in got.values()) > 0


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_removed string")
    assert cut_repeats(empty).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.lists(st.integers(0, 2), max_size=20), st.lists(st.integers(0, 2), max_size=20))
def test_a_settled_symbol_occurs_wherever_its_words_do(core, before, after):
    one = np.array(core, np.uint64)
    two = np.array(before + core + after, np.uint64)
    names, start, end = recompress(one, np.array([0, len(one)]))
    other = {(n, s) for n, s in zip(recompress(two, np.array([0, len(two)]))[0], range(len(two)))}
    present = {n for n, _ in other}
    assert all(n in present for n, s, e in zip(names, start, end) if 0 <= s and e <= len(one))
