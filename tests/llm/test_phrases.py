"""Phrases against counting everything with plain dictionaries, and tries against a set."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshelf.llm import phrases, tries
from lakeshelf.plans.inputs import read_table


def plain(rows, least=10, most=2000):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts.update((lang, words[i:i + k]) for i in range(len(words) - k + 1))
    chosen = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = {}
    for (lang, p), a in chosen.items():
        if len(p) == 3:
            for part in (p[:2], p[1:]):
                longer[lang, part] = max(a, longer.get((lang, part), 0))
    found = {}
    for (lang, p), a in chosen.items():
        if 100 * longer.get((lang, p), 0) >= 50 * a:
            continue
        cuts = [(1000000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s)
            for lang, own in found.items() for i, (s, a, p, l, r) in enumerate(sorted(own)[:most])}


def test_documents(spark, medium_dir):
    rows = [(r["lang"], r["text"]) for r in read_table(spark, medium_dir, "documents").collect()]
    assert {tuple(r) for r in phrases.top_collocations(spark, medium_dir).collect()} == plain(rows)


def odd_rows():
    return ([("en", "Big  red\tDOG runs. Big red\x0bdog"), (None, "a b a b a"), ("und", "a b"), ("en", None), (None, None), ("en", ""),
             ("xx\ny", "É é É é\xa0x"), ("xx", "y"), ("", "to be or not to be"), ("fr", "." * 50), ("en", "\x1cx y\x85 z \x1cx y\x85 z")] * 6
            + [("de", "der Hund bellt, " * 3000), ("de", "x " * 5000)])


@pytest.mark.parametrize("tight", [False, True])
def test_odd_rows(spark, monkeypatch, tight):
    if tight:  # several tries, passes and parts, as with a large corpus
        for name, value in (("TRIE_STRINGS", 3), ("TRIES_AT_ONCE", 2), ("PART_BYTES", 100), ("COUNTED_WORDS", 5), ("COUNTED_POSITIONS", 20), ("BUCKET_POSITIONS", 5000)):
            monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in odd_rows()], "text string, lang string, a int")
    got = {(r["lang"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in phrases.collocations(docs, least=6).collect()}
    assert got == {(lang, *rest) for lang, _, *rest in plain(odd_rows(), 6, 10**9)}


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@settings(max_examples=100, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=5), max_size=300), st.lists(st.binary(max_size=6), max_size=50))
def test_tries_hold_exactly_their_strings(keys, others):
    def joined(strings):
        return np.frombuffer(b"".join(strings) + b"\0", np.uint8), np.cumsum([0, *map(len, strings)])

    keys = sorted(keys)
    trie = tries.build(*joined(keys), np.arange(1, len(keys) + 1))
    asked = keys + others
    data, bounds = joined(asked)
    states = trie.walk(np.zeros(len(asked), np.int64), data, bounds[:-1], bounds[1:])
    assert [max(int(trie.value[s]), 0) if s >= 0 else 0 for s in states] == [keys.index(a) + 1 if a in keys else 0 for a in asked]
