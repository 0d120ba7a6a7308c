"""Packing: the pieces are the library's ids, and no sequence overflows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from lakeshelf.llm.packing import best_fit, pack, packed_documents, token_pieces
from lakeshelf.llm.token_counts import TOKENIZER
from lakeshelf.plans.inputs import read_table

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def sequences(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["sequence_id"]].append((r["offset"], r["length"]))
    return [sorted(s) for s in out.values()]


def gapless(found):
    return all(a + n == b for s in found for (a, n), (b, _) in zip([(0, 0), *s], s))


def test_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").collect()
    want = {}
    for row, encoding in zip(docs, LIBRARY.encode_batch([r["text"] for r in docs], add_special_tokens=False)):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want[row["doc_id"], piece] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packed_documents(spark, medium_dir).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    assert len(rows) == len(want)
    found = sequences(rows)
    assert gapless(found) and all(s[-1][0] + s[-1][1] <= 4096 for s in found)
    assert len(found) <= 1.01 * sum(r["length"] for r in rows) / 4096 + 1


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    lengths = np.random.default_rng(3).integers(1, 100, 700)
    sequence, offset = best_fit(lengths, 100, 5, 6000 + 4000, (1, 0.1, 0.1), by)
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 5 and (own.astype(float) ** 2).sum() <= 10_000
        assert sorted(offset[sequence == s]) == sorted(np.cumsum(np.sort(own)[::-1]) - np.sort(own)[::-1])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (1, "one two", 3), (1, "one two", 3), (2, "word " * 50, 4)], "doc_id long, text string, piece long")
    rows = pack(token_pieces(docs, tokens=8, keep_ids=True), tokens=8, documents=3).collect()
    assert sorted(r["length"] for r in rows) == [1, 1, 3, 3, 3] + [8] * 6
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)
    assert gapless(sequences(rows)) and max(map(len, sequences(rows))) <= 3
    assert pack(token_pieces(docs.limit(0))).collect() == []
    with pytest.raises(ValueError):
        pack(token_pieces(docs, tokens=8), tokens=4)
