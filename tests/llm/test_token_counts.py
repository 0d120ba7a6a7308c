"""Token ids and counts against the `tokenizers` library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeshelf.llm.merges import WordEncoder, split_white
from lakeshelf.llm.token_counts import TOKENIZER, count_tokens, document_token_counts, tokenizer_file
from lakeshelf.plans.inputs import read_table

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
ENCODER = WordEncoder(tokenizer_file(None, TOKENIZER))
ODD = [None, "", " \n\t", "aaaaaaaaaaa aaaa", "Don't WE'RE it's o'clock'll", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ΣΑΣ σας ΟΔΟΣ", "İstanbul ǅ ß ﬁ", "é e ́x ̈́", "12 3.14 ½ ٣ ⅷ", "a\x1cb\x1f \x85c\xa0d e", "\x00\x01 ﻿​", "😀👨‍👩‍👧 漢字 ไทย हिन्दी", "==== ---- !!!???", "x" * 3000]


def ids(text):
    words = split_white(text)
    return np.frombuffer(b"".join(map(ENCODER.encode([words]).__getitem__, words)), "<u4").tolist()


@pytest.mark.parametrize("text", ODD[1:])
def test_odd_texts(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text("ab's \n.1é", max_size=40))
def test_any_text(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").collect()
    want = LIBRARY.encode_batch([r["text"] for r in docs], add_special_tokens=False)
    got = {r["doc_id"]: tuple(r)[1:] for r in document_token_counts(spark, medium_dir).collect()}
    assert got == {r["doc_id"]: (len(r["text"].encode()), len(e.ids), len(e.ids) > 2048) for r, e in zip(docs, want)}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i % 7 or None, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens string")
    got = sorted(r["n_tokens"] for r in count_tokens(docs, limit=3).collect())
    assert got == sorted(len(LIBRARY.encode(t or "", add_special_tokens=False).ids) for t in ODD)
    assert count_tokens(docs.limit(0)).collect() == []
