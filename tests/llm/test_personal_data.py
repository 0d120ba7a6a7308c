"""Personal data: the patterns against plain ones, and what the model adds.
All addresses and numbers here are made up for the tests."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshelf.llm.personal_data import KINDS, PersonalDataModel, document_personal_data, find_personal_data, find_spans, mask_personal_data, pattern_spans, train
from lakeshelf.plans.inputs import read_table



def test_long_texts_without_spaces_take_seconds():
    text = "漢字" * 500_000
    started = time.monotonic()
    assert find_spans([f"{text} 1 {text}"], PersonalDataModel({}, np.zeros(5), np.zeros((2, 5, 5)))) == [[]]
    assert time.monotonic() - started < 10


PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and max(map(int, m.group().split("."))) <= 255
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


@settings(max_examples=600, deadline=None)
@given(st.text("a1.@-+ (%_é", max_size=40) | st.text("0123456789 -.+", max_size=60))
def test_patterns(text):
    assert pattern_spans(text)[0] == plain_spans(text)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train(read_table(spark, medium_dir, "documents"))


def test_documents(spark, medium_dir):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, medium_dir, "documents").collect()}
    rows = document_personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == i for s in want) for i in range(4)]
        assert {f"{KINDS[k]}:{a}:{b}" for k, a, b in want} <= set(r["spans"].split(",")) | {""}


def test_a_number_is_found_again_without_its_country_code(model):
    text = "Call +1 (555) 555-0199 now. Later they said 555-0199 again, in version 3. of 2 parts."
    found = [(KINDS[k], text[a:b], p) for k, a, b, p in find_spans([text], model)[0]]
    assert found == [("phone", "+1 (555) 555-0199", True), ("phone", "555-0199", False)]


def test_formats_of_a_single_document_are_learnt(spark, data_root):
    numbers = ["20.7946.0958", "207.9460.958", "2079.460.958", "20794.60.958", "2.0794.60958", "20-7946.0958", "207-9460.958", "2079.460-958", "20794-60.958", "2-0794.60958"]
    texts = [f"Call +44 {n} today. " * 3 + f"Later {n} answered." for n in numbers]
    rare = spark.createDataFrame([(-i, t) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    found = find_spans(texts, train(read_table(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "text").union(rare)))
    assert [[t[a:b] for _, a, b, by_pattern in own if not by_pattern] for t, own in zip(texts, found)] == [[n] for n in numbers]


def test_odd_rows(spark, model):
    rows = [(1, None), (None, ""), (3, "x@y.zz"), (3, "x@y.zz"), (4, "1" * 50_000), (5, "a" * 50_000 + "@" * 50_000), (6, "é 10.0.0.1, bob@mail.test!")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, personal_data string")
    found = find_personal_data(docs, model).collect()
    assert sorted(len(r["personal_data"]) for r in found) == [0, 0, 0, 0, 1, 1, 2]
    masked = mask_personal_data(docs, model)
    assert masked.columns == docs.columns
    texts = [r["text"] for r in masked.collect()]
    assert texts.count("[EMAIL]") == 2 and "é [IP], [EMAIL]!" in texts and None in texts and "1" * 50_000 in texts
    assert find_personal_data(docs.limit(0), train(docs.limit(0))).collect() == []
