"""The toxicity network: held-out accuracy, and odd texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.llm import toxicity
from lakeshelf.llm.toxicity import FILTERS, WIDTHS, ToxicityModel, document_toxicity, drop_toxic, score, train, trained_model
from lakeshelf.plans.inputs import read_table

ODD = [(1, None, None), (None, "", "en"), (3, "?!", "xx"), (4, "word " * 30_000, "en"), (4, "word " * 30_000, "en"), (5, "é 漢字 a", "de")]


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = document_toxicity(spark, tables).join(read_table(spark, tables, "labels").withColumnRenamed("toxic", "label"), "doc_id")
    rows = found.where("held_out").groupBy("label", "predicted").count().collect()
    count = {(r["label"], r["predicted"]): r["count"] for r in rows}
    assert count[1, 1] >= 0.8 * (count[1, 1] + count[1, 0])
    assert count[0, 1] <= 0.03 * (count[0, 1] + count[0, 0])


@pytest.fixture(scope="module")
def model(spark):
    # Made-up texts: those with the invented word "grumpf" count as toxic.
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice("abcdefghij") * 3 for _ in range(20)) + (" Grumpf!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int").withColumn("lang", F.lit("en"))
    return train(rows.drop("toxic"), rows.select("doc_id", "toxic"))


def test_a_word_anywhere_decides(spark, model):
    texts = [(1, "aaa bbb ccc"), (2, "aaa GRUMPF bbb"), (3, "aaa " * 50_000 + "grumpf")]
    found = score(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert [r["toxic"] for r in sorted(found)] == [False, True, True]


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, lang string, score string")
    rows = score(docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert drop_toxic(docs, model).columns == docs.columns
    assert score(docs.limit(0), model).collect() == []


def test_the_network_against_plain_loops():
    rng = np.random.default_rng(3)
    network = ToxicityModel(rng.normal(size=(40, 8)).astype(np.float32), [rng.normal(size=(w, 8, FILTERS)).astype(np.float32) for w in WIDTHS],
                            rng.normal(size=len(WIDTHS) * FILTERS).astype(np.float32), rng.normal(size=len(WIDTHS) * FILTERS).astype(np.float32), 0.3)
    texts = [rng.integers(0, 40, (n, 2)) for n in (0, 1, 2, 3, 9, 0, 5)]
    first = np.cumsum([0, *map(len, texts)])
    scores = network.score(np.concatenate(texts), first)
    _, where = network.answers(np.concatenate(texts), first, trace=True)
    for t, text in enumerate(texts):
        total = network.base
        for column in range(len(WIDTHS) * FILTERS):
            width, own = WIDTHS[column // FILTERS], network.filters[column // FILTERS][:, :, column % FILTERS]
            answers = [network.shifts[column] + sum(float((network.rows[a] + network.rows[b]) @ own[k]) for k, (a, b) in enumerate(text[i:i + width])) for i in range(len(text) - width + 1)]
            best = max([0.0, *answers])
            total += best * network.out[column]
            assert where[t, column] == (first[t] + answers.index(best) if best > 0 else -1)
        assert abs(scores[t] - 1 / (1 + math.exp(-total))) < 1e-5


def test_long_texts_are_learned_too(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BATCH_WORDS", 100)
    # Made-up texts: those with the invented word "grumpf" count as toxic, and are longer than a batch.
    texts = [(i, "aaa bbb " * 60 + "grumpf" if i % 4 == 0 else "aaa bbb ccc", "en", int(i % 4 == 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    model = train(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert [r["toxic"] for r in score(rows.where("doc_id < 2").orderBy("doc_id"), model).collect()] == [True, False]


def test_every_part_teaches_the_network(spark):
    # Made-up texts: each of forty invented words makes a text toxic, and stands in few texts.
    texts = [(i, f"aaa bbb grumpf{i // 4 % 40} ccc" if i % 4 == 0 else f"aaa bbb plain{i % 50} ccc", "en", int(i % 4 == 0)) for i in range(12_000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    docs, labels = rows.drop("toxic").repartition(4), rows.select("doc_id", "toxic")
    assert toxicity._labelled_texts(docs, labels).count() == len(texts)
    model = train(docs, labels, part_bytes=100_000)
    found = score(rows.withColumnRenamed("toxic", "label"), model)
    assert found.where("toxic != (label = 1)").count() <= 12


def test_own_columns_stay(spark, model):
    docs = spark.createDataFrame([(1, "aaa", "mine", 5)], "doc_id long, text string, Score string, toxic int")
    assert [tuple(r) for r in drop_toxic(docs, model).collect()] == [(1, "aaa", "mine", 5)]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1), (77, 1), (3, None)], "doc_id long, toxic int")
    assert trained_model(docs, labels) is None
    assert drop_toxic(docs, None).count() == len(ODD)


def _made_up_rows(spark, backwards=False):
    texts = [(i, f"word{i % 7} and word{i % 11}" + " grumpf" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    rows = spark.createDataFrame(texts[::-1] if backwards else texts, "doc_id long, text string, toxic int").withColumn("lang", F.lit("en"))
    return rows.drop("toxic"), rows.select("doc_id", "toxic")


def test_texts_meet_their_labels_without_being_sorted(spark, monkeypatch, capsys):
    monkeypatch.setattr(toxicity, "stored", lambda spark, df, label: df)
    toxicity._labelled_texts(*_made_up_rows(spark)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_the_order_of_the_rows_does_not_matter(spark):
    one, other = (train(*_made_up_rows(spark, backwards)) for backwards in (False, True))
    assert np.array_equal(one.rows, other.rows) and np.array_equal(one.out, other.out)
