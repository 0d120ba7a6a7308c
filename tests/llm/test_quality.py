"""Quality counts against plain Python, and the verdict against labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshelf.llm.quality import _distance, common_words, document_quality, judge
from lakeshelf.plans.inputs import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "a", "a b c d e", "a b c d e a b c d e", "x " * 30, "a b\n\na b\n c\na b ", "# é𝔘 $$\n漢字|", "one two three four five six seven eight nine ten", "p q r s t u p q r s t v p q r s t u v"]


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)


def test_documents(spark, medium_dir):
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, medium_dir, "documents").collect()}
    rows = document_quality(spark, medium_dir).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {d: counts(t) for d, t in docs.items()}
    assert len(rows) == len(docs) and not any(r["kept"] for r in rows if r["base_failed"])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i % 9 or None, t, "xx" if i % 2 else None, 1) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, words int")
    assert sorted(tuple(r)[1:7] for r in judge(docs).collect()) == sorted(map(counts, ODD))
    assert judge(docs.limit(0)).collect() == []


@pytest.mark.parametrize("quality,kept,least", [(1, True, 0.99), (0, False, 0.9)])
def test_the_verdict_agrees_with_labels(spark, data_root, quality, kept, least):
    tables = f"{data_root}/sf0.1"
    found = document_quality(spark, tables).where("not base_failed").join(read_table(spark, tables, "labels").where(f"quality = {quality}"), "doc_id")
    verdicts = [r["kept"] for r in found.select("kept").collect()]
    assert sum(v == kept for v in verdicts) >= least * len(verdicts)


def test_any_language_has_its_common_words_and_scripts(spark):
    # Made-up texts: two languages that differ in script, then junk under the name of the first.
    def text(words, i):
        return " ".join(random.Random(i).choices(words, k=150))
    dutch = "de het een van en ik je dat die in is niet op te zijn boom huis water fiets".split()
    greek = "και το να του η της με που την από δεν θα σπίτι νερό δέντρο βιβλίο".split()
    rows = [(i, text(dutch, i + 1), "nl") for i in range(30)] + [(100 + i, text(greek, i + 1), None) for i in range(30)]
    numbers = " ".join(str(7 ** (k % 40) + k) for k in range(150))
    rows += [(200, numbers, "nl"), (201, text(greek, 5), "nl"), (202, text(dutch, 5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = {r["of_lang"]: r["known"] for r in common_words(docs).collect()}
    assert set(known["nl"]) <= set(dutch) and set(known[None]) <= set(greek) and all(len(k) == 10 for k in known.values())
    verdicts = judge(docs).collect()
    strange = {r["doc_id"]: r["character_distance"] for r in verdicts}
    assert min(strange[i] for i in (200, 201, 202)) > 0.3 > max(d for i, d in strange.items() if i < 200)
    assert {r["doc_id"] for r in verdicts if not r["kept"]} == {200, 201, 202}


def test_distance_against_plain_sums(spark):
    pairs = [([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([0.2, 0.8], [0.6, 0.4]), ([0.0, 1.0], [0.1, 0.9])]

    def plain(p, q):
        middle = [(a + b) / 2 for a, b in zip(p, q)]
        return math.sqrt(sum(sum(a * math.log2(a / m) for a, m in zip(x, middle) if a) for x in (p, q)) / 2)
    df = spark.createDataFrame([(*p, *q) for p, q in pairs], "a double, b double, c double, d double")
    got = [r[0] for r in df.coalesce(1).select(_distance([F.col("a"), F.col("b")], [F.col("c"), F.col("d")])).collect()]
    assert got == pytest.approx([plain(p, q) for p, q in pairs])
