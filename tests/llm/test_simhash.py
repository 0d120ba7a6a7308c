"""SimHash groups against a direct comparison of all fingerprints."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeshelf.llm.components import connected_components
from lakeshelf.llm.simhash import close_pairs, drop_near_copies, near_copies, near_copy_groups
from lakeshelf.plans.inputs import read_table


def plain_fingerprint(text, size=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    names = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(n >> b & 1 for n in names) > len(names))


def plain_groups(prints, max_bits=3):
    """component id by fingerprint index, by repeated merging"""
    values = np.array([p for _, p in prints], np.uint64)
    group = np.array([d for d, _ in prints])
    while True:
        before = group.copy()
        for i, v in enumerate(values):
            near = np.bitwise_count(values ^ v) <= max_bits
            group[near] = group[near].min()
        if (before == group).all():
            return group


def test_documents_match_the_direct_comparison(spark, medium_dir):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, medium_dir, "documents").collect()]
    prints = [(d, plain_fingerprint(t)) for d, t in docs]
    want = {(d, f"{p:016x}", int(g)) for (d, p), g in zip(prints, plain_groups(prints))}
    assert {tuple(r) for r in near_copies(spark, medium_dir).collect()} == want
    assert len({g for _, _, g in want}) < len(docs)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_no_close_pair_is_missed(spark, max_bits):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 30, dtype=np.uint64)
    values = {int(b) for b in base} | {0, 2**64 - 1, 1 << 63}
    for b in base:
        for n in range(1, 8):
            values.add(int(b) ^ sum(1 << int(i) for i in rng.choice(64, n, replace=False)))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = {tuple(r) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(map(tuple, connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}


ODD = [(5, "One two  three four"), (3, "one TWO three\tfour"), (9, None), (8, ""), (7, " \n"), (None, "one two three four"), (3, "one two three four"), (20, "alone here"), (None, "nobody knows this text")]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in ODD], "doc_id long, text string, fingerprint long")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in near_copy_groups(docs).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 7), (20, 20)]
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 7, 20]
    assert drop_near_copies(docs.where(F.lit(False))).count() == 0


def test_any_other_column_names(spark):
    docs = spark.createDataFrame([(i, t, "a", "b", i) for i, t in ODD * 2], "doc_id long, text string, listed_id string, first_id string, rows long")
    assert drop_near_copies(docs).columns == docs.columns
    assert drop_near_copies(docs).count() == 4


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "red fox runs far away"), (1, "blue whale dives down deep"), (1, "Red fox runs far away"), (2, "blue whale dives down deep"),
            (3, "green frog sits very still"), (4, "green frog sits very still"), (4, "old owl hoots all night"),
            (None, "grey cat naps at noon"), (None, "grey cat naps at noon"), (None, "old owl hoots all night"), (None, "tall tree bends in wind")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [
        (0, "grey cat naps at noon"), (0, "tall tree bends in wind"), (1, "blue whale dives down deep"), (1, "red fox runs far away"),
        (3, "green frog sits very still"), (4, "old owl hoots all night")]


def test_cells_do_not_pass_through_the_driver(spark, capsys):
    prints = spark.range(100).withColumnRenamed("id", "fingerprint")
    close_pairs(prints, 3).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
