"""Nearest vectors against a full comparison."""

import math

import numpy as np

from lakeshelf.llm.top_k import _packs_and_ranges, nearest_vectors, top_k
from lakeshelf.plans.inputs import read_table


def plain(queries, vectors, k):
    out = []
    for q, x in queries:
        found = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors if v != q)[:k]
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(found)]
    return sorted(out)


def test_embeddings(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = [(r["vec_id"], [math.floor(1024 * float(x)) for x in r["embedding"]]) for r in read_table(spark, tables, "embeddings").collect()]
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = matrix @ matrix[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want += [(ids[q], rank + 1, ids[i], scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, nearest_vectors(spark, tables).collect())) == sorted(want)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [1, 2]), (2, [1, 2]), (3, []), (4, [5]), (5, [-1, -1, 9]), (6, [2**40, 2**20]), (6, [0, 0, 0]), (7, [-3, 4, 4])]
    broken = [(None, [1]), (8, None), (9, [1, None])]
    table = spark.createDataFrame(rows + broken, "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_k(table, table, 3).collect())) == plain(rows, rows, 3)
    assert top_k(table.limit(0), table).collect() == []
    assert top_k(table, table.limit(0)).collect() == []


def test_many_equal_vectors(spark):
    rows = [(i, [3, -1]) for i in range(3000)] + [(i, [i % 7, i % 5]) for i in range(3000, 4000)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [r for r in rows if r[0] % 500 == 0]
    got = top_k(table.where("vec_id % 500 = 0"), table, 4).collect()
    assert sorted(map(tuple, got)) == plain(queries, rows, 4)


def test_copies_of_packs_do_not_pass_through_the_driver(spark, capsys):
    packs = spark.range(5).withColumnRenamed("id", "pack")
    blocks = spark.range(40).selectExpr("id as number", "cast('' as binary) as ranges")
    met = _packs_and_ranges(packs, blocks, 4)
    met.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert met.select("pack", "number").distinct().count() == met.count() == 200
