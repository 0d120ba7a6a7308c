"""Landed files whose columns become more: every value is loaded, every file once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshelf.streaming.growing import run_growing_ingest
from lakeshelf.workspace import create_run_namespace


def land(rows, root, folder):
    rows.coalesce(1).write.parquet(os.path.join(root, "in", folder))


@pytest.fixture
def ingest(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ns, _ = create_run_namespace(spark, "growing")

    def run():
        run_growing_ingest(spark, f"{root}/in/*/*.parquet", f"{ns}.orders", f"{root}/checkpoint")
        return spark.table(f"{ns}.orders")

    return root, run


def test_new_columns_are_added(spark, ingest):
    root, run = ingest
    land(spark.createDataFrame([("a", 1), ("a", 1)], "id string, n long"), root, "day 1 [x]")
    assert sorted(map(tuple, run().collect())) == [("a", 1), ("a", 1)]
    land(spark.createDataFrame([("b", 2)], "id string, n long"), root, "day 2 100%25")
    land(spark.createDataFrame([("c", 3, 4.5, ["t"])], "id string, n long, price double, tags array<string>"), root, "day 3 (z)")
    found = run()
    found = run()
    assert found.columns == ["id", "n", "price", "tags"]
    rows = [("a", 1, None, None), ("a", 1, None, None), ("b", 2, None, None), ("c", 3, 4.5, ["t"])]
    assert sorted(map(tuple, found.collect()), key=str) == rows
    assert sorted(map(tuple, run().collect()), key=str) == rows  # nothing new
    land(spark.createDataFrame([(5, "d")], "extra int, id string"), root, "day 4")
    assert run().where("extra = 5 and id = 'd' and n is null").count() == 1 and run().count() == 5


def test_changed_types_lose_nothing(spark, ingest):
    root, run = ingest
    land(spark.range(2).select(F.array(F.struct("id")).alias("books")), root, "1")
    run()
    land(spark.range(2).select(F.array(F.struct("id", F.lit("x").alias("note"))).alias("books")), root, "2")
    for _ in range(2):
        with pytest.raises(Exception, match="column books was"):
            run()
