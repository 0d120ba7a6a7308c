"""Catalog objects and statements that must fail."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.errors.exceptions.base import PySparkException

from lakeshelf.plans import phones, staff
from lakeshelf.workspace import create_run_namespace


def test_phone_views_listing(spark, data_root):
    rows = {(r["database"], r["name"], r["is_temporary"])
            for r in phones.phone_views(spark, os.path.join(data_root, "sf0.001")).collect()}
    names = {(n, t) for _, n, t in rows}
    assert names == {("phones", False), ("orchard_phones", False), ("phone_brands", True), ("latest_phones", True)}
    assert ("global_temp", "latest_phones", True) in rows and ("", "phone_brands", True) in rows


def test_views_are_evaluated_on_each_read(spark, data_root):
    ns, _ = create_run_namespace(spark, "v")
    table = phones.load_phones(spark, os.path.join(data_root, "sf0.001"), ns)
    view = phones.define_brand_view(spark, table, f"{ns}.orchard")
    before = view.count()
    spark.sql(f"INSERT INTO {table} VALUES (99999999, 'ORC Test', 'Orchard', 2030)")
    assert spark.table(f"{ns}.orchard").count() == before + 1
    latest = phones.define_latest_global_view(spark, table, "latest_test")
    years = [r["year"] for r in latest.collect()]
    assert years == sorted(years, reverse=True)
    assert spark.newSession().table("global_temp.latest_test").count() == latest.count()
    spark.catalog.dropGlobalTempView("latest_test")


def test_namespace_table_round_trip(spark, data_root):
    out = staff.namespace_tables(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "staff.parquet")).count()
    assert spark.catalog.currentDatabase() == "default"


def test_statements_that_must_fail(spark):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.table("no_such_namespace_xyz.no_table").collect()
    with pytest.raises(AnalysisException, match="WRONG_NUM_ARGS"):
        spark.sql("SELECT from_json('{}')").collect()
    with pytest.raises(PySparkException):
        spark.sql("CREATE TEMP VIEW IF NOT EXISTS v AS SELECT 1")
    stream = spark.readStream.format("rate").load()
    with pytest.raises(AnalysisException):
        q = stream.orderBy(F.desc("value")).writeStream.format("memory").queryName("sorted_rate").start()
        q.stop()
