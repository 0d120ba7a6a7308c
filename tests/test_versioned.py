"""Versioned tables: the version sequence, history, time travel, restore,
detail, compaction, clustering and retention."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshelf.tables.versioned import (RetentionTooShortError, SchemaMismatchError, VersionedTable,
                                        VersionExpiredError, VersionNotFoundError, parse_version_spec)

SCHEMA = "id bigint, name string, salary double"
# Six made-up employees, two of whose names start with an upper-case A.
EMPLOYEES = [(1, "Ayumi", 5150.0), (2, "Petra", 6275.25), (3, "Ilkka", 2840.0),
             (4, "Wiremu", 7310.75), (5, "Abena", None), (6, "aoife", 2215.0)]


def fresh(spark):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "staff")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def build(spark):
    t = VersionedTable.create(spark, fresh(spark), SCHEMA, "staff")
    t.append(spark.createDataFrame(EMPLOYEES, SCHEMA))
    t.update({"salary": F.col("salary") + 100}, F.col("name").like("A%"))
    return t


def raised():
    return sorted((i, n, s + 100 if (s is not None and n.startswith("A")) else s) for i, n, s in EMPLOYEES)


def test_version_sequence(spark):
    t = build(spark)
    t.delete()
    t.restore(2)
    assert [r["operation"] for r in t.history().collect()] == ["CREATE TABLE", "WRITE", "UPDATE", "DELETE", "RESTORE"]
    stamps = [r["timestamp"] for r in t.history().collect()]
    assert stamps == sorted(stamps)
    assert rows(t.read(0)) == []
    assert rows(t.read(1)) == sorted(EMPLOYEES)
    assert rows(t.read(2)) == raised()
    empty = t.read(3)
    assert empty.count() == 0 and empty.schema.simpleString() == "struct<id:bigint,name:string,salary:double>"
    assert rows(t.read()) == raised()


def test_time_travel_spellings(spark):
    t = build(spark)
    assert rows(t.read_spec("staff@v1")) == rows(t.read_spec("staff VERSION AS OF 1")) == sorted(EMPLOYEES)
    assert parse_version_spec("staff") == ("staff", None)
    with pytest.raises(VersionNotFoundError):
        t.read(9)


def test_overwrite_rejects_extra_columns_and_replace_changes_schema(spark):
    t = build(spark)
    before = t.latest_version()
    with pytest.raises(SchemaMismatchError):
        t.overwrite(spark.createDataFrame(EMPLOYEES, SCHEMA).withColumn("extra", F.lit(1)))
    assert t.latest_version() == before
    t.overwrite(spark.createDataFrame(EMPLOYEES[:2], SCHEMA))
    assert rows(t.read()) == sorted(EMPLOYEES[:2])
    t.replace(spark.createDataFrame([(1, "x")], "id bigint, tag string"))
    assert t.read().columns == ["id", "tag"]
    assert rows(t.read(1)) == sorted(EMPLOYEES)


def test_detail_compaction_and_clustering(spark):
    t = VersionedTable.create(spark, fresh(spark), SCHEMA, "staff")
    for i in range(4):
        t.append(spark.createDataFrame(EMPLOYEES, SCHEMA).repartition(3))
    d = t.detail().first()
    assert d["name"] == "staff" and d["format"] == "parquet" and d["num_files"] >= 4
    t.compact()
    d2 = t.detail().first()
    assert d2["num_files"] < d["num_files"]
    assert rows(t.read()) == sorted(EMPLOYEES * 4)
    t.cluster_by(["name"], num_files=3)
    assert [r["operation"] for r in t.history().collect()][-1] == "OPTIMIZE"
    assert rows(t.read()) == sorted(EMPLOYEES * 4)


def test_clustered_files_have_disjoint_ranges(spark):
    # Made-up orders: one hot customer holds a third of the rows, some ids are null.
    data = [(i, None if i % 17 == 0 else ("C7" if i % 3 == 0 else f"C{i:04d}")) for i in range(3000)]
    t = VersionedTable.create_as(spark, fresh(spark), spark.createDataFrame(data, "n bigint, customer_id string"))
    t.cluster_by(["customer_id"], num_files=6)
    per_file = (t.read().groupBy(F.input_file_name().alias("f"))
                .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"),
                     F.count_if(F.col("customer_id").isNull()).alias("nulls"), F.count("*").alias("n"))
                .collect())
    assert len(per_file) > 1
    spans = sorted((r["lo"], r["hi"]) for r in per_file if r["lo"] is not None)
    for (lo1, hi1), (lo2, hi2) in zip(spans, spans[1:]):
        assert hi1 <= lo2
    null_files = [r for r in per_file if r["nulls"]]
    assert len(null_files) == 1 or all(r["lo"] is None or r["lo"] == min(s[0] for s in spans) for r in null_files)
    hot = [r for r in per_file if r["lo"] == "C7" or r["hi"] == "C7"]
    assert len(hot) >= 2
    assert t.read().count() == 3000


def test_retention(spark):
    t = build(spark)
    t.compact()
    assert t.vacuum() == []
    with pytest.raises(RetentionTooShortError):
        t.vacuum(0)
    removed = t.vacuum(0, allow_short_retention=True)
    assert removed
    assert all("/data/" in r for r in removed)
    assert rows(t.read()) == raised()
    with pytest.raises(VersionExpiredError):
        t.read(1)


def test_retention_keeps_folders_shared_with_current(spark):
    t = build(spark)
    t.delete()
    t.restore(1)
    t.vacuum(0, allow_short_retention=True)
    assert rows(t.read()) == sorted(EMPLOYEES)
    with pytest.raises(VersionExpiredError):
        t.read(2)


def test_insert_only_merge_appends_one_version(spark):
    t = build(spark)
    v = t.latest_version()
    src = spark.createDataFrame([(1, "Ayumi", 1.0), (7, "Zoe", 1.0)], SCHEMA)
    t.merge_insert_only(src, ["id", "name"])
    t.merge_insert_only(src, ["id", "name"])
    assert t.latest_version() == v + 2
    assert t.read().count() == len(EMPLOYEES) + 1


def test_zorder_on_two_columns_gives_small_boxes(spark):
    # Made-up points on a 100 x 100 grid.
    data = [(x, y, f"p{x}-{y}") for x in range(100) for y in range(100)]
    t = VersionedTable.create_as(spark, fresh(spark), spark.createDataFrame(data, "x long, y long, tag string"))
    t.cluster_by(["x", "y"], num_files=16)
    assert t.read().count() == len(data)
    boxes = (t.read().groupBy(F.input_file_name())
             .agg((F.max("x") - F.min("x")).alias("dx"), (F.max("y") - F.min("y")).alias("dy")).collect())
    assert len(boxes) >= 8
    # A file of a lexicographic order on x alone would span all of y; a
    # Z-ordered file covers a box much smaller than the whole grid.
    assert sum(r["dx"] * r["dy"] for r in boxes) / len(boxes) < 0.3 * 99 * 99


def test_update_and_delete_rewrite_only_touched_folders(spark):
    t = VersionedTable.create(spark, fresh(spark), SCHEMA, "staff")
    t.append(spark.createDataFrame(EMPLOYEES[:3], SCHEMA))
    t.append(spark.createDataFrame(EMPLOYEES[3:], SCHEMA))
    before = list(t._entry()["dirs"])
    t.update({"salary": F.col("salary") + 1}, F.col("name") == "Wiremu")
    after = list(t._entry()["dirs"])
    assert before[1] in after and before[2] not in after and len(after) == 3
    t.delete(F.col("name") == "Nobody")
    assert list(t._entry()["dirs"]) == after
    t.delete(F.col("salary") < 3000)
    want = sorted((i, n, s + 1 if n == "Wiremu" else s) for i, n, s in EMPLOYEES if s is None or s >= 3000)
    assert rows(t.read()) == want
    assert rows(t.read(2)) == sorted(EMPLOYEES)


def test_upsert_merge_rewrites_only_folders_with_matches(spark):
    t = VersionedTable.create(spark, fresh(spark), SCHEMA, "staff")
    t.append(spark.createDataFrame(EMPLOYEES[:3], SCHEMA))
    t.append(spark.createDataFrame(EMPLOYEES[3:], SCHEMA))
    before = list(t._entry()["dirs"])
    src = spark.createDataFrame([(5, "Abena", 10.0), (7, "Zoe", 1.0), (None, "Nul", 2.0)], SCHEMA)
    t.merge_upsert(src, ["id"], {"salary": "salary"},
                   update_if=F.col("t.salary").isNull() & F.col("s.salary").isNotNull())
    after = list(t._entry()["dirs"])
    assert before[1] in after and before[2] not in after
    want = sorted([(i, n, 10.0 if i == 5 else s) for i, n, s in EMPLOYEES] + [(7, "Zoe", 1.0), (None, "Nul", 2.0)],
                  key=repr)
    assert sorted((tuple(r) for r in t.read().collect()), key=repr) == want
    dup = spark.createDataFrame([(1, "x", 1.0), (1, "y", 2.0)], SCHEMA)
    from lakeshelf.operators.changes import AmbiguousMergeError
    with pytest.raises(AmbiguousMergeError):
        t.merge_upsert(dup, ["id"], {"salary": "salary"})
    assert t.latest_version() == 3


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clustering_law_on_orders(spark, data_root, folder):
    orders = spark.read.parquet(os.path.join(data_root, folder, "book_orders.parquet"))
    t = VersionedTable.create_as(spark, fresh(spark), orders, "orders")
    t.cluster_by(["customer_id"], num_files=8)
    got = t.read()
    assert got.count() == orders.count()
    per_file = (got.groupBy(F.input_file_name().alias("f"))
                .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"),
                     F.count_if(F.col("customer_id").isNull()).alias("nulls")).collect())
    spans = sorted((r["lo"], r["hi"]) for r in per_file if r["lo"] is not None)
    for (_, hi1), (lo2, _) in zip(spans, spans[1:]):
        assert hi1 <= lo2
    with_nulls = [r for r in per_file if r["nulls"]]
    first_lo = spans[0][0]
    assert all(r["lo"] is None or r["lo"] == first_lo for r in with_nulls)
