"""Update, delete and merge against DuckDB's own UPDATE / DELETE / MERGE on
generated rows with null and repeated keys."""

from collections import Counter

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshelf.operators import changes

SCHEMA = "k int, e string, u string"
keys = st.one_of(st.none(), st.integers(0, 5))
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "A1", "Ab", " A", ""]))
rows = st.lists(st.tuples(keys, texts, texts), max_size=8)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def duck(target, source, statement):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k INTEGER, e VARCHAR, u VARCHAR)")
    con.execute("CREATE TABLE s (k INTEGER, e VARCHAR, u VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?, ?)", source)
    con.execute(statement)
    return Counter(con.execute("SELECT * FROM t").fetchall())


def spark_rows(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(target=rows)
def test_update_matches_duckdb(spark, target):
    df = spark.createDataFrame(target, SCHEMA)
    # Swapping two columns: both expressions must see the old values.
    got = changes.update_rows(df, {"e": F.col("u"), "u": F.col("e")}, F.col("e").like("A%"))
    assert spark_rows(got) == duck(target, [], "UPDATE t SET e = u, u = e WHERE e LIKE 'A%'")


@SETTINGS
@given(target=rows)
def test_delete_matches_duckdb(spark, target):
    df = spark.createDataFrame(target, SCHEMA)
    got = changes.delete_rows(df, F.col("k") < 3)
    assert spark_rows(got) == duck(target, [], "DELETE FROM t WHERE k < 3")


def test_delete_without_predicate_keeps_schema(spark):
    df = spark.createDataFrame([(1, "a", "b")], SCHEMA)
    out = changes.delete_rows(df)
    assert out.count() == 0 and out.schema == df.schema


@SETTINGS
@given(target=rows, source=rows)
def test_upsert_matches_duckdb(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    multi = Counter(k for k, _, _ in source if k is not None)
    ambiguous = any(multi[k] > 1 for k, _, _ in target if k is not None)
    if ambiguous:
        with pytest.raises(changes.AmbiguousMergeError):
            changes.merge_upsert(t, s, ["k"], {"e": "e", "u": "u"},
                                 update_if=F.col("t.e").isNull() & F.col("s.e").isNotNull())
        return
    got = changes.merge_upsert(t, s, ["k"], {"e": "e", "u": "u"},
                               update_if=F.col("t.e").isNull() & F.col("s.e").isNotNull())
    want = duck(target, source,
                "MERGE INTO t USING s ON t.k = s.k "
                "WHEN MATCHED AND t.e IS NULL AND s.e IS NOT NULL THEN UPDATE SET e = s.e, u = s.u "
                "WHEN NOT MATCHED THEN INSERT *")
    assert spark_rows(got) == want


@SETTINGS
@given(target=rows, source=rows)
def test_insert_only_merge_matches_duckdb(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    inserted = changes.merge_insert_only(t, s, ["k", "e"], insert_if=F.col("u") == "a")
    got = spark_rows(t.unionByName(inserted))
    want = duck(target, source,
                "MERGE INTO t USING s ON t.k = s.k AND t.e = s.e "
                "WHEN NOT MATCHED AND s.u = 'a' THEN INSERT *")
    assert got == want
    # A second run with the same source adds nothing.
    again = changes.merge_insert_only(t.unionByName(inserted), s, ["k", "e"], insert_if=F.col("u") == "a")
    assert again.where(F.col("k").isNotNull() & F.col("e").isNotNull()).count() == 0
