"""Folder-level rewrites of a versioned table equal the same change applied
to the whole table, for random appends, predicates and merge sources."""

import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshelf.operators import changes
from lakeshelf.tables.versioned import VersionedTable

SCHEMA = "k int, v string"
row = st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.sampled_from(["a", "b", "c"])))
appends = st.lists(st.lists(row, min_size=0, max_size=4), min_size=1, max_size=4)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def table_with(spark, batches):
    t = VersionedTable.create(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t"), SCHEMA)
    for b in batches:
        t.append(spark.createDataFrame(b, SCHEMA))
    return t


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(batches=appends, limit=st.integers(0, 6))
def test_update_and_delete_equal_whole_table_changes(spark, batches, limit):
    all_rows = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    t = table_with(spark, batches)
    t.update({"v": F.lit("z")}, F.col("k") < limit)
    assert bag(t.read()) == bag(changes.update_rows(all_rows, {"v": F.lit("z")}, F.col("k") < limit))
    t.delete(F.col("k") >= limit)
    expected = changes.delete_rows(changes.update_rows(all_rows, {"v": F.lit("z")}, F.col("k") < limit),
                                   F.col("k") >= limit)
    assert bag(t.read()) == bag(expected)


@SETTINGS
@given(batches=appends, source=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.just("s")),
                                        max_size=4, unique_by=lambda r: r[0]))
def test_upsert_equals_whole_table_merge(spark, batches, source):
    all_rows = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    src = spark.createDataFrame(source, SCHEMA)
    t = table_with(spark, batches)
    t.merge_upsert(src, ["k"], {"v": "v"})
    assert bag(t.read()) == bag(changes.merge_upsert(all_rows, src, ["k"], {"v": "v"}))
