"""Late files, folders with unusual names, and batches that fail midway."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from lakeshelf.streaming.ingest import stream_parquet_files, stream_text_files
from lakeshelf.streaming.sinks import CompleteBatchWriter, append_to_table, ensure_table, run_to_end
from lakeshelf.tables.versioned import VersionedTable


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "odd name 100%+1")


def land(spark, folder, name, values, days_old, kind):
    """One file under ``folder`` with the given age."""
    target = os.path.join(folder, name)
    frame = spark.createDataFrame([(v,) for v in values], "value string").coalesce(1)
    frame.write.parquet(target) if kind == "parquet" else frame.write.text(target)
    for file in os.listdir(target):
        then = time.time() - days_old * 86400
        os.utime(os.path.join(target, file), (then, then))


@pytest.mark.parametrize("kind", ["parquet", "text"])
def test_files_dated_long_before_the_newest_are_loaded_once(spark, kind):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"late_{kind}_{os.path.basename(root).replace('-', '_')}"

    def load():
        stream = (stream_parquet_files(spark, f"{root}/in/*", f"{root}/schema") if kind == "parquet"
                  else stream_text_files(spark, f"{root}/in/*"))
        run_to_end(append_to_table(stream, table, f"{root}/checkpoint"))
        spark.catalog.refreshTable(table)
        return sorted(r[0] for r in spark.table(table).collect())

    land(spark, f"{root}/in", "new", ["a"], 0, kind)
    assert load() == ["a"]
    land(spark, f"{root}/in", "late", ["b", "c"], 10, kind)
    assert load() == ["a", "b", "c"]
    assert load() == ["a", "b", "c"]


def test_row_changes_in_a_folder_with_an_odd_name(spark, folder):
    table = VersionedTable.create(spark, folder, "id bigint, name string", "odd")
    table.append(spark.createDataFrame([(1, "one"), (2, "two")], "id bigint, name string"))
    table.append(spark.createDataFrame([(3, "three")], "id bigint, name string"))
    table.update({"name": F.lit("uno")}, F.col("id") == 1)
    table.delete(F.col("id") == 2)
    table.merge_upsert(spark.createDataFrame([(3, "tres"), (4, "four")], "id bigint, name string"), ["id"], {"name": "name"})
    assert sorted(map(tuple, table.read().collect())) == [(1, "uno"), (3, "tres"), (4, "four")]


def test_a_failed_batch_leaves_the_last_result(spark):
    table = f"complete_{os.path.basename(tempfile.mkdtemp(prefix='run-', dir='/tmp')).replace('-', '_')}"
    good = spark.range(5).select("id")
    ensure_table(spark, table, good.schema)
    write = CompleteBatchWriter(table)
    write(good, 0)
    with pytest.raises(Exception, match="broken on purpose"):
        write(good.select(F.when(F.col("id") < 9, F.raise_error(F.lit("broken on purpose"))).cast("long").alias("id")), 1)
    assert spark.table(table).count() == 5
    for batch in range(2, 6):
        write(spark.range(batch), batch)
        write(spark.range(batch), batch)
        assert spark.table(table).count() == batch
