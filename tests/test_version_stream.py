"""A versioned table followed as a stream."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshelf.streaming.versions import run_version_stream
from lakeshelf.tables.versioned import VersionedTable
from lakeshelf.workspace import create_run_namespace


@pytest.fixture
def followed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = VersionedTable.create(spark, f"{root}/source", "id long, note string")
    ns, _ = create_run_namespace(spark, "versions")

    def run(**options):
        run_version_stream(source, f"{ns}.passed", f"{root}/checkpoint", **options)
        return sorted(map(tuple, spark.table(f"{ns}.passed").collect()), key=str)

    return source, run


def rows(spark, *values):
    return spark.createDataFrame([(v, None) for v in values], "id long, note string")


def test_appended_rows_pass_once(spark, followed):
    source, run = followed
    assert run() == []
    source.append(rows(spark, 1, 1))
    assert run() == [(1, None, 1)] * 2
    source.compact()
    assert run() == [(1, None, 1)] * 2
    source.append(rows(spark, 1))
    source.append(rows(spark))
    source.cluster_by(["id"])
    source.append(rows(spark, 2))
    want = [(1, None, 1), (1, None, 1), (1, None, 3), (2, None, 6)]
    assert run() == want and run() == want
    source.merge_insert_only(rows(spark, 1, 7), ["id"])
    assert run() == [*want, (7, None, 7)]


def test_changed_rows_stop_the_stream(spark, followed):
    source, run = followed
    source.append(rows(spark, 1, 2))
    run()
    source.update({"note": F.lit("x")}, F.col("id") == 1)
    source.append(rows(spark, 3))
    for _ in range(2):
        with pytest.raises(Exception, match="version 2 of source: UPDATE"):
            run()
    assert run(skip_changes=True) == [(1, None, 1), (2, None, 1), (3, None, 3)]
