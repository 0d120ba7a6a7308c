"""Streams over many small files list them in a bounded number of tasks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from lakeshelf.streaming.ingest import LISTING_TASKS, stream_parquet_files

THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    files = LISTING_TASKS + 50
    for i in range(files):
        os.makedirs(tmp_path / f"in/{i % 3}", exist_ok=True)
        pq.write_table(pa.table({"n": [i]}), tmp_path / f"in/{i % 3}/{i}.parquet")
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, "32")
    try:
        stream = stream_parquet_files(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/schema")
        rows = []
        query = (stream.writeStream.foreachBatch(lambda batch, _: rows.extend(r["n"] for r in batch.collect()))
                 .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(THRESHOLD, before)
    assert sorted(rows) == list(range(files))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert tasks and max(tasks) <= LISTING_TASKS
