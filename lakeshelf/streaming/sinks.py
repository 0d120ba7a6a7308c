"""Ways to write a stream into a table.

* ``append_to_table``: each micro-batch appended once (Parquet file sink,
  exactly-once through its metadata log).
* ``complete_to_table``: the whole aggregate replaces the table after each
  batch; a replayed batch writes the same rows again, so it is idempotent.
* ``append_to_versioned``: each batch becomes one ``STREAMING UPDATE``
  version; a replayed batch id is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeshelf.sources import fs
from lakeshelf.tables.versioned import VersionedTable
from lakeshelf.workspace import run_folder


def with_trigger(writer: DataStreamWriter, available_now: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_to_table(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append every micro-batch to a Parquet catalog table."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, available_now, processing_time).toTable(table)


def ensure_table(spark: SparkSession, table: str, schema, comment: str | None = None,
                 properties: dict[str, str] | None = None) -> None:
    """Create an empty Parquet catalog table if it does not exist."""
    if spark.catalog.tableExists(table):
        return
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE {table} ({ddl}) USING parquet"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    spark.sql(sql)


class CompleteBatchWriter:
    """foreachBatch writer that replaces ``table`` with each batch's rows.

    A batch is written to a new folder, and the table is then pointed at it, so
    readers see the old result or the new one, also if the batch fails midway.
    Of the folders this writer made, the newest two stay: a reader may still be
    in the older one.
    """

    def __init__(self, table: str):
        self.table = table
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = run_folder(spark, "complete-result")
        columns = spark.table(self.table).columns
        batch.toDF(*columns).write.parquet(folder)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(self.table)
        self.written.append(folder)
        for old in self.written[:-2]:
            fs.delete_tree(spark, old)
        self.written = self.written[-2:]


def complete_to_table(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Replace ``table`` with the complete aggregate after every batch.

    The Parquet sink has no complete mode, so each batch's full result is
    written with an overwrite from ``foreachBatch``.
    """
    spark = stream.sparkSession
    ensure_table(spark, table, stream.schema)
    writer = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(CompleteBatchWriter(table)))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, available_now, processing_time).start()


class VersionedBatchAppender:
    """foreachBatch writer that appends each batch as one ``STREAMING UPDATE``
    version; a batch id already recorded for this stream is skipped."""

    def __init__(self, table: VersionedTable, stream_id: str):
        self.table = table
        self.stream_id = stream_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.refresh()
        if batch_id in self.table.committed_batches(self.stream_id):
            return
        self.table.append(batch, operation="STREAMING UPDATE",
                          parameters={"outputMode": "Append", "epochId": batch_id},
                          stream_id=self.stream_id, batch_id=batch_id)


def append_to_versioned(stream: DataFrame, table: VersionedTable, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        stream_id: str | None = None) -> StreamingQuery:
    """Append each batch to a versioned table as a ``STREAMING UPDATE``.

    The batch id is recorded in the version, so a batch replayed after a
    failure between the write and the checkpoint commit is skipped.
    """
    sid = stream_id or uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(VersionedBatchAppender(table, sid)))
    return with_trigger(writer, available_now, processing_time).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query; re-raise its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def stop_streams(queries) -> None:
    """Stop the given queries and wait for each to end."""
    for q in queries:
        if q.isActive:
            q.stop()
        q.awaitTermination()
