"""Streaming de-duplication: pass each key on once, on its first arrival.

Each micro-batch keeps, per key, the row from the earliest source file
(``min_by``, a partial aggregate, so one hot key is combined map-side), then
anti-joins the keys already passed on (the output table itself, so the state
survives restarts and a replayed batch adds nothing), and appends the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshelf.streaming.sinks import ensure_table, with_trigger


def first_per_key(batch: DataFrame, key: str, order_by: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order_by``."""
    picked = batch.groupBy(key).agg(F.min_by(F.struct(*columns), F.col(order_by)).alias("row"))
    return picked.select("row.*")


class FirstArrivalWriter:
    """foreachBatch writer that appends the rows whose key was never passed
    on before; replaying a batch adds nothing, since its keys are then in
    the table."""

    def __init__(self, table: str, key: str, order_by: str, columns: Sequence[str]):
        self.table, self.key, self.order_by, self.columns = table, key, order_by, list(columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = first_per_key(batch, self.key, self.order_by, self.columns)
        seen = batch.sparkSession.table(self.table).select(self.key)
        fresh.join(seen, self.key, "left_anti").select(*self.columns).write.insertInto(self.table)


def dedup_stream_to_table(spark: SparkSession, stream: DataFrame, key: str, order_by: str,
                          columns: Sequence[str], table: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append rows whose ``key`` was never passed on before to ``table``."""
    ensure_table(spark, table, stream.select(*columns).schema)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(FirstArrivalWriter(table, key, order_by, columns)))
    return with_trigger(writer, available_now, processing_time).start()
