"""Sales per hour from the stream of orders, with a limit on how late an order may be.

Each micro-batch adds the sums of its own orders as one part of the table, so no
state has to be kept and a repeated batch counts once.  A view adds the parts up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import epoch_utc_date
from lakeshelf.sources.files import source_file
from lakeshelf.streaming.ingest import stream_parquet_files
from lakeshelf.streaming.medallion import ORDER_COLUMNS
from lakeshelf.streaming.parts import part_table, write_part
from lakeshelf.streaming.sinks import run_to_end

LATEST_DAYS = 7
SUMS_SCHEMA = "hour_start timestamp, orders bigint, copies bigint, revenue bigint"


def delivery_date(path: Column) -> Column:
    """The day in a landing path, ``.../orders-raw/<yyyy-MM-dd>/<file>``."""
    return F.regexp_extract(path, r"orders-raw/(\d{4}-\d\d-\d\d)/", 1).try_cast("date")


def hour_sums(orders: DataFrame) -> DataFrame:
    """Orders, copies and revenue of each UTC hour; nulls count 0."""
    seconds = F.col("order_timestamp")
    revenue = F.aggregate(F.coalesce("books", F.array()), F.lit(0).cast("long"), lambda total, line: total + F.coalesce(line["subtotal"], F.lit(0)))
    return (orders.groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("copies"), F.sum(revenue).alias("revenue")))


class HourlyWriter:
    """foreachBatch writer that adds a batch's sums, and sets aside what is too late or has no time."""

    def __init__(self, sums_at: str, aside_at: str):
        self.sums_at, self.aside_at = sums_at, aside_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:020d}"
        lag = F.datediff("delivered_on", epoch_utc_date(F.col("order_timestamp")))
        in_time = F.coalesce(lag <= LATEST_DAYS, F.lit(False))
        write_part(batch.where(~in_time), self.aside_at, name)
        write_part(hour_sums(batch.where(in_time)), self.sums_at, name)


def run_hourly_sales(spark: SparkSession, path_glob: str, view: str, aside_table: str, checkpoint: str) -> None:
    """Add newly landed orders to the hourly figures in ``view``.

    The figures are kept in the table ``<view>_parts``.  Orders delivered more than
    seven days after their own day, or without a time, go to ``aside_table``.
    """
    stream = stream_parquet_files(spark, path_glob, f"{checkpoint}/_schema")
    orders = stream.select(*ORDER_COLUMNS, delivery_date(source_file()).alias("delivered_on"))
    sums_at = part_table(spark, f"{view}_parts", spark.createDataFrame([], SUMS_SCHEMA).schema)
    writer = HourlyWriter(sums_at, part_table(spark, aside_table, orders.schema))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS SELECT hour_start, sum(orders) AS orders, sum(copies) AS copies, sum(revenue) AS revenue "
              f"FROM {view}_parts GROUP BY hour_start")
    try:
        run_to_end(orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer).trigger(availableNow=True).start())
    finally:
        for table in (f"{view}_parts", aside_table):
            spark.catalog.refreshTable(table)
