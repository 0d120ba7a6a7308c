"""Orders that wait for their customer.

An order is released once its customer is known, and expires if that takes more
than 30 days.  What waits is a part of a table: each step reads the part before it,
adds new orders, and writes what still waits as the next one.  A step done again
after a failure starts from the same part, so it decides the same.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import parse_update_time, timestamp_utc_date
from lakeshelf.sources.files import source_file
from lakeshelf.streaming.hourly import delivery_date
from lakeshelf.streaming.ingest import stream_parquet_files
from lakeshelf.streaming.parts import part_names, part_table, read_part, write_part
from lakeshelf.streaming.sinks import run_to_end

MOST_DAYS = 30
WAITING_SCHEMA = "order_id string, customer_id string, delivered_on date"
DECIDED_SCHEMA = f"{WAITING_SCHEMA}, status string, released_on date"
#: Stands for a customer who was there before all orders.
ALWAYS = date(1900, 1, 1)


def customer_arrivals(customers: DataFrame) -> DataFrame:
    """The UTC day from which each customer is known; without a readable time in any row, from the start."""
    day = F.coalesce(timestamp_utc_date(parse_update_time(F.col("updated"))), F.lit(ALWAYS))
    return customers.where("customer_id is not null").groupBy("customer_id").agg(F.min(day).alias("arrived_on"))


def decide(orders: DataFrame, arrivals: DataFrame, today: date) -> DataFrame:
    """``orders`` with status released, expired or waiting, as it stands at the end of ``today``."""
    known = arrivals.where(F.col("arrived_on") <= F.lit(today))
    limit = F.date_add("delivered_on", MOST_DAYS)
    status = (F.when(F.col("arrived_on") <= limit, "released")
              .when(F.col("customer_id").isNull() | F.col("arrived_on").isNotNull() | (limit < F.lit(today)), "expired").otherwise("waiting"))
    released_on = F.when(F.col("status") == "released", F.greatest("delivered_on", "arrived_on"))
    return (orders.join(known, "customer_id", "left").withColumn("status", status).withColumn("released_on", released_on)
            .select("order_id", "customer_id", "delivered_on", "status", "released_on"))


class WaitingRoom:
    """Tables ``<name>_waiting``, ``<name>_released`` and ``<name>_expired``, which change step by step."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.waiting = f"{name}_waiting"
        self.tables = {"waiting": self.waiting, "released": f"{name}_released", "expired": f"{name}_expired"}
        self.places = {status: part_table(spark, table, spark.createDataFrame([], WAITING_SCHEMA if status == "waiting" else DECIDED_SCHEMA).schema)
                       for status, table in self.tables.items()}

    def step(self, number: str, orders: DataFrame | None, arrivals: DataFrame, today: date) -> None:
        """Decide about ``orders`` and those that waited after the step before ``number``."""
        earlier = [n for n in part_names(self.spark, self.places["waiting"]) if n < number]
        before = [read_part(self.spark, self.waiting, self.places["waiting"], n) for n in earlier[-1:]]
        everything = [*before, *([orders] if orders is not None else [])]
        if not everything:
            return
        decided = decide(everything[0] if len(everything) == 1 else everything[0].unionByName(everything[1]), arrivals, today).persist()
        # What waits comes last: while it is missing, the step counts as not done.
        for status in ("released", "expired", "waiting"):
            rows = decided.where(F.col("status") == status)
            write_part(rows.drop("status", "released_on") if status == "waiting" else rows, self.places[status], number)
        decided.unpersist()

    def last_step(self) -> str:
        return (part_names(self.spark, self.places["waiting"]) or [""])[-1]


def run_waiting_orders(spark: SparkSession, path_glob: str, arrivals: DataFrame, today: date, name: str, checkpoint: str) -> None:
    """Take newly landed orders in, and decide what can be decided by the end of ``today``.

    ``arrivals`` (customer_id, arrived_on) lists the customers known so far; later
    ones than ``today`` are not looked at.  Run it each day, also without new files.
    """
    room = WaitingRoom(spark, name)
    stream = stream_parquet_files(spark, path_glob, f"{checkpoint}/_schema")
    orders = stream.select("order_id", "customer_id", delivery_date(source_file()).alias("delivered_on"))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        room.step(f"{batch_id:012d}", batch, arrivals, today)

    try:
        run_to_end(orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take_in).trigger(availableNow=True).start())
        room.step(f"{room.last_step()[:12]}-{today.isoformat()}", None, arrivals, today)
    finally:
        for table in room.tables.values():
            spark.catalog.refreshTable(table)
