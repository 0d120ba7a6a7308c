"""Publish a stream's rows under rules that drop bad rows or only warn.

How many rows broke each rule is counted while the rows are written, so the feed is
read once.  Rows and counts of a micro-batch are parts of their tables, so that a
batch done again after a failure replaces both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import epoch_to_timestamp
from lakeshelf.streaming import feed
from lakeshelf.streaming.ingest import infer_json_schema, remembered_schema, stream_text_files
from lakeshelf.streaming.parts import part_table, write_part
from lakeshelf.streaming.sinks import run_to_end

COUNTS_SCHEMA = "update_number int, rule string, action string, rows_checked bigint, rows_failed bigint, rows_published bigint"


@dataclass(frozen=True)
class Rule:
    """A condition that rows should meet; a null result breaks it.  ``action`` is "drop" or "warn"."""

    name: str
    condition: Column
    action: str = "warn"

    def met(self) -> Column:
        return F.coalesce(self.condition, F.lit(False))


def feed_rules() -> list[Rule]:
    """What the orders of the JSON feed should be like."""
    return [Rule("valid_date", feed.valid_date(epoch_to_timestamp(F.col("order_timestamp"))), "drop"),
            Rule("positive_quantity", F.col("quantity") > 0, "drop"),
            Rule("has_customer", F.col("customer_id").isNotNull())]


class ExpectationWriter:
    """foreachBatch writer that publishes the rows which no "drop" rule rejects, and the counts of each rule."""

    def __init__(self, rules: list[Rule], update_number: int, rows_at: str, counts_at: str):
        self.rules, self.update_number, self.rows_at, self.counts_at = rules, update_number, rows_at, counts_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keep = F.lit(True)
        for rule in self.rules:
            keep = keep & rule.met() if rule.action == "drop" else keep
        counts = Observation()
        observed = batch.observe(counts, F.count(F.lit(1)).alias("checked"), F.count_if(keep).alias("published"),
                                 *(F.count_if(~rule.met()).alias(f"failed_{i}") for i, rule in enumerate(self.rules)))
        write_part(observed.where(keep), self.rows_at, f"{batch_id:020d}")
        found = counts.get
        rows = [(self.update_number, r.name, r.action, found["checked"], found[f"failed_{i}"], found["published"]) for i, r in enumerate(self.rules)]
        write_part(batch.sparkSession.createDataFrame(rows, COUNTS_SCHEMA).coalesce(1), self.counts_at, f"{batch_id:020d}")


def run_feed_expectations(spark: SparkSession, path_glob: str, table: str, counts_table: str, checkpoint: str) -> None:
    """One update of the feed: new JSON files into ``table`` under :func:`feed_rules`, the counts into ``counts_table``.

    Updates are numbered from 1; a run without new files is none.  An update of
    many files is counted in several rows, which :func:`expectation_counts` adds up.
    """
    schema = remembered_schema(spark, f"{checkpoint}/_schema", lambda: infer_json_schema(spark.read.text(path_glob), "value"))
    rows = feed.feed_bronze_rows(stream_text_files(spark, path_glob), schema)
    rows_at = part_table(spark, table, rows.schema)
    counts_at = part_table(spark, counts_table, spark.createDataFrame([], COUNTS_SCHEMA).schema)
    last = spark.table(counts_table).agg(F.max("update_number")).first()[0] or 0
    writer = ExpectationWriter(feed_rules(), last + 1, rows_at, counts_at)
    try:
        run_to_end(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer).trigger(availableNow=True).start())
    finally:
        for name in (table, counts_table):
            spark.catalog.refreshTable(name)


def expectation_counts(counts: DataFrame) -> DataFrame:
    """Rows checked, failed and published for each update and rule."""
    return counts.groupBy("update_number", "rule", "action").agg(*(F.sum(c).alias(c) for c in ("rows_checked", "rows_failed", "rows_published")))
