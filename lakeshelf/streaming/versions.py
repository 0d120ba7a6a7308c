"""Follow a versioned table as a stream of appended rows.

The table's history is itself a folder of small files, one for each version, so a
file stream over it notices every new version once, also after a restart.  Of each
version only the folder that it added is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.streaming.ingest import MAX_FILE_AGE
from lakeshelf.streaming.parts import part_table, write_part
from lakeshelf.streaming.sinks import run_to_end
from lakeshelf.tables.versioned import HISTORY_SCHEMA, VersionedTable

#: Operations that lay the same rows out anew.
MAINTENANCE = ("OPTIMIZE",)


class RowsChanged(Exception):
    """A version changed or removed rows that were passed on before."""


class AppendedRowsWriter:
    """foreachBatch writer that passes on the rows which new versions of ``table`` appended."""

    def __init__(self, table: VersionedTable, location: str, skip_changes: bool):
        self.table, self.location, self.skip_changes = table, location, skip_changes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for row in batch.select("version", "operation", "dirs").orderBy("version").toLocalIterator():
            version = row["version"]
            before = self._dirs(spark, version - 1) if version else []
            if row["operation"] in MAINTENANCE:
                continue
            if set(before) - set(row["dirs"]) and self.table.read(version - 1).limit(1).count():
                if self.skip_changes:
                    continue
                raise RowsChanged(f"version {version} of {self.table.name}: {row['operation']}")
            added = [d for d in row["dirs"] if d not in set(before)]
            if added:
                rows = spark.read.schema(self.table.schema(version)).option("recursiveFileLookup", "true").parquet(*added)
                write_part(rows.withColumn("version", F.lit(version).cast("long")), self.location, f"{version:020d}")

    def _dirs(self, spark: SparkSession, version: int) -> list[str]:
        return spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.table.history_path}/{version:020d}").first()["dirs"]


def run_version_stream(source: VersionedTable, table: str, checkpoint: str, skip_changes: bool = False) -> None:
    """Append to ``table`` the rows that each new version of ``source`` added, with its number.

    Compaction and clustering pass nothing on.  A version that updates, deletes or
    replaces rows fails the run, as their earlier state was passed on already;
    with ``skip_changes`` such versions are passed over, new rows in them included.
    """
    spark = source.spark
    source.refresh()
    schema = source.schema().add("version", "long")
    location = part_table(spark, table, schema)
    history = spark.readStream.schema(HISTORY_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(f"{source.history_path}/*")
    writer = AppendedRowsWriter(source, location, skip_changes)
    try:
        run_to_end(history.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer).trigger(availableNow=True).start())
    finally:
        spark.catalog.refreshTable(table)
