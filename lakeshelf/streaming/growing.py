"""Incremental ingestion of Parquet files whose columns can become more.

The schema is kept beside the checkpoint.  Each micro-batch first compares it with
the columns that its files have.  If a file brings a new one, the kept schema
grows, nothing of the batch is loaded, and the stream starts again from the
checkpoint; now it reads the same files in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshelf.sources import fs
from lakeshelf.sources.files import source_file
from lakeshelf.streaming.ingest import SCHEMA_FILE, stream_parquet_files
from lakeshelf.streaming.parts import part_table, write_part
from lakeshelf.streaming.sinks import run_to_end

_FILE = "__landed_file"


class NewColumns(Exception):
    """Files hold columns that the kept schema lacks."""


def grown_schema(known: T.StructType, found: T.StructType) -> T.StructType:
    """``known`` with the columns that only ``found`` has.

    A column that changed its type, such as a list whose entries got another
    field, can't be added to the rows already loaded and raises an error.
    """
    types = {f.name: f.dataType.simpleString() for f in known}
    for field in found:
        if types.get(field.name, field.dataType.simpleString()) != field.dataType.simpleString():
            raise TypeError(f"column {field.name} was {types[field.name]} and is now {field.dataType.simpleString()}")
    return T.StructType([*known, *(T.StructField(f.name, f.dataType) for f in found if f.name not in types)])


class GrowingWriter:
    """foreachBatch writer that loads a batch only if its files have no unknown columns."""

    def __init__(self, schema: T.StructType, schema_path: str, location: str):
        self.schema, self.schema_path, self.location = schema, schema_path, location
        self.grew = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The file names of one batch are bounded by the stream's files per trigger.
        names = [fs.from_uri(spark, r[0]) for r in batch.select(_FILE).distinct().collect()]
        if names:
            schema = grown_schema(self.schema, spark.read.option("mergeSchema", "true").parquet(*names).schema)
            if len(schema) > len(self.schema):
                fs.write_text(spark, self.schema_path, schema.json())
                self.grew = True
                raise NewColumns(", ".join(schema.names[len(self.schema):]))
        write_part(batch.drop(_FILE), self.location, f"{batch_id:020d}")


def run_growing_ingest(spark: SparkSession, path_glob: str, table: str, checkpoint: str) -> None:
    """Load every new Parquet file under ``path_glob`` into ``table`` once, new columns included.

    Rows of files without a column are null there.  If a column changes its type,
    the run fails with its name and loads none of the batch, also when run again.
    """
    while True:
        stream = stream_parquet_files(spark, path_glob, f"{checkpoint}/_schema")
        location = part_table(spark, table, stream.schema)
        writer = GrowingWriter(stream.schema, f"{checkpoint}/_schema/{SCHEMA_FILE}", location)
        tagged = stream.select("*", source_file().alias(_FILE))
        try:
            run_to_end(tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer).trigger(availableNow=True).start())
            break
        except Exception:
            if not writer.grew:
                raise
        finally:
            spark.catalog.refreshTable(table)
