"""Tables that a stream fills part by part, each part exactly once.

Every part, such as a micro-batch, has a folder of its own below the table's
location.  Writing a part again after a failure replaces its folder, so nothing
is lost or doubled, and a reader sees whole parts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.sources import fs


def _columns(fields: list[T.StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def part_table(spark: SparkSession, table: str, schema: T.StructType) -> str:
    """Create the table, or add the columns of ``schema`` that it lacks; returns its location.

    Older rows are null in added columns.  A column whose type differs raises an error.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({_columns(schema.fields)}) USING parquet OPTIONS (recursiveFileLookup = 'true')")
    known = {f.name: f for f in spark.table(table).schema}
    for field in schema:
        if field.name in known and known[field.name].dataType.simpleString() != field.dataType.simpleString():
            raise TypeError(f"column {field.name} of {table} is {known[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}")
    added = [f for f in schema if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns(added)})")
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def write_part(rows: DataFrame, location: str, name: str) -> None:
    """Write one part, replacing what an earlier attempt left of it."""
    rows.write.mode("overwrite").parquet(f"{location}/part-{name}")


def part_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the parts written so far, in order."""
    return sorted(path.rsplit("/part-", 1)[1] for path, _ in fs.list_dirs(spark, location) if "/part-" in path)


def read_part(spark: SparkSession, table: str, location: str, name: str) -> DataFrame:
    return spark.read.schema(spark.table(table).schema).parquet(f"{location}/part-{name}")


def newest_rows(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Of the rows with equal ``keys``, the one of the highest ``order``; nulls are keys like others."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), order).alias("row")).select("row.*")
