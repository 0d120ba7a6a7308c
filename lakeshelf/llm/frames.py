"""Small helpers that the text operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.workspace import run_folder


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that an operation is about to add under these names."""
    gone = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def shielded(docs: DataFrame, names: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``step``, which uses columns of these names; ``docs`` keeps its own."""
    clashing = [c for c in docs.columns if c.lower() in {n.lower() for n in names}]
    hidden = {c: free_name([*docs.columns, *names], f"own_{c}") for c in clashing}
    after = step(docs.withColumnsRenamed(hidden))
    return after.select([F.col(f"`{hidden.get(c, c)}`").alias(c) for c in docs.columns])


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared job folder and read again, so that later
    steps read it instead of computing it anew, also after a lost executor."""
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(spark: SparkSession, df: DataFrame, label: str, key: str, buckets: int) -> DataFrame:
    """Like ``stored``, in buckets by ``key``, so that grouping or joining by it
    moves only the other side."""
    path = run_folder(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return spark.table(name)


def text_size(docs: DataFrame, text: str) -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
