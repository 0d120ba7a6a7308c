"""Reading raw files in place and writing delimited exports.

Every reader returns a lazy DataFrame, so filters and column selections that
follow reach the scan (``PushedFilters`` / ``ReadSchema``).  The file a row
came from is taken at the scan through the hidden ``_metadata`` column, the
only place where it is still known after joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make a ';'-delimited export round-trip exactly through Spark's
# CSV writer and reader: headers in every file, '"' quoting with '\' escapes
# (Spark's defaults), and no trimming of leading or trailing spaces.
CSV_EXPORT_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reading with the export options: an unquoted empty field is null and a
# quoted empty field ("") is the empty string.  Spark maps a field equal to
# ``nullValue`` to null, and the writer's default nullValue is the empty
# string, so readers name a marker that no value holds instead.  Quoted values
# may hold line breaks, so a file is read as a whole, by one task.
CSV_READ_OPTIONS = {**CSV_EXPORT_OPTIONS, "nullValue": "\u0000", "multiLine": "true", "lineSep": "\n"}

BOOK_SCHEMA = "book_id string, title string, author string, category string, price double"


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines files; without a schema, Spark infers one from the data."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of every file."""
    return spark.read.text(path)


def read_binary(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: path, modificationTime, length, content."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with Spark's default options: ',' delimiter, no header."""
    return spark.read.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str = BOOK_SCHEMA,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Delimited files with a declared schema and the export options."""
    return spark.read.options(**(options or CSV_READ_OPTIONS)).schema(schema).csv(path)


def sql_options(options: dict[str, str]) -> str:
    """Options as the body of a SQL ``OPTIONS (...)`` clause."""
    def literal(v: str) -> str:
        return "'" + "".join(c if c.isprintable() and c not in "'\\" else f"\\u{ord(c):04x}" for c in v) + "'"
    return ", ".join(f"{k} = {literal(v)}" for k, v in options.items())


def write_csv(df: DataFrame, path: str, mode: str = "append",
              options: dict[str, str] | None = None) -> None:
    """Add delimited files with a header each to ``path``."""
    df.write.mode(mode).options(**(options or CSV_EXPORT_OPTIONS)).csv(path)


def source_file() -> Column:
    """Full URI of the file a row was read from (take it at the scan)."""
    return F.col("_metadata.file_path")


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    return df.withColumn(name, source_file())


def relative_path(file_uri: Column, root_uri: str) -> Column:
    """Decoded path of a file below ``root_uri`` (both as encoded URIs)."""
    prefix = root_uri.rstrip("/") + "/"
    below = F.replace(F.substring(file_uri, len(prefix) + 1, 1 << 20), F.lit("+"), F.lit("%2B"))
    return F.when(file_uri.startswith(prefix), F.url_decode(below))


def file_inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """A folder's data files, searched recursively, as a queryable table.

    Uses the ``binaryFile`` source without selecting ``content``, so only the
    file listing is read; Spark skips hidden (``.``) and marker (``_``) files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modification_time"),
    )
