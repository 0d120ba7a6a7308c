"""Incremental file ingestion with a schema inferred once and remembered.

The first run infers the schema of the landed files with a batch job and
keeps it as ``schema.json`` beside the checkpoint; later runs (and restarts)
read that file, so the stream's schema never drifts.  The file source's own
checkpoint log makes each file load exactly once.

For JSON, ``infer_json_schema`` chooses each column by vote over the sample:
a top-level key becomes a column when at least ``min_presence`` of the
objects carry it, and its type is the JSON type most of its non-null values
have (merged over those values, so nested fields are typed too).  Values of
another type, and keys that are not columns, are kept in ``_rescued_data``
as a JSON object of their original text, instead of widening the column.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.functions.json import is_json_object
from lakeshelf.sources import fs

SCHEMA_FILE = "schema.json"
RESCUED_COLUMN = "_rescued_data"


def remembered_schema(spark: SparkSession, schema_location: str, infer) -> T.StructType:
    """The schema kept at ``schema_location``, inferring it on first use."""
    path = f"{schema_location.rstrip('/')}/{SCHEMA_FILE}"
    text = fs.read_text(spark, path)
    if text:
        return T.StructType.fromJson(json.loads(text))
    schema = infer()
    if not schema.fields:
        raise ValueError("no usable row to take a schema from; deliver some first")
    fs.write_text(spark, path, schema.json())
    return schema


# New files taken per micro-batch: a large backlog becomes several bounded
# batches (each committed to the checkpoint) instead of one huge one.
MAX_FILES_PER_TRIGGER = 10000
# Spark skips files much older than the newest one it has seen, by default after
# a week.  Late files must still be loaded, so the limit is a hundred years; the
# checkpoint then remembers every file.  Archive loaded files of very large folders.
MAX_FILE_AGE = "36500d"
# Spark looks at the files to load several times, by default in tasks of one file
# each, whose reports would fill its driver when many small files have landed.
LISTING_TASKS = 100


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Let file listings of this session, which go on while a stream runs, take at most LISTING_TASKS tasks."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if int(spark.conf.get(name)) > LISTING_TASKS:
        spark.conf.set(name, LISTING_TASKS)


def stream_parquet_files(spark: SparkSession, path_glob: str, schema_location: str,
                         max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream each new Parquet file under ``path_glob`` once."""
    _list_in_few_tasks(spark)
    schema = remembered_schema(spark, schema_location, lambda: spark.read.parquet(path_glob).schema)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE).parquet(path_glob))


def stream_text_files(spark: SparkSession, path_glob: str,
                      max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream each new text file once, one ``value`` row per line."""
    _list_in_few_tasks(spark)
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE).text(path_glob)


# ------------------------------------------------------------ JSON columns

def variant_kind(value: Column) -> Column:
    """Top-level JSON type of a variant: BIGINT, STRING, ARRAY, OBJECT, ..."""
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)


_KINDS_FOR_TYPE = {
    T.LongType: ("BIGINT",),
    T.IntegerType: ("BIGINT",),
    T.StringType: ("STRING",),
    T.DoubleType: ("DOUBLE", "DECIMAL", "BIGINT", "FLOAT"),
    T.BooleanType: ("BOOLEAN",),
    T.ArrayType: ("ARRAY",),
    T.StructType: ("OBJECT",),
}


def _accepted_kinds(dt: T.DataType) -> tuple[str, ...]:
    for cls, kinds in _KINDS_FOR_TYPE.items():
        if isinstance(dt, cls):
            return kinds
    return ("STRING",)


def _variant_schema_to_ddl(text: str) -> str:
    ddl = text.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", ddl)
    ddl = ddl.replace("VOID", "STRING").replace("VARIANT", "STRING")
    return ddl


def infer_json_schema(lines: DataFrame, line_col: str = "value", infer_types: bool = True,
                      min_presence: float = 0.5) -> T.StructType:
    """Columns of JSON-object lines, by vote (see the module docstring)."""
    objects = lines.where(is_json_object(F.col(line_col)))
    pairs = objects.select(F.explode(F.from_json(F.col(line_col), "map<string,variant>")).alias("key", "value"))
    pairs = pairs.withColumn("kind", variant_kind(F.col("value")))
    total = objects.count()
    if total == 0:
        return T.StructType([])
    presence = {r["key"]: r["n"] for r in pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    kinds = (pairs.where(F.col("kind") != "VOID").groupBy("key", "kind")
             .agg(F.count(F.lit(1)).alias("n"), F.schema_of_variant_agg("value").alias("schema"))
             .collect())
    best: dict[str, tuple[int, str]] = {}
    for r in kinds:
        if r["key"] not in best or (r["n"], r["kind"]) > (best[r["key"]][0], r["kind"]):
            best[r["key"]] = (r["n"], r["schema"])
    fields = []
    for key in sorted(presence):
        if presence[key] < min_presence * total:
            continue
        if infer_types and key in best:
            dt = T._parse_datatype_string(_variant_schema_to_ddl(best[key][1]))
        else:
            dt = T.StringType()
        fields.append(T.StructField(key, dt, True))
    return T.StructType(fields)


def _fitting_type(dt: T.DataType) -> str:
    """Pattern of the variant types whose values a column of type ``dt`` holds without loss."""
    if isinstance(dt, T.ArrayType):
        kinds = f"ARRAY<{_fitting_type(dt.elementType)}>"
    elif isinstance(dt, T.StructType):
        parts = [f"(?:`?{re.escape(f.name)}`?: {_fitting_type(f.dataType)}(?:, |(?=>)))?" for f in sorted(dt.fields, key=lambda f: f.name)]
        kinds = f"OBJECT<{''.join(parts)}>"
    else:
        kinds = "|".join(k + r"(?:\(\d+, ?\d+\))?" for k in _accepted_kinds(dt))
    return f"(?:VOID|{kinds})"


def typed_columns(parsed: Column, raw: Column, schema: T.StructType) -> tuple[list[Column], Column]:
    """Typed columns of a JSON line, plus its rescued data.

    ``parsed`` is the line read with ``schema``, ``raw`` the line as a map of
    variants; make both in a step of their own, so that each line is parsed
    once.  Returns one column for each field of the schema and the
    ``_rescued_data`` expression: a JSON object, null if empty, of the keys that
    are not columns (compared case-sensitively) or whose value does not fit the
    column, with their original values.  A value of another JSON type leaves its
    column null.  If only something inside a value does not fit, such as one
    field of a list's entry, the column keeps the rest.
    """
    def fits(name: str, dt: T.DataType) -> Column:
        value = F.try_element_at(raw, F.lit(name))
        kind = variant_kind(value)
        return value.isNull() | (kind == F.lit("VOID")) | kind.isin(*_accepted_kinds(dt))

    columns = [F.when(fits(f.name, f.dataType), parsed.getField(f.name)).alias(f.name) for f in schema.fields]

    def rescue(k: Column, v: Column) -> Column:
        lost = F.lit(True)
        for f in schema.fields:
            lost = F.when(k == f.name, ~F.schema_of_variant(v).rlike(f"^{_fitting_type(f.dataType)}$")).otherwise(lost)
        return lost

    rescued = F.map_filter(raw, rescue)
    return columns, F.when(F.size(rescued) > 0, F.to_json(rescued)).alias(RESCUED_COLUMN)
