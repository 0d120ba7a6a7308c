"""Batch jobs over the JSON order feed: rescued keys and orders per date.

The feed's lines are parsed with the same bronze code the streaming
pipeline uses, with the schema inferred from the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans import inputs
from lakeshelf.streaming import feed
from lakeshelf.streaming.ingest import infer_json_schema
from lakeshelf.tables.catalog import save_table
from lakeshelf.workspace import create_run_namespace


def feed_bronze_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows, as the bronze hop would produce them."""
    lines = inputs.feed_lines(spark, tables_dir)
    schema = infer_json_schema(lines, "line")
    return feed.feed_bronze_rows(lines, schema, "line", F.col("file_name"))


def feed_rescued_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per rescued top-level key of the JSON feed."""
    return feed.rescued_key_counts(feed_bronze_batch(spark, tables_dir))


def orders_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the materialized table orders_by_date over the whole feed."""
    ns, _ = create_run_namespace(spark, "feed")
    return save_table(feed.orders_by_date(feed_bronze_batch(spark, tables_dir)), f"{ns}.orders_by_date")


# ----------------------------------------------------- result SQL (DuckDB)
# A feed line counts when it is a complete JSON object; a column keeps its
# value only when the JSON type matches (whole numbers for the two counts).

FEED_OBJECTS_SQL = """
SELECT row_number() OVER () AS rid, line FROM order_json_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

ORDERS_BY_DATE_SQL = f"""
WITH l AS ({FEED_OBJECTS_SQL})
SELECT CASE WHEN json_type(line, '$.order_timestamp') IN ('BIGINT', 'UBIGINT')
            THEN DATE '1970-01-01' + CAST(floor(CAST(json_extract(line, '$.order_timestamp') AS BIGINT) / 86400) AS INTEGER)
       END AS order_date,
       count(*) AS total_daily_orders
FROM l GROUP BY 1
"""

FEED_RESCUED_KEYS_SQL = f"""
WITH l AS ({FEED_OBJECTS_SQL}),
k AS (SELECT DISTINCT rid, line, unnest(json_keys(line)) AS key FROM l),
t AS (SELECT rid, key, json_type(line, '$."' || key || '"') AS kind FROM k)
SELECT key AS rescued_key, count(*) AS rows FROM t
WHERE kind <> 'NULL' AND NOT (
      (key IN ('order_id', 'customer_id') AND kind = 'VARCHAR')
   OR (key IN ('order_timestamp', 'quantity') AND kind IN ('BIGINT', 'UBIGINT'))
   OR (key = 'books' AND kind = 'ARRAY'))
GROUP BY key
"""
