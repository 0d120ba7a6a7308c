"""Versioned orders table: inserts, overwrite, replace, compaction and
clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.plans import inputs
from lakeshelf.tables.versioned import SchemaMismatchError, VersionedTable
from lakeshelf.workspace import run_folder


def orders_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """A versioned orders table created from the raw orders (five columns)."""
    return VersionedTable.create_as(spark, run_folder(spark, "orders"), inputs.order_rows(spark, tables_dir), "orders")


def orders_insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT INTO orders SELECT * FROM the later delivery, as a new version."""
    table = orders_table(spark, tables_dir)
    table.append(inputs.order_updates(spark, tables_dir))
    return table.read()


def orders_insert_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT OVERWRITE orders with the later delivery; a source with an extra
    column is rejected first and leaves the table as it was."""
    table = orders_table(spark, tables_dir)
    try:
        table.overwrite(inputs.orders(spark, tables_dir))
        raise AssertionError("an overwrite with an extra column must be rejected")
    except SchemaMismatchError:
        pass
    table.overwrite(inputs.order_updates(spark, tables_dir))
    return table.read()


def orders_replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CREATE OR REPLACE TABLE orders with all six columns; history continues."""
    table = orders_table(spark, tables_dir)
    VersionedTable.create_as(spark, table.location, inputs.orders(spark, tables_dir), "orders", replace=True)
    table.refresh()
    return table.read()


def orders_cluster_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster a versioned copy of the raw orders on customer_id."""
    table = VersionedTable.create_as(spark, run_folder(spark, "orders"), inputs.orders(spark, tables_dir), "orders")
    table.cluster_by(["customer_id"])
    return table.read()


# ----------------------------------------------------- result SQL (DuckDB)

ORDERS_AND_UPDATES_SQL = """
SELECT order_id, order_timestamp, customer_id, quantity, books FROM book_orders
UNION ALL
SELECT order_id, order_timestamp, customer_id, quantity, books FROM order_updates
"""

ORDER_UPDATES_SQL = "SELECT order_id, order_timestamp, customer_id, quantity, books FROM order_updates"

RAW_ORDERS_SQL = "SELECT order_id, order_timestamp, customer_id, quantity, books, landing_file FROM book_orders"
