"""Access to the bookstore tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_COLUMNS = ["order_id", "order_timestamp", "customer_id", "quantity", "books"]
BOOK_COLUMNS = ["book_id", "title", "author", "category", "price"]
CUSTOMER_COLUMNS = ["customer_id", "email", "profile", "updated"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders as landed, with their landing_file."""
    return read_table(spark, tables_dir, "book_orders")


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders without landing_file."""
    return orders(spark, tables_dir).select(*ORDER_COLUMNS)


def order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later order delivery (five order columns)."""
    return read_table(spark, tables_dir, "order_updates").select(*ORDER_COLUMNS)


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer export."""
    return read_table(spark, tables_dir, "customer_profiles")


def customer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later customer delivery."""
    return read_table(spark, tables_dir, "customer_updates").select(*CUSTOMER_COLUMNS)


def books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book catalog."""
    return read_table(spark, tables_dir, "book_catalog")


def book_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later catalog delivery."""
    return read_table(spark, tables_dir, "book_updates").select(*BOOK_COLUMNS)


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table."""
    return read_table(spark, tables_dir, "staff")


def phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phones table."""
    return read_table(spark, tables_dir, "phones")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the JSON order feed with the file they belong to."""
    return read_table(spark, tables_dir, "order_json_lines")
