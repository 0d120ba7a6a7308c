"""Apply a day's delivered files to the tables of customers, books and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.changes import AmbiguousMergeError
from lakeshelf.sources import files
from lakeshelf.tables.versioned import VersionedTable

CUSTOMER_SCHEMA = "customer_id string, email string, profile string, updated string"
#: A damaged line stops the delivery instead of becoming a row of nulls.
STRICT = {"mode": "FAILFAST"}
REPORT_SCHEMA = "table_name string, applied boolean, rows_before bigint, rows_inserted bigint, rows_updated bigint, rows_after bigint"


def fill_emails(customers: VersionedTable, delivered: DataFrame) -> tuple[bool, int]:
    """Fill missing emails of known customers and insert new ones, as one version.

    Returns whether the delivery could be applied, and how many rows got an email.
    If a row of the table matches several delivered rows, the table stays as it is.
    """
    missing = customers.read().where("email is null").select("customer_id")
    filled = missing.join(delivered.where("email is not null").select("customer_id"), "customer_id", "left_semi").count()
    try:
        customers.merge_upsert(delivered, ["customer_id"], update_set={"email": "email", "updated": "updated"},
                               update_if=F.col("t.email").isNull() & F.col("s.email").isNotNull())
    except AmbiguousMergeError:
        return False, 0
    return True, filled


def apply_deliveries(spark: SparkSession, customers: VersionedTable, books: VersionedTable, orders: VersionedTable,
                     customer_files: str, book_files: str, order_files: str) -> DataFrame:
    """Merge delivered customers (JSON lines) and books (CSV) and append delivered orders (Parquet).

    New books are inserted if they are about Computer Science.  Each table changes
    in one version; the report has a row for each table.
    """
    before = [table.read().count() for table in (customers, books, orders)]
    applied, filled = fill_emails(customers, spark.read.options(**STRICT).schema(CUSTOMER_SCHEMA).json(customer_files))
    new_books = files.read_csv_typed(spark, book_files, options={**files.CSV_READ_OPTIONS, **STRICT})
    books.merge_insert_only(new_books, ["book_id", "title"], insert_if=F.col("category") == "Computer Science")
    orders.append(spark.read.parquet(order_files))
    report = []
    for table, rows, done, updated in zip((customers, books, orders), before, (applied, True, True), (filled, 0, 0)):
        after = table.read().count()
        report.append((table.name, done, rows, after - rows, updated, after))
    return spark.createDataFrame(report, REPORT_SCHEMA)
