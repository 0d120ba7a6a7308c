"""Customers over time: profile history, retention by cohort, and erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.time import parse_update_time, utc_month_start
from lakeshelf.plans import inputs
from lakeshelf.plans.inputs import CUSTOMER_COLUMNS
from lakeshelf.tables.catalog import save_table
from lakeshelf.tables.versioned import VersionedTable
from lakeshelf.workspace import create_run_namespace, run_folder


def profile_periods(rows: DataFrame) -> DataFrame:
    """The periods in which each (email, profile) of a customer was valid.

    A state starts at an instant at which a row gives it and ends at the
    customer's next instant at which no row does.  Rows without a readable
    update time stand for one unknown instant before all others.  Everything
    after the first step works on one customer's rows, so it shares a shuffle.
    """
    at = parse_update_time(F.col("updated"))
    given = rows.where(F.col("customer_id").isNotNull()).select("customer_id", "email", "profile", at.alias("at")).distinct()
    customer = Window.partitionBy("customer_id")
    state = Window.partitionBy("customer_id", "email", "profile").orderBy("number")
    numbered = given.withColumn("number", F.dense_rank().over(customer.orderBy(F.asc_nulls_first("at"))))
    following = F.min("at").over(customer.orderBy("number").rangeBetween(1, 1))
    numbered = numbered.withColumn("following", following).withColumn("period", F.col("number") - F.row_number().over(state))
    return (numbered.groupBy("customer_id", "email", "profile", "period")
            .agg(F.min_by("at", "number").alias("valid_from"), F.max_by("following", "number").alias("valid_to"))
            .drop("period"))


def customer_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every email and profile that a customer had, and from when to when, as a table for audits."""
    rows = inputs.customers(spark, tables_dir).select(*CUSTOMER_COLUMNS).unionByName(inputs.customer_updates(spark, tables_dir))
    ns, _ = create_run_namespace(spark, "history")
    return save_table(profile_periods(rows), f"{ns}.customer_history")


def monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later one.

    A customer is reduced to the set of their months, partly before the
    shuffle, so a very busy customer is a few dates.
    """
    known = orders.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    months = known.groupBy("customer_id").agg(F.collect_set(utc_month_start(F.col("order_timestamp"))).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def monthly_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer retention by the month of the first order."""
    return monthly_cohorts(inputs.orders(spark, tables_dir))


def erase_customers(tables: Sequence[VersionedTable], customer_ids: Sequence[str]) -> list[tuple[str, int, int]]:
    """Delete the customers' rows from each table, and all older versions with them.

    Ids are compared without case and surrounding spaces; rows without an id
    stay.  Each deletion is a version of its own.  Afterwards no data file holds
    an erased row, and earlier versions can no longer be read.  Returns (table,
    rows deleted, rows left).
    """
    wanted = F.lower(F.trim("customer_id")).isin([i.strip().lower() for i in customer_ids])
    report = []
    for table in tables:
        before = table.read().count()
        table.delete(wanted, description="customer erasure")
        table.vacuum(0, allow_short_retention=True)
        left = table.read().count()
        report.append((table.name, before - left, left))
    return report


def customer_erasure(spark: SparkSession, tables_dir: str, customer_ids: Sequence[str] = ("C0000000007", "C0000000012")) -> DataFrame:
    """Erase customers on request from versioned copies of the customers and orders tables."""
    sources = {"customers": inputs.customers(spark, tables_dir).select(*CUSTOMER_COLUMNS), "orders": inputs.orders(spark, tables_dir)}
    tables = [VersionedTable.create_as(spark, run_folder(spark, name), rows, name) for name, rows in sources.items()]
    return spark.createDataFrame(erase_customers(tables, customer_ids), "table_name string, rows_deleted bigint, rows_left bigint")


# ----------------------------------------------------- result SQL (DuckDB)

CUSTOMER_PROFILE_HISTORY_SQL = """
WITH given AS (
  SELECT DISTINCT customer_id, email, profile,
         coalesce(try_strptime(updated, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y/%m/%d %H:%M']), TIMESTAMP '0001-01-01') AS moment
  FROM (SELECT customer_id, email, profile, updated FROM customer_profiles
        UNION ALL SELECT customer_id, email, profile, updated FROM customer_updates)
  WHERE customer_id IS NOT NULL),
ended AS (
  SELECT g.customer_id, g.email, g.profile, g.moment, min(o.moment) AS valid_to
  FROM given g JOIN (SELECT DISTINCT customer_id, moment FROM given) o ON o.customer_id = g.customer_id AND o.moment > g.moment
  LEFT JOIN given s ON s.customer_id = g.customer_id AND s.moment = o.moment
       AND s.email IS NOT DISTINCT FROM g.email AND s.profile IS NOT DISTINCT FROM g.profile
  WHERE s.customer_id IS NULL GROUP BY ALL)
SELECT g.customer_id, g.email, g.profile, nullif(min(g.moment), TIMESTAMP '0001-01-01') AS valid_from, e.valid_to
FROM given g LEFT JOIN ended e ON e.customer_id = g.customer_id AND e.moment = g.moment
     AND e.email IS NOT DISTINCT FROM g.email AND e.profile IS NOT DISTINCT FROM g.profile
GROUP BY g.customer_id, g.email, g.profile, e.valid_to
"""

MONTHLY_CUSTOMER_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', make_timestamp(order_timestamp * 1000000))::DATE AS month
                FROM book_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""

CUSTOMER_ERASURE_SQL = """
WITH ids AS (SELECT 'customers' AS table_name, customer_id FROM customer_profiles UNION ALL SELECT 'orders', customer_id FROM book_orders),
flagged AS (SELECT table_name, coalesce(lower(trim(customer_id)) IN ('c0000000007', 'c0000000012'), false) AS erased FROM ids)
SELECT table_name, count(*) FILTER (erased) AS rows_deleted, count(*) FILTER (NOT erased) AS rows_left FROM flagged GROUP BY table_name
"""
