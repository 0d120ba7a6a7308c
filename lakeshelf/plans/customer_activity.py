"""Customers by their orders: the profile at order time, order sessions, and how many ordered in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import epoch_to_timestamp, epoch_utc_date
from lakeshelf.plans import inputs
from lakeshelf.plans.customer_history import CUSTOMER_PROFILE_HISTORY_SQL, profile_periods
from lakeshelf.plans.inputs import CUSTOMER_COLUMNS
from lakeshelf.plans.orders import first_landed_copies
from lakeshelf.streaming.sinks import complete_to_table, run_to_end
from lakeshelf.tables.catalog import save_table
from lakeshelf.workspace import create_run_namespace

# ------------------------------------------------------------ profile as of


def profile_as_of(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Each order with every state of its customer that was valid at its time, or one row with nulls if none was.

    The join's key is the customer, who has few periods; a very busy customer's
    orders are split by Spark's handling of skewed joins.
    """
    at = F.col("o.order_timestamp")
    valid = ((F.col("o.customer_id") == F.col("p.customer_id")) & at.isNotNull()
             & (F.col("p.valid_from").isNull() | (at >= F.col("p.valid_from"))) & (F.col("p.valid_to").isNull() | (at < F.col("p.valid_to"))))
    timed = orders.select("order_id", "customer_id", epoch_to_timestamp(F.col("order_timestamp")).alias("order_timestamp")).alias("o")
    return (timed.join(periods.alias("p"), valid, "left")
            .select("o.order_id", "o.customer_id", "o.order_timestamp", F.col("p.customer_id").isNotNull().alias("known"), "p.email", "p.profile", "p.valid_from"))


def orders_profile_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the email and profile that their customer had when ordering, for invoices and audits."""
    customers = inputs.customers(spark, tables_dir).select(*CUSTOMER_COLUMNS).unionByName(inputs.customer_updates(spark, tables_dir))
    return profile_as_of(first_landed_copies(inputs.orders(spark, tables_dir)), profile_periods(customers))


# ----------------------------------------------------------------- sessions

#: Spark also joins sessions that only touch, and order times are whole seconds: less than 24 hours.
SESSION_GAP = "86399 seconds"


def order_sessions(orders: DataFrame) -> DataFrame:
    """A customer's orders that follow one another within a day, in batch or from a stream."""
    timed = (orders.where("customer_id is not null and order_timestamp is not null")
             .select("customer_id", epoch_to_timestamp(F.col("order_timestamp")).alias("at"), F.coalesce("quantity", F.lit(0)).alias("copies")))
    return (timed.groupBy("customer_id", F.session_window("at", SESSION_GAP))
            .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.count(F.lit(1)).alias("orders"), F.sum("copies").alias("copies"))
            .select("customer_id", "session_start", "session_end", "orders", "copies"))


def customer_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order sessions, so that orders close to each other can ship together."""
    return order_sessions(first_landed_copies(inputs.orders(spark, tables_dir)))


def run_order_sessions(spark: SparkSession, orders: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the sessions of a stream of ``orders`` in ``table``; a late order can extend a session or join two.

    Orders may be late by any time, so the sessions of all customers stay in the stream's state.
    """
    try:
        run_to_end(complete_to_table(order_sessions(orders), table, checkpoint))
    finally:
        spark.catalog.refreshTable(table)


# --------------------------------------------------------- distinct customers

#: 2^14 registers: a standard error of 0.8% in 16 KB a day at most.
SKETCH_BITS = 14


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """For each day with orders a small summary of who ordered; summaries of any days can be merged."""
    day = epoch_utc_date(F.col("order_timestamp"))
    return (orders.where("order_timestamp is not null").groupBy(day.alias("order_date"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimated number of customers in each calendar week and month, from the daily summaries alone."""
    starts = [F.struct(F.lit(name).alias("period"), F.trunc("order_date", name).alias("period_start")) for name in ("week", "month")]
    periods = sketches.select(F.explode(F.array(*starts)).alias("p"), "customers")
    return (periods.groupBy("p.period", "p.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_estimate")))


def distinct_customers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per week and month, from a stored table of daily summaries."""
    ns, _ = create_run_namespace(spark, "sketches")
    return distinct_customers(save_table(daily_customer_sketches(inputs.orders(spark, tables_dir)), f"{ns}.daily_customers"))


# ----------------------------------------------------- result SQL (DuckDB)

FIRST_COPIES = "SELECT DISTINCT ON (order_id) * FROM book_orders ORDER BY order_id, landing_file"

CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH o AS (SELECT customer_id, order_timestamp AS t, coalesce(quantity, 0) AS copies FROM ({FIRST_COPIES})
           WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) < 86400 THEN 0 ELSE 1 END AS starts FROM o),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY t) AS session FROM marked)
SELECT customer_id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       count(*) AS orders, CAST(sum(copies) AS BIGINT) AS copies
FROM numbered GROUP BY customer_id, session
"""

ORDERS_PROFILE_AS_OF_SQL = f"""
WITH o AS (SELECT order_id, customer_id, make_timestamp(order_timestamp * 1000000) AS t FROM ({FIRST_COPIES})),
p AS ({CUSTOMER_PROFILE_HISTORY_SQL})
SELECT o.order_id, o.customer_id, o.t, p.customer_id IS NOT NULL AS known, p.email, p.profile, p.valid_from
FROM o LEFT JOIN p ON o.customer_id = p.customer_id AND o.t IS NOT NULL
     AND (p.valid_from IS NULL OR o.t >= p.valid_from) AND (p.valid_to IS NULL OR o.t < p.valid_to)
"""

DISTINCT_CUSTOMERS_SQL = """
WITH d AS (SELECT customer_id, make_timestamp(order_timestamp * 1000000)::DATE AS day FROM book_orders WHERE order_timestamp IS NOT NULL),
p AS (SELECT 'week' AS period, date_trunc('week', day)::DATE AS period_start, customer_id FROM d
      UNION ALL SELECT 'month', date_trunc('month', day)::DATE, customer_id FROM d)
SELECT period, period_start, count(DISTINCT customer_id) FROM p GROUP BY period, period_start
"""
