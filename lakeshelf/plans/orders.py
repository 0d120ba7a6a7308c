"""Batch jobs over the raw orders: nested lines, set operations, replays,
late deliveries, data quality and per-customer / per-book / per-day totals.

Orders repeat: a replayed order lands again (usually in a later file), and
one customer places a large share of all orders.  Jobs that must count a
replay once take the distinct rows over the five order columns first (a
shuffle on the whole row, so the busy customer is spread out); totals per
customer or per book are aggregated with map-side partial aggregation, so a
hot key is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.json import json_path
from lakeshelf.functions.time import epoch_to_timestamp, epoch_utc_date, parse_update_time, utc_month_start
from lakeshelf.plans import inputs
from lakeshelf.plans.inputs import ORDER_COLUMNS
from lakeshelf.streaming import medallion
from lakeshelf.workspace import create_run_namespace


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Distinct rows over the five order columns (replays count once)."""
    return orders.select(*ORDER_COLUMNS).distinct()


def order_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``books`` (null and empty arrays give none)."""
    return orders.select(*keep, F.explode("books").alias("book"))


def lines_quantity(books):
    """Sum of the lines' quantities, a null quantity counting 0."""
    return F.aggregate(books, F.lit(0).cast("bigint"),
                       lambda acc, b: acc + F.coalesce(b.getField("quantity"), F.lit(0).cast("bigint")))


def lines_value(books):
    """Sum of the lines' subtotals, a null subtotal counting 0."""
    return F.aggregate(books, F.lit(0).cast("bigint"),
                       lambda acc, b: acc + F.coalesce(b.getField("subtotal"), F.lit(0).cast("bigint")))


# ------------------------------------------------------------ nested lines

def orders_exploded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line: order_id, customer_id and the line struct."""
    return order_lines(inputs.orders(spark, tables_dir), "order_id", "customer_id")


def multiple_copy_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with at least one line of two or more copies, with just those lines."""
    o = inputs.orders(spark, tables_dir)
    kept = F.filter("books", lambda b: b.getField("quantity") >= 2)
    return (o.select("order_id", kept.alias("multiple_copies"))
            .where(F.size("multiple_copies") > 0))


def order_line_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's subtotal after a 20% discount, exact in decimal, truncated to int."""
    o = inputs.orders(spark, tables_dir)
    rate = F.lit(0.8).cast("decimal(2,1)")
    discounted = F.transform("books", lambda b: (b.getField("subtotal") * rate).cast("int"))
    return o.select("order_id", "books", discounted.alias("subtotal_after_discount"))


# --------------------------------------------------------- set operations

def orders_union_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the orders and the later delivery (UNION)."""
    return distinct_orders_by(inputs.order_rows(spark, tables_dir).union(inputs.order_updates(spark, tables_dir)), "order_id")


def orders_minus_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order rows absent from the later delivery (MINUS / EXCEPT)."""
    return inputs.order_rows(spark, tables_dir).subtract(inputs.order_updates(spark, tables_dir))


# ------------------------------------------------------- per-customer sets

def customer_order_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: the set of order ids and the set of book-id lists."""
    o = inputs.orders(spark, tables_dir)
    return o.groupBy("customer_id").agg(
        F.collect_set("order_id").alias("order_set"),
        F.collect_set(F.transform("books", lambda b: b.getField("book_id"))).alias("books_set"),
    )


def customer_distinct_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: distinct order ids and distinct book ids over all orders."""
    o = inputs.orders(spark, tables_dir)
    book_ids = F.collect_set(F.transform("books", lambda b: b.getField("book_id")))
    return o.groupBy("customer_id").agg(
        F.collect_set("order_id").alias("order_set"),
        F.array_distinct(F.flatten(book_ids)).alias("distinct_books"),
    )


# ------------------------------------------------------------------ totals

def distinct_orders_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Distinct order rows, hash-partitioned on ``keys``.

    Partitioning on a subset of the row's columns satisfies the distinct, so
    the distinct and any later grouping that includes ``keys`` run without
    another shuffle.  As few rows repeat, looking for repeats before the shuffle
    would only hold all rows of a file's piece in memory.
    """
    return orders.select(*ORDER_COLUMNS).repartition(*keys).distinct()


def daily_book_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, revenue and orders per book per UTC day, replays counted once.

    Rows are partitioned by order_id once: the distinct, the explode and the
    per-(day, book, order) sums run in that stage, then one shuffle sums per
    (day, book), which counts distinct orders without a distinct aggregate.
    """
    lines = order_lines(distinct_orders_by(inputs.orders(spark, tables_dir), "order_id"),
                        "order_id", "order_timestamp")
    per_order = (lines.groupBy(epoch_utc_date(F.col("order_timestamp")).alias("sale_date"),
                               F.col("book.book_id").alias("book_id"), "order_id")
                 .agg(F.sum("book.quantity").alias("copies"), F.sum("book.subtotal").alias("revenue")))
    return (per_order.groupBy("sale_date", "book_id")
            .agg(F.sum("copies").alias("copies"), F.sum("revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def top_books_by_copies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k books with most copies over all lines; ties by book_id."""
    lines = order_lines(inputs.orders(spark, tables_dir))
    copies = (lines.where(F.col("book.book_id").isNotNull())
              .groupBy(F.col("book.book_id").alias("book_id"))
              .agg(F.sum("book.quantity").alias("copies")))
    order = [F.col("copies").desc_nulls_last(), F.col("book_id").asc()]
    top = copies.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "book_id", "copies")


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, copies, first and last order time per customer, replays once.

    Partitioning by (customer, order) spreads a very busy customer over all
    tasks for the distinct and per-order step; partial aggregation then
    combines it map-side before the per-customer shuffle.
    """
    d = distinct_orders_by(inputs.orders(spark, tables_dir), "customer_id", "order_id")
    per_order = d.groupBy("customer_id", "order_id").agg(
        F.sum("quantity").alias("copies"),
        F.min("order_timestamp").alias("first_ts"),
        F.max("order_timestamp").alias("last_ts"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("copies").alias("copies"),
        epoch_to_timestamp(F.min("first_ts")).alias("first_order"),
        epoch_to_timestamp(F.max("last_ts")).alias("last_order"),
    )


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per UTC order date."""
    o = inputs.orders(spark, tables_dir).where(F.col("order_timestamp").isNotNull())
    return (o.groupBy(epoch_utc_date(F.col("order_timestamp")).alias("order_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per UTC month."""
    d = distinct_orders_by(inputs.orders(spark, tables_dir), "order_id")
    d = d.where(F.col("order_timestamp").isNotNull() & (F.size("books") > 0))
    q = F.percentile_approx(lines_value(F.col("books")), [0.5, 0.9, 0.99], accuracy)
    per_month = d.groupBy(utc_month_start(F.col("order_timestamp")).alias("month")).agg(q.alias("q"))
    return per_month.select("month", *[F.col("q")[i].cast("double").alias(n)
                                       for i, n in enumerate(("p50", "p90", "p99"))])


# ----------------------------------------------------------- data quality

def order_quantity_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders whose stated quantity differs from the sum of their lines."""
    d = distinct_orders(inputs.orders(spark, tables_dir))
    d = d.select("order_id", "quantity", lines_quantity(F.col("books")).alias("lines_quantity"), "books")
    return (d.where(F.col("books").isNotNull() & F.col("quantity").isNotNull()
                    & (F.col("quantity") != F.col("lines_quantity")))
            .select("order_id", "quantity", "lines_quantity"))


def orders_unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer id that has no customer row (exact match).

    Orders are summed per customer first, so the join sees one row per
    customer id however many orders it has.
    """
    per_customer = inputs.orders(spark, tables_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("copies"))
    known = inputs.customers(spark, tables_dir).select("customer_id")
    return per_customer.join(known, "customer_id", "left_anti")


def silver_rejects(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders the silver hop drops, with a flag per reason."""
    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    flagged = orders.join(known, "customer_id", "left").select(
        "order_id", "customer_id", "quantity", "landing_file",
        F.col("known").isNull().alias("no_customer"),
        F.coalesce(F.col("quantity") <= 0, F.lit(True)).alias("no_quantity"),
    )
    return flagged.where(F.col("no_customer") | F.col("no_quantity"))


def orders_silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of rejected orders, appended by this run."""
    ns, _ = create_run_namespace(spark, "quarantine")
    table = f"{ns}.orders_rejects"
    rejects = silver_rejects(inputs.orders(spark, tables_dir), inputs.customers(spark, tables_dir))
    rejects.write.format("parquet").mode("append").saveAsTable(table)
    return spark.table(table)


def delivery_lateness(orders: DataFrame) -> DataFrame:
    """Per delivery day (from the landing path): rows, late rows, largest lag."""
    day_text = F.regexp_extract(F.col("landing_file"), r"orders-raw/([^/]+)/", 1)
    delivery_day = F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).cast("date")
    lag = F.datediff(F.col("delivery_day"), epoch_utc_date(F.col("order_timestamp")))
    return (orders.select(delivery_day.alias("delivery_day"), "order_timestamp")
            .withColumn("lag", lag)
            .groupBy("delivery_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > 1).alias("late_rows"),
                 F.max("lag").alias("max_lag_days")))


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: rows, rows more than a day late, and the largest lag in days."""
    return delivery_lateness(inputs.orders(spark, tables_dir))


def first_landed_copies(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order_id: the copy from the first landing file by name.

    Only ``columns`` (by default all) are kept.  Orders are partitioned first, as
    few of them repeat: combining them before the shuffle would sort every file's rows.
    """
    cols = [c for c in columns or ORDER_COLUMNS + ["landing_file"]]
    values = [c for c in cols if c not in ("order_id", "landing_file")]
    return (orders.select("order_id", "landing_file", *values).repartition("order_id").groupBy("order_id")
            .agg(F.min("landing_file").alias("landing_file"), F.min_by(F.struct(*values), F.col("landing_file")).alias("row"))
            .select("order_id", "landing_file", "row.*").select(*cols))


def orders_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays removed, written as a table."""
    ns, _ = create_run_namespace(spark, "dedup")
    table = f"{ns}.orders_dedup"
    first_landed_copies(inputs.orders(spark, tables_dir)).write.format("parquet").saveAsTable(table)
    return spark.table(table)


def daily_customer_books_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per customer per UTC day, in one batch from raw orders and customers."""
    return medallion.daily_customer_books_batch(inputs.orders(spark, tables_dir),
                                                inputs.customers(spark, tables_dir))



# ------------------------------------------------------ delivery reports

def update_kinds(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each row of a later order delivery against the orders:
    ``copy`` (equal to some order row, all five columns, nulls equal),
    ``correction`` (its order_id is known but the row differs) or ``new``.

    Two joins on order_id against the distinct order rows and the distinct
    known ids (semi-join style, so each update row is counted once).
    """
    known_rows = orders.select(*ORDER_COLUMNS).distinct().withColumn("is_copy", F.lit(True))
    known_ids = orders.select("order_id").distinct().withColumn("is_known", F.lit(True))
    u = updates.select(*ORDER_COLUMNS)
    cond = [u[c].eqNullSafe(known_rows[c]) for c in ORDER_COLUMNS]
    flagged = (u.join(known_rows, cond, "left").select(*[u[c] for c in ORDER_COLUMNS], "is_copy")
               .join(known_ids, "order_id", "left"))
    kind = (F.when(F.col("is_copy"), F.lit("copy"))
            .when(F.col("is_known"), F.lit("correction"))
            .otherwise(F.lit("new")))
    return flagged.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def order_update_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the later order delivery are copies, corrections or new orders."""
    return update_kinds(inputs.orders(spark, tables_dir), inputs.order_updates(spark, tables_dir))


def daily_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and copies per UTC day per country of the customer's latest
    profile, over the order lines with replays counted once.

    Lines are summed per (day, customer) before the join, so a very busy
    customer is one row per day; the customer's country is taken from the
    profile row with the latest update time (ties: the largest country).
    Customers without a profile, or without a country, fall under null.
    """
    lines = order_lines(distinct_orders_by(inputs.orders(spark, tables_dir), "order_id"),
                        "order_id", "order_timestamp", "customer_id")
    per_day = (lines.groupBy(epoch_utc_date(F.col("order_timestamp")).alias("sale_date"), "customer_id")
               .agg(F.sum("book.subtotal").alias("revenue"), F.sum("book.quantity").alias("copies")))
    c = inputs.customers(spark, tables_dir)
    at = F.coalesce(F.unix_micros(parse_update_time(F.col("updated"))), F.lit(-(2 ** 63)))
    country = json_path(F.col("profile"), "address.country")
    latest = (c.select("customer_id", country.alias("country"), at.alias("at"))
              .groupBy("customer_id")
              .agg(F.max_by("country", F.struct("at", F.coalesce("country", F.lit("")))).alias("country")))
    return (per_day.join(latest, "customer_id", "left")
            .groupBy("sale_date", "country")
            .agg(F.sum("revenue").alias("revenue"), F.sum("copies").alias("copies")))


# ----------------------------------------------------- result SQL (DuckDB)
# Each constant states, over the raw tables registered as views, what the job
# of the same name returns; tests compare the two.  UTC days are computed from
# epoch seconds by integer division so no time zone setting is involved.

ORDERS_EXPLODED_LINES_SQL = """
SELECT order_id, customer_id, unnest(books) AS book FROM book_orders
"""

MULTIPLE_COPY_ORDERS_SQL = """
SELECT order_id, list_filter(books, lambda b: b.quantity >= 2) AS multiple_copies
FROM book_orders
WHERE len(list_filter(books, lambda b: b.quantity >= 2)) > 0
"""

ORDER_LINE_DISCOUNTS_SQL = """
SELECT order_id, books,
       list_transform(books, lambda b: CAST(trunc(b.subtotal * 0.8) AS INTEGER)) AS subtotal_after_discount
FROM book_orders
"""

ORDERS_UNION_UPDATES_SQL = """
SELECT order_id, order_timestamp, customer_id, quantity, books FROM book_orders
UNION
SELECT order_id, order_timestamp, customer_id, quantity, books FROM order_updates
"""

ORDERS_MINUS_UPDATES_SQL = """
SELECT order_id, order_timestamp, customer_id, quantity, books FROM book_orders
EXCEPT
SELECT order_id, order_timestamp, customer_id, quantity, books FROM order_updates
"""

CUSTOMER_ORDER_SETS_SQL = """
SELECT customer_id,
       list(DISTINCT order_id) AS order_set,
       coalesce(list(DISTINCT list_transform(books, lambda b: b.book_id)) FILTER (WHERE books IS NOT NULL), [])
         AS books_set
FROM book_orders GROUP BY customer_id
"""

CUSTOMER_DISTINCT_BOOKS_SQL = """
WITH sets AS (SELECT customer_id, list(DISTINCT order_id) AS order_set FROM book_orders GROUP BY customer_id),
lines AS (SELECT customer_id, u.book_id AS book_id
          FROM (SELECT customer_id, unnest(books) AS u FROM book_orders)),
ids AS (SELECT customer_id, list(DISTINCT book_id) AS distinct_books FROM lines GROUP BY customer_id)
SELECT s.customer_id, s.order_set, coalesce(i.distinct_books, []) AS distinct_books
FROM sets s LEFT JOIN ids i ON s.customer_id IS NOT DISTINCT FROM i.customer_id
"""

DAILY_BOOK_SALES_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_timestamp, customer_id, quantity, books FROM book_orders),
lines AS (SELECT order_id, order_timestamp, unnest(books) AS b FROM d)
SELECT DATE '1970-01-01' + CAST(floor(order_timestamp / 86400) AS INTEGER) AS sale_date,
       b.book_id AS book_id,
       CAST(sum(b.quantity) AS BIGINT) AS copies,
       CAST(sum(b.subtotal) AS BIGINT) AS revenue,
       count(DISTINCT order_id) AS orders
FROM lines GROUP BY 1, 2
"""

TOP_BOOKS_BY_COPIES_SQL = """
WITH lines AS (SELECT unnest(books) AS b FROM book_orders),
c AS (SELECT b.book_id AS book_id, CAST(sum(b.quantity) AS BIGINT) AS copies
      FROM lines WHERE b.book_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY copies DESC NULLS LAST, book_id) AS INTEGER) AS rank, book_id, copies
FROM c ORDER BY copies DESC NULLS LAST, book_id LIMIT 10
"""

CUSTOMER_ORDER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_timestamp, customer_id, quantity, books FROM book_orders)
SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS copies,
       make_timestamp(min(order_timestamp) * 1000000) AS first_order,
       make_timestamp(max(order_timestamp) * 1000000) AS last_order
FROM d GROUP BY customer_id
"""

ORDER_QUANTITY_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_timestamp, customer_id, quantity, books FROM book_orders),
q AS (SELECT order_id, quantity, books,
             CAST(coalesce(list_sum(list_transform(books, lambda b: coalesce(b.quantity, 0))), 0) AS BIGINT)
               AS lines_quantity
      FROM d)
SELECT order_id, quantity, lines_quantity FROM q
WHERE books IS NOT NULL AND quantity IS NOT NULL AND quantity <> lines_quantity
"""

ORDERS_UNKNOWN_CUSTOMERS_SQL = """
SELECT o.customer_id, count(*) AS orders, CAST(sum(o.quantity) AS BIGINT) AS copies
FROM book_orders o
WHERE NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = o.customer_id)
GROUP BY o.customer_id
"""

ORDERS_SILVER_REJECTS_SQL = """
WITH f AS (
  SELECT order_id, customer_id, quantity, landing_file,
         NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = o.customer_id) AS no_customer,
         coalesce(quantity <= 0, true) AS no_quantity
  FROM book_orders o)
SELECT * FROM f WHERE no_customer OR no_quantity
"""

LATE_ORDER_ARRIVALS_SQL = """
WITH r AS (
  SELECT CAST(regexp_extract(landing_file, 'orders-raw/([^/]+)/', 1) AS DATE) AS delivery_day,
         DATE '1970-01-01' + CAST(floor(order_timestamp / 86400) AS INTEGER) AS order_date
  FROM book_orders),
l AS (SELECT delivery_day, CAST(delivery_day - order_date AS INTEGER) AS lag FROM r)
SELECT delivery_day, count(*) AS rows, count(*) FILTER (WHERE lag > 1) AS late_rows,
       max(lag) AS max_lag_days
FROM l GROUP BY delivery_day
"""

ORDERS_REPLAY_DEDUP_SQL = """
SELECT DISTINCT ON (order_id) order_id, order_timestamp, customer_id, quantity, books, landing_file
FROM book_orders ORDER BY order_id, landing_file
"""

DAILY_CUSTOMER_BOOKS_BATCH_SQL = """
WITH c AS (
  SELECT customer_id,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS f_name,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.last_name') END AS l_name
  FROM customer_profiles)
SELECT o.customer_id, c.f_name, c.l_name,
       make_timestamp((o.order_timestamp - (o.order_timestamp % 86400 + 86400) % 86400) * 1000000) AS order_date,
       CAST(sum(o.quantity) AS BIGINT) AS books_counts
FROM book_orders o JOIN c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
GROUP BY 1, 2, 3, 4
"""

ORDER_UPDATE_KINDS_SQL = """
WITH known_rows AS (SELECT DISTINCT order_id, order_timestamp, customer_id, quantity, books FROM book_orders),
known_ids AS (SELECT DISTINCT order_id FROM book_orders)
SELECT CASE WHEN EXISTS (SELECT 1 FROM known_rows k
                         WHERE k.order_id IS NOT DISTINCT FROM u.order_id
                           AND k.order_timestamp IS NOT DISTINCT FROM u.order_timestamp
                           AND k.customer_id IS NOT DISTINCT FROM u.customer_id
                           AND k.quantity IS NOT DISTINCT FROM u.quantity
                           AND k.books IS NOT DISTINCT FROM u.books) THEN 'copy'
            WHEN u.order_id IN (SELECT order_id FROM known_ids) THEN 'correction'
            ELSE 'new' END AS kind,
       count(*) AS rows
FROM order_updates u GROUP BY 1
"""

DAILY_REVENUE_BY_COUNTRY_SQL = """
WITH d AS (SELECT DISTINCT order_id, order_timestamp, customer_id, quantity, books FROM book_orders),
lines AS (SELECT order_timestamp, customer_id, unnest(books) AS b FROM d),
per_day AS (
  SELECT DATE '1970-01-01' + CAST(floor(order_timestamp / 86400) AS INTEGER) AS sale_date, customer_id,
         sum(b.subtotal) AS revenue, sum(b.quantity) AS copies
  FROM lines GROUP BY 1, 2),
c AS (
  SELECT customer_id,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country,
         coalesce(epoch_us(coalesce(try_strptime(updated, '%Y-%m-%dT%H:%M:%S.%gZ'),
                                    try_strptime(updated, '%Y-%m-%dT%H:%M:%S.%g%z'),
                                    try_strptime(updated || ' +0000', '%Y/%m/%d %H:%M %z'))),
                  -9223372036854775808) AS upd
  FROM customer_profiles),
latest AS (
  SELECT customer_id, arg_max_null(country, struct_pack(u := upd, c := coalesce(country, ''))) AS country FROM c GROUP BY customer_id)
SELECT p.sale_date, l.country, CAST(sum(p.revenue) AS BIGINT) AS revenue, CAST(sum(p.copies) AS BIGINT) AS copies
FROM per_day p LEFT JOIN latest l ON p.customer_id = l.customer_id
GROUP BY 1, 2
"""
