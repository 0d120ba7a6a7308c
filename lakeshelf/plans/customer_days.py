"""Each customer's orders per day, kept current by changing only what a delivery affects.

Both tables are written in parts, one for each delivery: the orders that it changed,
and the daily rows that changed with them.  The newest row of a key counts; a daily
row without orders is gone.  Applying a delivery again finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import epoch_utc_date
from lakeshelf.plans import inputs
from lakeshelf.plans.inputs import ORDER_COLUMNS
from lakeshelf.plans.orders import first_landed_copies
from lakeshelf.streaming.parts import newest_rows, part_table, write_part
from lakeshelf.workspace import create_run_namespace, run_folder

ORDERS_SCHEMA = "order_id string, customer_id string, order_date date, copies bigint, delivery int"
DAYS_SCHEMA = "customer_id string, order_date date, orders bigint, copies bigint, last_changed int"
DAY_KEYS = ["customer_id", "order_date"]


def uncontested(corrections: DataFrame) -> DataFrame:
    """Corrections of orders that have only one; contradictory ones leave their order as it was."""
    single = corrections.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"), F.any_value(F.struct(*ORDER_COLUMNS)).alias("row"))
    return single.where("versions = 1").select("row.*")


def apply_delivery(spark: SparkSession, orders: DataFrame, number: int, orders_table: str, days_table: str) -> None:
    """Bring the daily rows up to date with new and changed ``orders`` (one row each).

    ``number`` counts the deliveries from 1.  A delivery that was cut off can be
    applied again under its number.
    """
    orders_at = part_table(spark, orders_table, spark.createDataFrame([], ORDERS_SCHEMA).schema)
    days_at = part_table(spark, days_table, spark.createDataFrame([], DAYS_SCHEMA).schema)
    now = orders.select("order_id", "customer_id", epoch_utc_date(F.col("order_timestamp")).alias("order_date"), F.coalesce("quantity", F.lit(0)).alias("copies"))
    before = newest_rows(spark.table(orders_table).where(F.col("delivery") < number), ["order_id"], "delivery")
    values = ["customer_id", "order_date", "copies"]
    met = now.select("order_id", F.struct(*values).alias("new")).join(before.select("order_id", F.struct(*values).alias("old")), "order_id", "left")
    # Both tables need the changed orders; stored, they are looked for once.
    found = run_folder(spark, "changed-orders")
    met.where(~F.col("new").eqNullSafe(F.col("old"))).write.parquet(found)
    changed = spark.read.parquet(found)
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    moves = changed.select(F.explode(sides).alias("move")).where("move.row is not null").select("move.sign", "move.row.*")
    sums = moves.groupBy(*DAY_KEYS).agg(F.sum("sign").alias("more_orders"), F.sum(F.col("sign") * F.col("copies")).alias("more_copies"))
    sums = sums.where("more_orders != 0 or more_copies != 0").alias("s")
    days = newest_rows(spark.table(days_table).where(F.col("last_changed") < number), DAY_KEYS, "last_changed").alias("d")
    same = F.col("s.customer_id").eqNullSafe(F.col("d.customer_id")) & F.col("s.order_date").eqNullSafe(F.col("d.order_date"))
    result = sums.join(days, same, "left").select(
        "s.customer_id", "s.order_date", (F.coalesce("d.orders", F.lit(0)) + F.col("more_orders")).alias("orders"),
        (F.coalesce("d.copies", F.lit(0)) + F.col("more_copies")).alias("copies"), F.lit(number).alias("last_changed"))
    write_part(result, days_at, f"{number:010d}")
    write_part(changed.select("order_id", "new.*", F.lit(number).alias("delivery")), orders_at, f"{number:010d}")
    for table in (days_table, orders_table):
        spark.catalog.refreshTable(table)


def current_days(days: DataFrame) -> DataFrame:
    """The daily rows as they stand, each with the delivery that changed it last."""
    return newest_rows(days, DAY_KEYS, "last_changed").where("orders > 0")


def customer_days_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and copies per customer and day, after the first delivery and its corrections."""
    ns, _ = create_run_namespace(spark, "days")
    tables = f"{ns}.current_orders", f"{ns}.customer_days"
    first = first_landed_copies(inputs.orders(spark, tables_dir), ["order_id", "order_timestamp", "customer_id", "quantity"])
    apply_delivery(spark, first, 1, *tables)
    corrections = inputs.order_updates(spark, tables_dir).subtract(inputs.order_rows(spark, tables_dir))
    apply_delivery(spark, uncontested(corrections), 2, *tables)
    return current_days(spark.table(tables[1]))


# ----------------------------------------------------- result SQL (DuckDB)

CUSTOMER_DAYS_REFRESH_SQL = """
WITH corrections AS (SELECT order_id, order_timestamp, customer_id, quantity, books FROM order_updates
                     EXCEPT SELECT order_id, order_timestamp, customer_id, quantity, books FROM book_orders),
single AS (SELECT * FROM corrections WHERE order_id IN (SELECT order_id FROM corrections GROUP BY order_id HAVING count(*) = 1)),
first_orders AS (SELECT DISTINCT ON (order_id) order_id, order_timestamp, customer_id, quantity FROM book_orders ORDER BY order_id, landing_file),
later_orders AS (SELECT * FROM first_orders WHERE order_id NOT IN (SELECT order_id FROM single)
                 UNION ALL SELECT order_id, order_timestamp, customer_id, quantity FROM single),
days AS (SELECT 1 AS delivery, * FROM first_orders UNION ALL SELECT 2, * FROM later_orders),
sums AS (SELECT delivery, customer_id, DATE '1970-01-01' + CAST(floor(order_timestamp / 86400) AS INTEGER) AS order_date,
                count(*) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS copies FROM days GROUP BY ALL)
SELECT n.customer_id, n.order_date, n.orders, n.copies, CASE WHEN o.orders = n.orders AND o.copies = n.copies THEN 1 ELSE 2 END AS last_changed
FROM sums n LEFT JOIN sums o ON o.delivery = 1 AND o.customer_id IS NOT DISTINCT FROM n.customer_id AND o.order_date IS NOT DISTINCT FROM n.order_date
WHERE n.delivery = 2
"""
