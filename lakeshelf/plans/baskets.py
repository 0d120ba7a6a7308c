"""Which books customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.plans import inputs
from lakeshelf.plans.orders import order_lines


def bought_together(orders: DataFrame) -> DataFrame:
    """For each pair of books in one order, how often that happens and how far
    it exceeds chance (lift: 1 is chance).

    An order's rows are brought together first, so replays and repeated lines
    count once.  Pairs are made within one order only, and counted before they
    are shuffled, so the best sellers' pairs do not pile up in one task.
    """
    lines = order_lines(orders, "order_id").select("order_id", F.col("book.book_id").alias("book_id"))
    baskets = (lines.where(F.col("order_id").isNotNull() & F.col("book_id").isNotNull())
               .groupBy("order_id").agg(F.array_sort(F.collect_set("book_id")).alias("basket")))
    placed = baskets.select("basket", F.posexplode("basket").alias("place", "book_a"))
    later = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs = (placed.select("book_a", F.explode(later).alias("book_b"))
             .groupBy("book_a", "book_b").agg(F.count(F.lit(1)).alias("orders_together")))
    books = baskets.select(F.explode("basket").alias("book")).groupBy("book").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select(F.count(F.lit(1))).scalar()
    counted = (pairs.join(books.select(F.col("book").alias("book_a"), F.col("orders").alias("orders_a")), "book_a")
               .join(books.select(F.col("book").alias("book_b"), F.col("orders").alias("orders_b")), "book_b"))
    lift = (F.col("orders_together") * total).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("book_a", "book_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def books_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of books that orders hold together, with their lift, for recommendations."""
    return bought_together(inputs.orders(spark, tables_dir))


# ----------------------------------------------------- result SQL (DuckDB)

BOOKS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT order_id, unnest(books).book_id AS book_id FROM book_orders),
held AS (SELECT DISTINCT order_id, book_id FROM lines WHERE order_id IS NOT NULL AND book_id IS NOT NULL),
books AS (SELECT book_id, count(*) AS orders FROM held GROUP BY book_id),
pairs AS (SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.book_id < b.book_id GROUP BY ALL)
SELECT book_a, book_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together * (SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs JOIN books a ON a.book_id = book_a JOIN books b ON b.book_id = book_b
"""
