"""Sessions in batch and as a stream, distinct customers from sketches, and the as-of join's plan."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans import customer_activity as activity
from lakeshelf.plans import customer_days, inputs
from lakeshelf.streaming.parts import newest_rows
from lakeshelf.workspace import create_run_namespace
from tests.compare import duckdb_rows

DAY = 86400


def orders(spark, rows):
    return spark.createDataFrame([(c, t, q) for c, t, q in rows], "customer_id string, order_timestamp long, quantity long")


def found(sessions):
    return sorted((r["customer_id"], int(r["session_start"].replace(tzinfo=dt.timezone.utc).timestamp()), int(r["session_end"].replace(tzinfo=dt.timezone.utc).timestamp()),
                   r["orders"], r["copies"]) for r in sessions.collect())


# Made-up orders; a gap of exactly a day parts sessions.
EARLY = [("a", 0, 1), ("a", DAY, 2), ("a", 3 * DAY - 2, None), ("b", 5, 1), (None, 5, 1), ("b", None, 1), ("A", 10, 1)]
LATE = [("a", 2 * DAY - 1, 4), ("b", 5, 1)]
SESSIONS = [("A", 10, 10, 1, 1), ("a", 0, 0, 1, 1), ("a", DAY, 3 * DAY - 2, 3, 6), ("b", 5, 5, 2, 2)]


def test_sessions(spark):
    assert found(activity.order_sessions(orders(spark, EARLY + LATE))) == SESSIONS


def test_streamed_sessions_take_late_orders(spark):
    ns, root = create_run_namespace(spark, "sessions")
    for rows in (EARLY, LATE):
        orders(spark, rows).write.mode("append").saveAsTable(f"{ns}.orders")
        activity.run_order_sessions(spark, spark.readStream.table(f"{ns}.orders"), f"{ns}.sessions", f"{root}/checkpoint")
    assert found(spark.table(f"{ns}.sessions")) == SESSIONS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = {r[:2]: r[2] for r in duckdb_rows(tables_dir, activity.DISTINCT_CUSTOMERS_SQL)}
    got = {(r["period"], r["period_start"]): r["customers_estimate"] for r in activity.distinct_customers_by_period(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_sketches_answer_any_run_of_days(spark, medium_dir):
    rows = inputs.orders(spark, medium_dir)
    sketches = activity.daily_customer_sketches(rows).where("order_date between '2023-03-05' and '2023-11-17'")
    estimate = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0]
    exact = rows.where("order_timestamp >= 1677974400 and order_timestamp < 1700265600").select("customer_id").where("customer_id is not null").distinct().count()
    assert abs(estimate - exact) <= 0.05 * exact
    nobody = activity.distinct_customers(activity.daily_customer_sketches(orders(spark, [(None, 0, 1)])))
    assert {r["customers_estimate"] for r in nobody.collect()} == {0.0}


def test_as_of_join_has_no_cross_join(spark, medium_dir):
    plan = activity.orders_profile_as_of(spark, medium_dir)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_customer_days_change_once(spark):
    def delivery(*rows):
        return spark.createDataFrame(rows, "order_id string, customer_id string, order_timestamp long, quantity long")

    ns, _ = create_run_namespace(spark, "days")
    tables = f"{ns}.orders", f"{ns}.days"
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)

    def days():
        return sorted(map(tuple, customer_days.current_days(spark.table(tables[1])).collect()), key=str)

    customer_days.apply_delivery(spark, delivery(("1", "a", 0, 2), ("2", "a", 5, None), ("3", None, None, 1), ("4", "b", 0, 1), ("5", "c", 0, 1)), 1, *tables)
    assert days() == [("a", first, 2, 2, 1), ("b", first, 1, 1, 1), ("c", first, 1, 1, 1), (None, None, 1, 1, 1)]
    moved = delivery(("1", "a", DAY, 2), ("4", "c", 0, 1), ("6", None, None, 0), ("5", "c", 9, 1))
    want = [("a", first, 1, 0, 2), ("a", second, 1, 2, 2), ("c", first, 2, 2, 2), (None, None, 2, 1, 2)]
    customer_days.apply_delivery(spark, moved, 2, *tables)
    assert days() == want
    customer_days.apply_delivery(spark, moved, 2, *tables)  # cut off and applied again
    customer_days.apply_delivery(spark, moved, 3, *tables)  # delivered twice
    assert days() == want
    assert newest_rows(spark.table(tables[0]), ["order_id"], "delivery").count() == 6
