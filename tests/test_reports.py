"""Jobs whose answers are approximate or partly open, checked against exact
or brute-force versions on the odd and sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F
from lakeshelf.functions.time import epoch_utc_date, utc_month_start
from lakeshelf.plans import inputs, orders

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_customers_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    est = {r[0]: r[1] for r in orders.approx_daily_distinct_customers(spark, d).collect()}
    o = inputs.orders(spark, d).where(F.col("order_timestamp").isNotNull())
    exact = {r[0]: r[1] for r in o.groupBy(epoch_utc_date(F.col("order_timestamp"))).agg(
        F.countDistinct("customer_id")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.06 * n, (day, est[day], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_actual_values_within_rank_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["month"]: r for r in orders.approx_order_value_quantiles(spark, d).collect()}
    o = orders.distinct_orders(inputs.orders(spark, d)).where(
        F.col("order_timestamp").isNotNull() & (F.size("books") > 0))
    values = (o.select(utc_month_start(F.col("order_timestamp")).alias("m"),
                       orders.lines_value(F.col("books")).alias("v"))
              .groupBy("m").agg(F.collect_list("v").alias("vs")).collect())
    assert set(got) == {r["m"] for r in values}
    for r in values:
        vs = sorted(r["vs"])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[r["m"]][col]
            assert v in vs
            below = sum(1 for x in vs if x < v) / len(vs)
            at_or_below = sum(1 for x in vs if x <= v) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01
