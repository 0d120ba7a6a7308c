"""Streams of landed orders: hourly sales, orders that wait for customers, and rules for the feed."""

import datetime as dt
import json
import os
import tempfile

import pytest

from lakeshelf.streaming import hourly
from lakeshelf.streaming.expectations import expectation_counts, run_feed_expectations
from lakeshelf.streaming.hourly import run_hourly_sales
from lakeshelf.streaming.waiting import customer_arrivals, run_waiting_orders
from lakeshelf.workspace import create_run_namespace

ORDER = "order_id string, order_timestamp long, customer_id string, quantity long, books array<struct<book_id: string, quantity: long, subtotal: long>>"
HOUR, DAY = 3600, 86400
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FIRST = int(START.timestamp())


@pytest.fixture
def landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ns, _ = create_run_namespace(spark, "streams")

    def land(day, *rows):
        folder = f"{root}/orders-raw/{(START + dt.timedelta(days=day)).date()}"
        spark.createDataFrame(rows, ORDER).coalesce(1).write.mode("append").parquet(folder)

    return root, ns, land


def test_hourly_sales(spark, landing, monkeypatch):
    root, ns, land = landing

    def run():
        run_hourly_sales(spark, f"{root}/orders-raw/*/*.parquet", f"{ns}.hourly", f"{ns}.aside", f"{root}/checkpoint")

    # Made-up orders.
    land(0, ("1", FIRST + 5, "c", 2, [("b", 2, 10), ("b", 1, None)]), ("2", FIRST + HOUR - 1, None, None, None), ("3", None, "c", 1, []))
    run()
    land(7, ("4", FIRST + HOUR, "c", 1, [("b", 1, 7), None]), ("5", FIRST + 6, "c", 1, []))
    land(8, ("6", FIRST + DAY - 1, "c", 9, []), ("7", FIRST + DAY, "c", 1, []), ("8", FIRST + 30 * DAY, "c", 1, []))
    write, broken = hourly.write_part, []

    def fail_once(rows, location, name):
        write(rows, location, name)
        if "parts" in location and not broken:
            broken.append(name)
            raise OSError("the disk went away")

    monkeypatch.setattr(hourly, "write_part", fail_once)
    with pytest.raises(Exception, match="disk went away"):
        run()
    run()
    run()
    got = sorted((int((r["hour_start"].replace(tzinfo=dt.timezone.utc) - START).total_seconds()) // HOUR, *r[1:]) for r in spark.table(f"{ns}.hourly").collect())
    assert got == [(0, 3, 3, 10), (1, 1, 1, 7), (24, 1, 1, 0), (720, 1, 1, 0)]
    assert {r["order_id"] for r in spark.table(f"{ns}.aside").collect()} == {"3", "6"}


@pytest.mark.parametrize("runs", [[0, 3, 20, 31, 45, 80], [80], [20, 20, 45, 80]])
def test_orders_wait_for_customers(spark, landing, runs):
    root, ns, land = landing
    day = [(START + dt.timedelta(days=n)).date() for n in range(100)]
    # Made-up customers: "old" has no readable time in one row, "late" comes on day 30, "never" is unknown.
    customers = spark.createDataFrame([("old", f"{day[50]}T00:00:00.000Z"), ("old", None), ("late", f"{day[30]}T23:00:00.000Z"), ("late", f"{day[60]}T00:00:00.000Z"),
                                       ("late", f"{day[30]}T23:00:00.000Z"), (None, None)], "customer_id string, updated string")
    orders = {0: [("1", "old"), ("2", "late"), ("3", "never"), ("4", None)], 20: [("5", "late"), ("6", "LATE")], 40: [("7", "late"), ("8", "old")]}
    landed = set()
    for today in runs:
        for at in sorted(orders.keys() - landed):
            if at <= today:
                land(at, *((o, None, c, 1, None) for o, c in orders[at]))
                landed.add(at)
        run_waiting_orders(spark, f"{root}/orders-raw/*/*.parquet", customer_arrivals(customers), day[today], f"{ns}.orders", f"{root}/checkpoint")
    released = {(r["order_id"], r["released_on"]) for r in spark.table(f"{ns}.orders_released").collect()}
    assert released == {("1", day[0]), ("2", day[30]), ("5", day[30]), ("7", day[40]), ("8", day[40])}
    expired = [(r["order_id"], r["released_on"]) for r in spark.table(f"{ns}.orders_expired").collect()]
    assert sorted(expired) == [("3", None), ("4", None), ("6", None)]
    assert spark.table(f"{ns}.orders_released").count() == 5


def test_feed_rules(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ns, _ = create_run_namespace(spark, "rules")

    def deliver(name, *rows):
        os.makedirs(f"{root}/feed", exist_ok=True)
        with open(f"{root}/feed/{name}.json", "w") as out:
            out.writelines((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in rows)

    def run():
        run_feed_expectations(spark, f"{root}/feed/*.json", f"{ns}.orders", f"{ns}.counts", f"{root}/checkpoint")
        return {tuple(r)[:2]: tuple(r)[2:] for r in expectation_counts(spark.table(f"{ns}.counts")).collect()}

    # Made-up feed lines; 1609459200 is the first second of 2021, which is too early.
    good = {"order_id": "1", "order_timestamp": 1700000000, "customer_id": "c", "quantity": 1}
    deliver("a", good, good, "", "{broken")
    assert run() == {(1, "valid_date"): ("drop", 2, 0, 2), (1, "positive_quantity"): ("drop", 2, 0, 2), (1, "has_customer"): ("warn", 2, 0, 2)}
    deliver("b", good, {**good, "order_timestamp": 1609459200, "quantity": 0}, {**good, "order_timestamp": "2024"}, {**good, "customer_id": None}, {**good, "quantity": "3"})
    for _ in range(2):
        found = run()
        assert {k: v for k, v in found.items() if k[0] == 2} == {(2, "valid_date"): ("drop", 5, 2, 2), (2, "positive_quantity"): ("drop", 5, 2, 2), (2, "has_customer"): ("warn", 5, 1, 2)}
        assert len(found) == 6 and spark.table(f"{ns}.orders").count() == 4
