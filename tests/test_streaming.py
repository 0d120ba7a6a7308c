"""Incremental jobs across deliveries and restarts."""

import json
import os
import tempfile

import pytest
from pyspark.sql.types import StructType
from lakeshelf.streaming.ingest import infer_json_schema
from lakeshelf.workspace import create_run_namespace

ORDER_SCHEMA = ("order_id string, order_timestamp bigint, customer_id string, quantity bigint, "
                "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>")


def land(spark, root, day, name, rows):
    """Write made-up orders as one landing file."""
    path = os.path.join(root, "orders-raw", day)
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(tmp + "/o")
    os.makedirs(path, exist_ok=True)
    part = [f for f in os.listdir(tmp + "/o") if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, "o", part), os.path.join(path, name))


def order(i, customer="C1", quantity=2, ts=1700000000):
    return (f"{i:06d}", ts, customer, quantity, [("B01", quantity, None if quantity is None else 10 * quantity)])


def write_feed(root, name, lines):
    path = os.path.join(root, "orders-json", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write("\n".join(lines) + "\n")


def feed_line(i, ts=1700000000, **extra):
    d = {"order_id": f"{i}", "order_timestamp": ts, "customer_id": "C1", "quantity": 1,
         "books": [{"book_id": "B01", "quantity": 1, "subtotal": 9}]}
    d.update(extra)
    return json.dumps(d)


def test_json_schema_inference_votes(spark):
    lines = spark.createDataFrame([(feed_line(i),) for i in range(8)] + [(feed_line(9, quantity="2"),),
                                                                       (feed_line(10, coupon_code="Z"),)], "value string")
    schema = infer_json_schema(lines)
    assert schema.simpleString() == ("struct<books:array<struct<book_id:string,quantity:bigint,subtotal:bigint>>,"
                                     "customer_id:string,order_id:string,order_timestamp:bigint,quantity:bigint>")
    assert infer_json_schema(lines, infer_types=False).simpleString() == (
        "struct<books:string,customer_id:string,order_id:string,order_timestamp:string,quantity:string>")


def test_replayed_batches_change_nothing(spark):
    from lakeshelf.streaming.dedup import FirstArrivalWriter
    from lakeshelf.streaming.sinks import CompleteBatchWriter, VersionedBatchAppender, ensure_table
    from lakeshelf.tables.versioned import VersionedTable

    ns, root = create_run_namespace(spark, "r")
    batch = spark.createDataFrame([("1", "a.json"), ("1", "b.json"), ("2", "a.json")], "k string, f string")

    table = VersionedTable.create(spark, f"{root}/v", batch.schema)
    append = VersionedBatchAppender(table, "s1")
    append(batch, 0)
    append(batch, 0)
    assert table.read().count() == 3 and table.latest_version() == 1

    ensure_table(spark, f"{ns}.complete", batch.schema)
    complete = CompleteBatchWriter(f"{ns}.complete")
    complete(batch, 5)
    complete(batch, 5)
    spark.catalog.refreshTable(f"{ns}.complete")
    assert spark.table(f"{ns}.complete").count() == 3

    ensure_table(spark, f"{ns}.first", batch.schema)
    first = FirstArrivalWriter(f"{ns}.first", "k", "f", ["k", "f"])
    first(batch, 0)
    spark.catalog.refreshTable(f"{ns}.first")
    first(batch, 0)
    spark.catalog.refreshTable(f"{ns}.first")
    assert sorted(tuple(r) for r in spark.table(f"{ns}.first").collect()) == [("1", "a.json"), ("2", "a.json")]
