"""Delivered files applied to their tables."""

import json
import os
import tempfile

import pytest

from lakeshelf.plans.deliveries import apply_deliveries
from lakeshelf.sources import files
from lakeshelf.tables.versioned import VersionedTable

# Made-up customers, books and orders.
CUSTOMERS = [("1", None, "p", "t0"), ("1", None, "q", "t0"), ("2", "b@x", "p", "t0"), ("3", None, None, "t0"), ("4", "", "p", "t0")]
BOOKS = [("B1", "Old", "A", "Computer Science", 1.0), ("B2", None, None, "Fiction", None)]
ORDERS = [("o1", 5), ("o1", 5)]
NEW_CUSTOMERS = [{"customer_id": "1", "email": "a@x", "updated": "t1"}, {"customer_id": "2", "email": "c@x"}, {"customer_id": "3", "email": None},
                 {"customer_id": None, "email": "", "profile": "{\"a\": \"x\ny;\"}"}, {"customer_id": "4", "email": "d@x"}, {"customer_id": "5"}]
NEW_BOOKS = [("B1", "Old", "A", "Computer Science", 2.0), ("B1", 'New "title";\nsecond line', "A", "Computer Science", 2.0), ("B3", "", None, "Computer Science", 0.1),
             ("B4", "t", None, "computer science", 1.0), ("B2", None, "", "Computer Science", None)]


@pytest.fixture
def tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def table(name, rows, schema):
        return VersionedTable.create_as(spark, f"{root}/{name}", spark.createDataFrame(rows, schema), name)

    made = (table("customers", CUSTOMERS, "customer_id string, email string, profile string, updated string"),
            table("books", BOOKS, files.BOOK_SCHEMA), table("orders", ORDERS, "order_id string, n long"))
    files.write_csv(spark.createDataFrame(NEW_BOOKS, files.BOOK_SCHEMA).repartition(2), f"{root}/new-books")
    spark.createDataFrame(ORDERS, "order_id string, n long").write.parquet(f"{root}/new-orders")
    return root, made


def deliver_customers(root, rows):
    folder = tempfile.mkdtemp(dir=root)
    with open(os.path.join(folder, "part.json"), "w") as out:
        out.writelines(json.dumps(r) + "\n" for r in rows)
    return folder


def test_deliveries_are_applied(spark, tables):
    root, made = tables
    report = apply_deliveries(spark, *made, deliver_customers(root, NEW_CUSTOMERS), f"{root}/new-books", f"{root}/new-orders")
    assert sorted(map(tuple, report.collect())) == [("books", True, 2, 3, 0, 5), ("customers", True, 5, 2, 2, 7), ("orders", True, 2, 2, 0, 4)]
    customers = {tuple(r) for r in made[0].read().collect()}
    assert customers == {("1", "a@x", "p", "t1"), ("1", "a@x", "q", "t1"), ("2", "b@x", "p", "t0"), ("3", None, None, "t0"), ("4", "", "p", "t0"),
                         (None, "", "{\"a\": \"x\ny;\"}", None), ("5", None, None, None)}
    assert {tuple(r) for r in made[1].read().collect()} == {*BOOKS, NEW_BOOKS[1], NEW_BOOKS[2], NEW_BOOKS[4]}
    assert [t.latest_version() for t in made] == [1, 1, 1]


def test_an_ambiguous_delivery_leaves_its_table_alone(spark, tables):
    root, made = tables
    report = apply_deliveries(spark, *made, deliver_customers(root, NEW_CUSTOMERS + NEW_CUSTOMERS[:1]), f"{root}/new-books", f"{root}/new-orders")
    assert sorted(map(tuple, report.collect())) == [("books", True, 2, 3, 0, 5), ("customers", False, 5, 0, 0, 5), ("orders", True, 2, 2, 0, 4)]
    assert made[0].latest_version() == 0


def test_a_damaged_file_inserts_nothing(spark, tables):
    root, made = tables
    folder = deliver_customers(root, NEW_CUSTOMERS)
    with open(os.path.join(folder, "damaged.json"), "w") as out:
        out.write('{"customer_id": "9", "ema')
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        apply_deliveries(spark, *made, folder, f"{root}/new-books", f"{root}/new-orders")
    assert made[0].read().count() == 5
