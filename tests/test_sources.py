"""Raw-file readers and writers: CSV round trips, globs, default-option
reads, file listings and external-table refresh."""

import os
import tempfile

from pyspark.sql import functions as F
from lakeshelf.sources import files

# Made-up catalog rows with the awkward values a book export can hold.
BOOKS = [
    ("B01", "Semi; colon", "Ann Lee", "Computer Science", 10.5),
    ("B02", 'Quote "inside" title', "Bo, Jr.", " padded ", 0.0),
    ("B03", "Comma, in title", None, "computer science", None),
    ("B04", "", "Ōtani ヒイヤ", None, 12.345678901234),
    ("B05", "  spaces around  ", "X", "Fiction", 1e-7),
]


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "books-csv")


def export(spark, path):
    df = spark.createDataFrame(BOOKS, files.BOOK_SCHEMA)
    files.write_csv(df.repartition(2), path, mode="errorifexists")
    # Give the part files export names, as the delivered export has.
    for i, name in enumerate(sorted(n for n in os.listdir(path) if n.startswith("part-") and n.endswith(".csv"))):
        os.rename(os.path.join(path, name), os.path.join(path, f"export_{i:03d}.csv"))


def test_csv_round_trip_is_exact(spark):
    path = folder()
    export(spark, path)
    back = files.read_csv_typed(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(BOOKS)


def test_raw_read_keeps_text_up_to_first_comma(spark):
    path = folder()
    export(spark, path)
    raw = files.read_csv_raw(spark, path)
    assert raw.columns == ["_c0"]
    lines = files.read_text(spark, path).where(F.col("value") != "")
    want = sorted(r[0] for r in lines.select(F.split("value", ",")[0]).collect())
    assert sorted(r[0] for r in raw.collect()) == want


def test_file_inventory_skips_markers_and_hidden_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "orders-raw", "2024-01-01"))
    spark.range(5).write.parquet(os.path.join(root, "staging"))
    for name in ("a.parquet", "_SUCCESS", ".a.parquet.crc"):
        with open(os.path.join(root, "orders-raw", "2024-01-01", name), "wb") as out:
            out.write(b"1234")
    inv = files.file_inventory(spark, os.path.join(root, "orders-raw")).collect()
    assert [(r["path"].endswith("orders-raw/2024-01-01/a.parquet"), r["size"]) for r in inv] == [(True, 4)]


def test_relative_path(spark):
    df = spark.createDataFrame([("file:/x/root/orders-raw/d/f.parquet",), ("file:/y/f.parquet",)], "p string")
    got = [r[0] for r in df.select(files.relative_path(F.col("p"), "file:/x/root")).collect()]
    assert got == ["orders-raw/d/f.parquet", None]
