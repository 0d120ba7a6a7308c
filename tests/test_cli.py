"""The command-line runner."""

import os
import tempfile

from lakeshelf.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"daily_book_sales", "top_books_by_copies", "staff_table_versions"} <= set(jobs)
    assert "orders" not in jobs and "staff_through_raise" not in jobs


def test_run_writes_the_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    main(["run", "top_books_by_copies", os.path.join(data_root, "sf0.001"), "--show", "0", "--output", out])
    assert spark.read.parquet(out).count() == 10
