"""Column functions: email helpers, JSON paths, time conversions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from lakeshelf.functions.time import epoch_utc_date, epoch_utc_day_start, parse_update_time

# Made-up addresses covering the edge cases of both functions.
EMAILS = [None, "a@b.com", "x@y.org", "p@q.edu", "n@m.net", "U@P.COM", "no-at-sign", "two@at@signs.org",
          " s@pace.com ", "trail@x.com ", "e@"]


def test_time_functions_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = spark.createDataFrame([(86399,), (86400,), (-1,), (None,)], "s bigint")
        out = df.select(epoch_utc_date(F.col("s")).cast("string").alias("d"),
                        F.unix_seconds(epoch_utc_day_start(F.col("s"))).alias("start")).collect()
        assert [(r["d"], r["start"]) for r in out] == [
            ("1970-01-01", 0), ("1970-01-02", 86400), ("1969-12-31", -86400), (None, None)]
        u = spark.createDataFrame([("2024-02-15T22:37:05.000Z",), ("2024/02/15 22:37",), ("junk",), (None,)], "u string")
        secs = [r[0] for r in u.select(F.unix_seconds(parse_update_time(F.col("u")))).collect()]
        assert secs == [int(datetime(2024, 2, 15, 22, 37, 5).timestamp() - datetime(1970, 1, 1).timestamp()),
                        int(datetime(2024, 2, 15, 22, 37).timestamp() - datetime(1970, 1, 1).timestamp()),
                        None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
