"""Z-order values for clustering a table on several columns.

Each column is cut into at most ``2**bits`` ranges whose boundaries come from
a bounded sample of its values (at most ``2**bits`` boundaries per column
reach the driver).  A row's range number per column is the count of
boundaries below its value (nulls first), and the Z-value interleaves the
bits of those range numbers, so rows close in every column get close
Z-values.  Range-partitioning on the Z-value then gives files that each
cover a small box of the column space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS_PER_BOUNDARY = 20


def range_boundaries(df: DataFrame, column: str, buckets: int, seed: int = 11) -> list:
    """Up to ``buckets - 1`` increasing boundaries from a bounded sample."""
    total = df.count()
    if total == 0:
        return []
    want = buckets * SAMPLE_ROWS_PER_BOUNDARY
    fraction = min(1.0, want / total)
    values = sorted(r[0] for r in df.select(column).sample(fraction=fraction, seed=seed)
                    .where(F.col(column).isNotNull()).limit(want * 2).collect())
    if not values:
        return []
    step = max(1, len(values) // buckets)
    picked = values[step::step][: buckets - 1]
    out = []
    for v in picked:
        if not out or v > out[-1]:
            out.append(v)
    return out


def range_number(column: str, boundaries: list) -> Column:
    """How many boundaries lie below the value (0 for null)."""
    if not boundaries:
        return F.lit(0).cast("long")
    array = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(array, lambda b: b < F.col(column))).cast("long")


def z_value(ranges: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each range number into one long."""
    dims = len(ranges)
    terms = []
    for bit in range(bits):
        for j, r in enumerate(ranges):
            position = bit * dims + j
            terms.append(F.shiftleft(F.shiftright(r, bit).bitwiseAND(F.lit(1)), position))
    z = terms[0]
    for t in terms[1:]:
        z = z.bitwiseOR(t)
    return z


def with_z_value(df: DataFrame, columns: Sequence[str], bits: int = 8, name: str = "__z") -> DataFrame:
    """``df`` with a Z-value column over ``columns`` (bits * len(columns) <= 63)."""
    bits = min(bits, 63 // max(1, len(columns)))
    ranges = [range_number(c, range_boundaries(df, c, 2 ** bits)) for c in columns]
    return df.withColumn(name, z_value(ranges, bits))
