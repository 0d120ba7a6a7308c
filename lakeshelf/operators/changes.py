"""Update, delete and merge as pure DataFrame transformations.

Each function takes the current rows and returns the rows after the change;
a versioned table then stores the result as a new version.  All of them are
single Spark plans: an update is one projection, a delete one filter, an
upsert one full outer join and an insert-only merge one anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def update_rows(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Rows where ``where`` is true get the assigned values.

    Every expression sees the old values of the row, so assignments may swap
    columns.  A null predicate leaves the row unchanged.
    """
    types = dict(df.dtypes)
    unknown = set(assignments) - set(types)
    if unknown:
        raise ValueError(f"unknown columns in update: {sorted(unknown)}")
    cols = []
    for name in df.columns:
        if name in assignments:
            value = assignments[name].cast(types[name])
            new = value if where is None else F.when(where, value).otherwise(F.col(name))
            cols.append(new.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows for which ``where`` is not true; without a predicate, no rows."""
    if where is None:
        return df.where(F.lit(False))
    return df.where(~F.coalesce(where, F.lit(False)))


def _matching_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.`{k}`") == F.col(f"{right}.`{k}`")
        cond = c if cond is None else cond & c
    return cond


def check_unique_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a target row would match more than one source row.

    Only keys repeated in the source are checked against the target, so the
    check shuffles the source keys once and joins a (normally empty) set.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = source.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    clash = repeated.join(target.select(*keys), list(keys), "left_semi").limit(1).collect()
    if clash:
        raise AmbiguousMergeError(
            f"several source rows match the same target row, e.g. key {tuple(clash[0])}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_set: Mapping[str, str] | None = None,
                 update_if: Column | None = None,
                 insert: bool = True,
                 insert_if: Column | None = None,
                 check: bool = True) -> DataFrame:
    """MERGE ... WHEN MATCHED [AND c] UPDATE SET ... WHEN NOT MATCHED [AND c] INSERT *.

    One full outer join on ``keys`` with a presence flag per side (a null key
    never matches, and the flags tell which side a row came from).
    ``update_set`` maps target column -> source column.  In ``update_if`` and
    ``insert_if`` refer to target columns as ``t.<name>`` and source columns
    as ``s.<name>``.  Raises :class:`AmbiguousMergeError` before anything is
    computed if a target row matches several source rows (unless ``check``
    is off because the caller already checked).
    """
    if check:
        check_unique_matches(target, source, keys)
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    joined = t.join(s, _matching_keys("t", "s", keys), "full")
    t_present = F.col("t.__t").isNotNull()
    s_present = F.col("s.__s").isNotNull()
    matched = t_present & s_present
    do_update = matched if update_if is None else matched & F.coalesce(update_if, F.lit(False))
    insert_cond = (~t_present) & s_present
    if insert_if is not None:
        insert_cond = insert_cond & F.coalesce(insert_if, F.lit(False))
    keep = t_present | (insert_cond if insert else F.lit(False))
    types = dict(target.dtypes)
    update_set = dict(update_set or {})
    cols = []
    for name in target.columns:
        current = F.col(f"t.`{name}`")
        if name in update_set:
            current = F.when(do_update, F.col(f"s.`{update_set[name]}`")).otherwise(current)
        value = F.when(t_present, current).otherwise(F.col(f"s.`{name}`"))
        cols.append(value.cast(types[name]).alias(name))
    return joined.where(keep).select(*cols)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      insert_if: Column | None = None) -> DataFrame:
    """Source rows that match no target row on ``keys`` (and pass ``insert_if``).

    MERGE ... WHEN NOT MATCHED [AND c] THEN INSERT *.  Nulls never match, so
    a source row with a null key is inserted.  The target is untouched, so a
    table only has to append the returned rows.
    """
    candidates = source if insert_if is None else source.where(F.coalesce(insert_if, F.lit(False)))
    target_keys = target.select(*keys)
    s = candidates.alias("s")
    k = target_keys.alias("k")
    return s.join(k, _matching_keys("s", "k", keys), "left_anti").select(*[F.col(f"s.`{c}`") for c in target.columns])
