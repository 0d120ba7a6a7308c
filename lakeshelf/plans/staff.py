"""Versioned staff table: row changes, time travel, restore, history,
detail, compaction, clustering and retention; and a table in a namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeshelf.plans import inputs
from lakeshelf.sources import fs
from lakeshelf.tables.catalog import save_table
from lakeshelf.tables.versioned import (RetentionTooShortError, VersionedTable, VersionExpiredError)
from lakeshelf.workspace import create_run_namespace, run_folder

STAFF_SCHEMA = "id bigint, name string, salary double"
RAISE = 100


def raise_a_names(table: VersionedTable) -> int:
    """UPDATE staff SET salary = salary + 100 WHERE name LIKE 'A%'."""
    return table.update({"salary": F.col("salary") + F.lit(RAISE)}, F.col("name").like("A%"),
                        description="name LIKE 'A%'")


def staff_through_raise(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """Versions 0 create, 1 insert all staff rows, 2 raise A-names."""
    table = VersionedTable.create(spark, run_folder(spark, "staff"), STAFF_SCHEMA, "staff")
    table.append(inputs.staff(spark, tables_dir).select("id", "name", "salary"))
    raise_a_names(table)
    return table


def staff_through_restore(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """... then 3 delete all rows and 4 restore version 2."""
    table = staff_through_raise(spark, tables_dir)
    table.delete()
    table.restore(2)
    return table


def version_changes(table: VersionedTable, old: int, new: int, key: str = "id") -> DataFrame:
    """Rows that differ between two versions of a table with one row per ``key``.

    Returns the key, ``change`` (insert, update or delete, going from ``old`` to
    ``new``), and every other column as old_ and new_ values.  What versions in
    between did does not matter.
    """
    others = [c for c in table.read(new).columns if c != key]
    before, after = (table.read(v).select(F.col(key).alias(f"{side}_key"), *[F.col(c).alias(f"{side}_{c}") for c in others])
                     for v, side in ((old, "old"), (new, "new")))
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("old_key").isNull(), "insert").when(F.col("new_key").isNull(), "delete")
              .when(~same, "update"))
    met = before.join(after, F.col("old_key") == F.col("new_key"), "full_outer").withColumn("change", change)
    values = [f"{side}_{c}" for c in others for side in ("old", "new")]
    return met.where(F.col("change").isNotNull()).select(F.coalesce("old_key", "new_key").alias(key), "change", *values)


def staff_salary_raise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after raising A-names by 100 (version 2 of a versioned staff table)."""
    return staff_through_raise(spark, tables_dir).read()


def staff_delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DELETE FROM staff WHERE salary < 3000, as a new version."""
    table = VersionedTable.create(spark, run_folder(spark, "staff"), STAFF_SCHEMA, "staff")
    table.append(inputs.staff(spark, tables_dir).select("id", "name", "salary"))
    table.delete(F.col("salary") < 3000, description="salary < 3000")
    return table.read()


def staff_time_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version 1 read back after version 2 exists (``staff@v1``)."""
    table = staff_through_raise(spark, tables_dir)
    return table.read_spec("staff@v1")


def staff_restore_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after deleting everything and restoring version 2 (version 4)."""
    return staff_through_restore(spark, tables_dir).read()


def staff_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, commit time and operation of versions 0 to 4."""
    return staff_through_restore(spark, tables_dir).history().select("version", "timestamp", "operation")


def staff_table_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, format, location, data files and bytes of a loaded staff table."""
    table = VersionedTable.create(spark, run_folder(spark, "staff"), STAFF_SCHEMA, "staff")
    table.append(inputs.staff(spark, tables_dir).select("id", "name", "salary"))
    return table.detail()


def staff_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sequence: 0-4 as above, 5 compact and cluster on id, then
    expiry with the default retention (removes nothing) and with 0 hours and
    the override (removes what only old versions use)."""
    table = staff_through_restore(spark, tables_dir)
    table.cluster_by(["id"])
    table.vacuum()
    try:
        table.vacuum(0)
        raise AssertionError("a 0-hour retention must be refused without the override")
    except RetentionTooShortError:
        pass
    table.vacuum(0, allow_short_retention=True)
    return table.read()


def staff_vacuum_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0 create, 1 insert, 2 raise, 3 compact; then expire old files."""
    table = staff_through_raise(spark, tables_dir)
    table.compact()
    removed = table.vacuum()
    if removed:
        raise AssertionError("default retention removed recent files")
    try:
        table.vacuum(0)
        raise AssertionError("a 0-hour retention must be refused without the override")
    except RetentionTooShortError:
        pass
    table.vacuum(0, allow_short_retention=True)
    try:
        table.read(1)
        raise AssertionError("an expired version must not be readable")
    except VersionExpiredError:
        pass
    return table.read()


def namespace_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a namespace, make it current, load a managed table, read it by
    both names, drop it, and restore the previous current namespace.

    The rows read are kept as a table of this run (in a separate namespace)
    before the drop, and that copy is returned.
    """
    keep_ns, _ = create_run_namespace(spark, "nscopy")
    ns, _ = create_run_namespace(spark, "new_default")
    previous = spark.catalog.currentDatabase()
    spark.sql(f"DESCRIBE NAMESPACE EXTENDED {ns}").collect()
    spark.catalog.setCurrentDatabase(ns)
    try:
        spark.sql("CREATE TABLE staff_copy (id bigint, name string, salary double) USING parquet")
        inputs.staff(spark, tables_dir).select("id", "name", "salary").write.insertInto("staff_copy")
        qualified = spark.table(f"{ns}.staff_copy")
        plain = spark.table("staff_copy")
        if qualified.exceptAll(plain).limit(1).count() or plain.exceptAll(qualified).limit(1).count():
            raise AssertionError("qualified and unqualified reads differ")
        kept = save_table(qualified, f"{keep_ns}.staff_copy")
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {ns}.staff_copy").where("col_name = 'Location'").first()[1]
        spark.sql("DROP TABLE staff_copy")
        try:
            spark.table(f"{ns}.staff_copy")
            raise AssertionError("dropped table is still readable")
        except AnalysisException:
            pass
        if fs.exists(spark, location):
            raise AssertionError("a dropped managed table must lose its files")
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return kept


# ----------------------------------------------------- result SQL (DuckDB)

STAFF_AFTER_RAISE_SQL = """
SELECT id, name, CASE WHEN name LIKE 'A%' THEN salary + 100 ELSE salary END AS salary FROM staff
"""

STAFF_DELETE_ROWS_SQL = "SELECT id, name, salary FROM staff WHERE NOT coalesce(salary < 3000, false)"

STAFF_ORIGINAL_SQL = "SELECT id, name, salary FROM staff"
