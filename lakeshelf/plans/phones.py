"""Views of different scope over the phones table, and literal inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from lakeshelf.plans import inputs
from lakeshelf.tables.catalog import listing_frame, save_table, visible_objects
from lakeshelf.workspace import create_run_namespace

BRAND = "Orchard"

# Rows added by the literal insert, by position: id, name, brand, year.
NEW_PHONES = [
    (9000000001, "ORC Air 1", "Orchard", 2025),
    (9000000002, "NIM Pro 3", "Nimbus", 2025),
    (9000000003, "KES One 2", "Kestrel", 2025),
]


def load_phones(spark: SparkSession, tables_dir: str, namespace: str) -> str:
    """Store the phones rows as table ``<namespace>.phones``; returns its name."""
    table = f"{namespace}.phones"
    save_table(inputs.phones(spark, tables_dir).select("id", "name", "brand", "year"), table)
    return table


def define_brand_view(spark: SparkSession, table: str, view: str, brand: str = BRAND) -> DataFrame:
    """Stored view of one brand's phones, evaluated again on each read."""
    literal = brand.replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT id, name, brand, year FROM {table} WHERE brand = '{literal}'")
    return spark.table(view)


def define_brands_temp_view(spark: SparkSession, table: str, view: str = "phone_brands") -> DataFrame:
    """Session-scoped view of the distinct brands."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT DISTINCT brand FROM {table}")
    return spark.table(view)


def define_latest_global_view(spark: SparkSession, table: str, view: str = "latest_phones") -> DataFrame:
    """Application-wide view of phones newer than 2020, newest first."""
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW {view} AS "
              f"SELECT id, name, brand, year FROM {table} WHERE year > 2020 ORDER BY year DESC")
    return spark.table(f"global_temp.{view}")


def brand_phones_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored view of the Orchard phones over a phones table of this run."""
    ns, _ = create_run_namespace(spark, "phones")
    table = load_phones(spark, tables_dir, ns)
    return define_brand_view(spark, table, f"{ns}.orchard_phones")


def phone_brands_temp_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temporary view of the distinct phone brands."""
    ns, _ = create_run_namespace(spark, "phones")
    return define_brands_temp_view(spark, load_phones(spark, tables_dir, ns))


def latest_phones_global_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global temporary view of phones newer than 2020, newest first."""
    ns, _ = create_run_namespace(spark, "phones")
    return define_latest_global_view(spark, load_phones(spark, tables_dir, ns))


def phones_insert_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT INTO phones VALUES (...) by position, cast to the column types."""
    ns, _ = create_run_namespace(spark, "phones")
    table = load_phones(spark, tables_dir, ns)
    values = ", ".join("(" + ", ".join(repr(v) if isinstance(v, str) else str(v) for v in row) + ")"
                       for row in NEW_PHONES)
    spark.sql(f"INSERT INTO {table} VALUES {values}")
    return spark.table(table)


def phone_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the table and its three views in a session of their own, list
    what that session sees, check another session's view, then drop all.

    Returns the listing (a few catalog rows, built on the driver).
    """
    session = spark.newSession()
    ns, _ = create_run_namespace(session, "phoneviews")
    previous = session.catalog.currentDatabase()
    session.catalog.setCurrentDatabase(ns)
    try:
        table = load_phones(session, tables_dir, ns)
        define_brand_view(session, table, f"{ns}.orchard_phones")
        define_brands_temp_view(session, table)
        define_latest_global_view(session, table)
        seen = visible_objects(session, ns)
        other = {(d, n) for d, n, _ in visible_objects(session.newSession(), ns)}
        if ("", "phone_brands") in other or ("global_temp", "latest_phones") not in other:
            raise AssertionError("view scopes are not as declared")
        session.sql("DROP VIEW global_temp.latest_phones")
        session.sql("DROP VIEW phone_brands")
        session.sql(f"DROP VIEW {ns}.orchard_phones")
        try:
            session.sql(f"DROP VIEW {ns}.orchard_phones")
            raise AssertionError("dropping a view twice must fail")
        except AnalysisException:
            pass
        session.sql(f"DROP TABLE {ns}.phones")
    finally:
        session.catalog.setCurrentDatabase(previous)
    rows = [(("global_temp" if d == "global_temp" else ("" if t else d)), n, t) for d, n, t in seen]
    return listing_frame(spark, rows)


# ----------------------------------------------------- result SQL (DuckDB)

BRAND_PHONES_VIEW_SQL = "SELECT id, name, brand, year FROM phones WHERE brand = 'Orchard'"

PHONE_BRANDS_TEMP_VIEW_SQL = "SELECT DISTINCT brand FROM phones"

LATEST_PHONES_GLOBAL_VIEW_SQL = "SELECT id, name, brand, year FROM phones WHERE year > 2020 ORDER BY year DESC"

PHONES_INSERT_VALUES_SQL = (
    "SELECT id, name, brand, year FROM phones UNION ALL SELECT * FROM (VALUES "
    + ", ".join(f"({i}::BIGINT, '{n}', '{b}', {y}::INTEGER)" for i, n, b, y in NEW_PHONES)
    + ")"
)
