"""Versioned tables on plain Parquet: time travel, restore, history,
compaction, clustering and retention.

Layout under the table's location::

    data/<version>-<token>/part-*.parquet   one folder per write
    _history/<version>/part-*.parquet       one history row per version

A version is the list of data folders it reads plus its schema.  An append
adds a folder to the previous list; a rewrite (overwrite, update, delete,
merge, compaction) writes a new folder and replaces the list; a restore
points back at an older list.  Data is never rewritten in place, so every
version stays readable until retention expires its folders.

Each history row is written to its own ``_history/<version>`` folder with
``errorifexists``, so a second writer racing for the same version number
fails instead of overwriting.  The design still assumes one writer at a time.
Only history rows (metadata) are collected to the driver.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from lakeshelf.operators import changes, zorder
from lakeshelf.sources import fs

HISTORY_SCHEMA = (
    "version bigint, timestamp timestamp, operation string, parameters string, "
    "schema string, dirs array<string>, stream_id string, batch_id bigint"
)
DEFAULT_RETENTION_HOURS = 168
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


class VersionNotFoundError(LookupError):
    """The requested version does not exist."""


class VersionExpiredError(LookupError):
    """The version's files were removed by retention."""


class RetentionTooShortError(ValueError):
    """A retention below the default needs an explicit override."""


class SchemaMismatchError(ValueError):
    """The rows written do not fit the table's schema."""


def _aware(ts: datetime) -> datetime:
    """Collected timestamps are naive local times; committed ones are aware."""
    return ts.astimezone(timezone.utc)


def _parent_folder(path: Column) -> Column:
    """Folder of a file path (everything before the last '/')."""
    return F.regexp_replace(path, r"/[^/]*$", "")


def parse_version_spec(spec: str) -> tuple[str, int | None]:
    """Split ``name@v3`` or ``name VERSION AS OF 3`` into (name, 3)."""
    text = spec.strip()
    upper = text.upper()
    marker = " VERSION AS OF "
    if marker in upper:
        i = upper.index(marker)
        return text[:i].strip(), int(text[i + len(marker):].strip())
    if "@v" in text:
        name, _, num = text.rpartition("@v")
        return name, int(num)
    return text, None


class VersionedTable:
    """A table whose every write is a new, readable version."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name or self.location.rsplit("/", 1)[-1]
        self._log_cache: list[Row] | None = None

    # ----------------------------------------------------------------- layout
    @property
    def history_path(self) -> str:
        return f"{self.location}/_history"

    @property
    def data_path(self) -> str:
        return f"{self.location}/data"

    # ------------------------------------------------------------- creation
    @classmethod
    def create(cls, spark: SparkSession, location: str, schema: StructType | str,
               name: str | None = None) -> "VersionedTable":
        """Version 0: an empty table with a declared schema."""
        table = cls(spark, location, name)
        if table.exists():
            raise FileExistsError(f"table already exists at {location}")
        empty = spark.createDataFrame([], schema)
        table._commit("CREATE TABLE", [table._write_folder(empty, 0)], empty.schema, {})
        return table

    @classmethod
    def create_as(cls, spark: SparkSession, location: str, df: DataFrame, name: str | None = None,
                  replace: bool = False) -> "VersionedTable":
        """CREATE [OR REPLACE] TABLE ... AS query; history continues on replace."""
        table = cls(spark, location, name)
        if table.exists():
            if not replace:
                raise FileExistsError(f"table already exists at {location}")
            table.replace(df)
            return table
        op = "CREATE OR REPLACE TABLE AS SELECT" if replace else "CREATE TABLE AS SELECT"
        table._commit(op, [table._write_folder(df, 0)], df.schema, {})
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, location: str, folder: str, schema: StructType | str | None = None,
              name: str | None = None) -> "VersionedTable":
        """Version 0 over Parquet files already in ``folder`` (no rewrite)."""
        table = cls(spark, location, name)
        if table.exists():
            raise FileExistsError(f"table already exists at {location}")
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.option("recursiveFileLookup", "true").parquet(folder)
        table._commit("CONVERT", [fs.qualify(spark, folder)], df.schema, {"source": folder})
        return table

    def exists(self) -> bool:
        return fs.exists(self.spark, self.history_path)

    # ------------------------------------------------------------------ log
    def _log(self) -> list[Row]:
        if self._log_cache is None:
            if not self.exists():
                self._log_cache = []
            else:
                rows = (self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.history_path}/*")
                        .orderBy("version").collect())
                self._log_cache = rows
        return self._log_cache

    def refresh(self) -> None:
        """Forget cached history (after another writer changed the table)."""
        self._log_cache = None

    def latest_version(self) -> int:
        log = self._log()
        if not log:
            raise VersionNotFoundError(f"table {self.name} has no versions")
        return int(log[-1]["version"])

    def _entry(self, version: int | None = None) -> Row:
        log = self._log()
        if not log:
            raise VersionNotFoundError(f"table {self.name} has no versions")
        if version is None:
            return log[-1]
        for row in log:
            if row["version"] == version:
                return row
        raise VersionNotFoundError(
            f"version {version} of table {self.name} does not exist (latest is {log[-1]['version']})")

    def schema(self, version: int | None = None) -> StructType:
        return StructType.fromJson(json.loads(self._entry(version)["schema"]))

    def committed_batches(self, stream_id: str) -> set[int]:
        return {int(r["batch_id"]) for r in self._log() if r["stream_id"] == stream_id and r["batch_id"] is not None}

    def _commit(self, operation: str, dirs: Sequence[str], schema: StructType,
                parameters: Mapping[str, object], stream_id: str | None = None,
                batch_id: int | None = None) -> int:
        log = self._log()
        version = int(log[-1]["version"]) + 1 if log else 0
        now = datetime.now(timezone.utc)
        if log and log[-1]["timestamp"] is not None:
            now = max(now, _aware(log[-1]["timestamp"]))
        row = (version, now, operation, json.dumps(dict(parameters), default=str), schema.json(),
               list(dirs), stream_id, batch_id)
        (self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.history_path}/{version:020d}"))
        # One writer at a time: the committed row extends the cached history.
        names = ["version", "timestamp", "operation", "parameters", "schema", "dirs", "stream_id", "batch_id"]
        self._log_cache = list(log) + [Row(**dict(zip(names, row)))]
        return version

    def _write_folder(self, df: DataFrame, version: int) -> str:
        folder = f"{self.data_path}/{version:020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        return fs.qualify(self.spark, folder)

    def _next_version(self) -> int:
        log = self._log()
        return int(log[-1]["version"]) + 1 if log else 0

    # ----------------------------------------------------------------- reads
    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version (the latest by default)."""
        entry = self._entry(version)
        dirs = list(entry["dirs"])
        schema = StructType.fromJson(json.loads(entry["schema"]))
        # Spark checks the folders' existence (in parallel) when the read is
        # declared; a missing folder means retention expired this version.
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*dirs)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            raise VersionExpiredError(
                f"version {entry['version']} of table {self.name} was removed by retention") from exc

    def read_spec(self, spec: str) -> DataFrame:
        """Read ``name@vN`` or ``name VERSION AS OF N`` (or just ``name``)."""
        _, version = parse_version_spec(spec)
        return self.read(version)

    def history(self) -> DataFrame:
        """Audit trail, one row per version."""
        return (self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.history_path}/*")
                .select("version", "timestamp", "operation", "parameters", "stream_id", "batch_id")
                .orderBy("version"))

    def detail(self) -> DataFrame:
        """Name, format, location, data files and bytes of the current version."""
        entry = self._entry()
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", "true").load(list(entry["dirs"])))
        stats = files.agg(F.count(F.lit(1)).alias("num_files"),
                          F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_in_bytes"))
        return stats.select(
            F.lit(self.name).alias("name"),
            F.lit("parquet").alias("format"),
            F.lit(fs.qualify(self.spark, self.location)).alias("location"),
            F.col("num_files").cast("bigint").alias("num_files"),
            F.col("size_in_bytes"),
        )

    # ---------------------------------------------------------------- writes
    def _conform(self, df: DataFrame) -> DataFrame:
        """Check ``df`` against the table schema and order its columns."""
        schema = self.schema()
        names = [f.name for f in schema.fields]
        extra = [c for c in df.columns if c not in names]
        if extra:
            raise SchemaMismatchError(
                f"columns {extra} are not in table {self.name} ({', '.join(names)})")
        present = set(df.columns)
        cols = [(F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        return df.select(*cols)

    def append(self, df: DataFrame, operation: str = "WRITE", parameters: Mapping[str, object] | None = None,
               stream_id: str | None = None, batch_id: int | None = None) -> int:
        """INSERT INTO: add rows, keeping duplicates."""
        rows = self._conform(df)
        version = self._next_version()
        previous = list(self._entry()["dirs"])
        folder = self._write_folder(rows, version)
        params = {"mode": "Append", **(parameters or {})}
        return self._commit(operation, previous + [folder], rows.schema, params, stream_id, batch_id)

    def overwrite(self, df: DataFrame, operation: str = "WRITE",
                  parameters: Mapping[str, object] | None = None) -> int:
        """INSERT OVERWRITE: replace the rows, keeping the schema."""
        rows = self._conform(df)
        version = self._next_version()
        folder = self._write_folder(rows, version)
        params = {"mode": "Overwrite", **(parameters or {})}
        return self._commit(operation, [folder], rows.schema, params)

    def replace(self, df: DataFrame) -> int:
        """CREATE OR REPLACE TABLE: new rows and possibly a new schema."""
        version = self._next_version()
        folder = self._write_folder(df, version)
        return self._commit("CREATE OR REPLACE TABLE AS SELECT", [folder], df.schema, {})

    def update(self, assignments: Mapping[str, Column], where: Column | None = None,
               description: str | None = None) -> int:
        """UPDATE t SET ... WHERE ...; expressions see the old values.

        Only the data folders holding a row that matches ``where`` are
        rewritten; the others are carried into the new version as they are.
        """
        touched, kept = self._split_folders(where)
        params = {"predicate": description or (str(where) if where is not None else None)}
        if not touched:
            return self._commit("UPDATE", kept, self.schema(), params)
        rows = self._read_folders(touched)
        new = changes.update_rows(rows, assignments, where)
        return self._rewrite_some(new, kept, "UPDATE", params)

    def delete(self, where: Column | None = None, description: str | None = None) -> int:
        """DELETE FROM t [WHERE ...]; without a predicate the table empties.

        Folders with no matching row are kept as they are; the others are
        rewritten without the deleted rows.
        """
        params = {"predicate": description or (str(where) if where is not None else None)}
        if where is None:
            return self._rewrite(changes.delete_rows(self.read()), "DELETE", params)
        touched, kept = self._split_folders(where)
        if not touched:
            return self._commit("DELETE", kept, self.schema(), params)
        new = changes.delete_rows(self._read_folders(touched), where)
        return self._rewrite_some(new, kept, "DELETE", params)

    def _split_folders(self, where: Column | None) -> tuple[list[str], list[str]]:
        """(folders holding a row where ``where`` is true, all other folders).

        Only the distinct paths of files with a matching row reach the
        driver (bounded by the number of files of the version).
        """
        dirs = list(self._entry()["dirs"])
        if where is None:
            return dirs, []
        matching = self.read().where(F.coalesce(where, F.lit(False)))
        return self._touched(dirs, matching.select(_parent_folder(F.col("_metadata.file_path"))))

    def _touched(self, dirs: Sequence[str], parents: DataFrame) -> tuple[list[str], list[str]]:
        """Split ``dirs`` by whether a folder in ``parents`` lies inside them.

        Only distinct parent folders reach the driver, so the list is
        bounded by the number of folders, not files."""
        found = {r[0] for r in parents.distinct().collect()}
        uris = {d: fs.as_uri(self.spark, d).rstrip("/") for d in dirs}
        lost = [f for f in found if not any(f == u or f.startswith(u + "/") for u in uris.values())]
        if lost:
            raise RuntimeError(f"matching rows lie outside the table's folders: {lost[0]}")
        touched = [d for d in dirs if any(f == uris[d] or f.startswith(uris[d] + "/") for f in found)]
        kept = [d for d in dirs if d not in touched]
        return touched, kept

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        return (self.spark.read.schema(self.schema()).option("recursiveFileLookup", "true")
                .parquet(*folders))

    def _rewrite_some(self, df: DataFrame, kept: Sequence[str], operation: str,
                      parameters: Mapping[str, object]) -> int:
        version = self._next_version()
        folder = self._write_folder(df, version)
        return self._commit(operation, list(kept) + [folder], self.schema(), parameters)

    def merge_upsert(self, source: DataFrame, keys: Sequence[str], update_set: Mapping[str, str],
                     update_if: Column | None = None, insert_if: Column | None = None) -> int:
        """MERGE with a matched update and a not-matched insert, as one version.

        A source row can only match target rows in folders that hold its key,
        so only those folders are merged and rewritten (with the inserted
        rows); the other folders are carried over.  Ambiguous matches fail
        before anything is written.
        """
        current = self.read()
        changes.check_unique_matches(current, source, keys)
        tagged = current.select(*keys, _parent_folder(F.col("_metadata.file_path")).alias("__folder"))
        matching = tagged.join(source.select(*keys), list(keys), "left_semi").select("__folder")
        touched, kept = self._touched(list(self._entry()["dirs"]), matching)
        target = self._read_folders(touched) if touched else self.spark.createDataFrame([], self.schema())
        new = changes.merge_upsert(target, source, keys, update_set, update_if, True, insert_if,
                                   check=False)
        return self._rewrite_some(new, kept, "MERGE", {"keys": list(keys), "update": dict(update_set)})

    def merge_insert_only(self, source: DataFrame, keys: Sequence[str], insert_if: Column | None = None) -> int:
        """MERGE ... WHEN NOT MATCHED INSERT *: appends only the new rows."""
        current = self.read()
        inserted = changes.merge_insert_only(current, source, keys, insert_if)
        return self.append(inserted, operation="MERGE", parameters={"keys": list(keys), "kind": "insert-only"})

    def _rewrite(self, df: DataFrame, operation: str, parameters: Mapping[str, object]) -> int:
        version = self._next_version()
        folder = self._write_folder(df, version)
        return self._commit(operation, [folder], self.schema(), parameters)

    def restore(self, version: int) -> int:
        """RESTORE TO VERSION AS OF n, recorded as a new version."""
        self.read(version)  # raises if the version is missing or expired
        entry = self._entry(version)
        schema = StructType.fromJson(json.loads(entry["schema"]))
        return self._commit("RESTORE", list(entry["dirs"]), schema, {"version": version})

    # ----------------------------------------------------------- maintenance
    def _size_bytes(self) -> int:
        row = self.detail().select("size_in_bytes").first()
        return int(row[0] or 0)

    def _file_count_for(self, target_file_bytes: int) -> int:
        return max(1, math.ceil(self._size_bytes() / target_file_bytes))

    def compact(self, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
        """OPTIMIZE: rewrite many small files as fewer large ones.

        ``coalesce`` merges scan partitions without a shuffle; each output
        task writes about ``target_file_bytes``.
        """
        n = self._file_count_for(target_file_bytes)
        rows = self.read().coalesce(n)
        version = self._next_version()
        folder = self._write_folder(rows, version)
        return self._commit("OPTIMIZE", [folder], self.schema(), {"targetFileBytes": target_file_bytes})

    def cluster_by(self, columns: Sequence[str], num_files: int | None = None,
                   target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
        """OPTIMIZE ... ZORDER BY: put nearby key values in the same files.

        On one column this is a range clustering: files' key ranges overlap
        only at their ends.  A hash of the whole row is the last range key,
        so one very frequent key value is split over several files instead
        of landing in one task.  On several columns the rows are ordered by
        a Z-value that interleaves the bits of each column's range number
        (:mod:`lakeshelf.operators.zorder`), so each file covers a small box
        of the column space.
        """
        n = num_files or self._file_count_for(target_file_bytes)
        df = self.read()
        tiebreak = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
        if len(columns) == 1:
            order = [F.col(f"`{columns[0]}`").asc_nulls_first()]
            rows = df.repartitionByRange(n, *order, tiebreak).sortWithinPartitions(*order)
        else:
            z = zorder.with_z_value(df, columns)
            rows = (z.repartitionByRange(n, F.col("__z"), tiebreak).sortWithinPartitions("__z")
                    .drop("__z"))
        version = self._next_version()
        folder = self._write_folder(rows, version)
        return self._commit("OPTIMIZE", [folder], self.schema(), {"zOrderBy": list(columns), "numFiles": n})

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS,
               allow_short_retention: bool = False) -> list[str]:
        """Remove data folders that only expired versions use.

        A folder is kept if the current version or any version committed
        within the retention period uses it, or if it was written within the
        retention period.  Retention below the default is refused unless
        ``allow_short_retention`` is set.  Nothing outside ``data/`` is
        touched.  Returns the removed folders.
        """
        if retention_hours < DEFAULT_RETENTION_HOURS and not allow_short_retention:
            raise RetentionTooShortError(
                f"retention of {retention_hours} hours is below the default of "
                f"{DEFAULT_RETENTION_HOURS} hours; pass allow_short_retention=True to override")
        log = self._log()
        now = datetime.now(timezone.utc)
        cutoff = now - timedelta(hours=retention_hours)
        keep: set[str] = set(log[-1]["dirs"])
        for row in log:
            if _aware(row["timestamp"]) >= cutoff:
                keep.update(row["dirs"])
        keep = {fs.qualify(self.spark, d).rstrip("/") for d in keep}
        cutoff_ms = int(cutoff.timestamp() * 1000)
        removed = []
        for folder, modified_ms in fs.list_dirs(self.spark, self.data_path):
            if folder.rstrip("/") in keep or modified_ms > cutoff_ms:
                continue
            if fs.delete_tree(self.spark, folder):
                removed.append(folder)
        return removed
