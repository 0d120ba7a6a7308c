"""Where jobs keep the tables, folders and checkpoints they create.

A job never invents a machine-local folder: it works under the shared folder
the session names in ``spark.checkpoint.dir`` (the cluster's checkpoint
storage) and, if that is unset, under the session's warehouse folder.  Every
run takes a fresh, uniquely named sub-folder and namespace so that repeated or
concurrent runs in one application never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared root for a job's own files."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def create_run_namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a namespace of its own for one run; returns (name, folder)."""
    token = uuid.uuid4().hex[:12]
    folder = f"{work_root(spark)}/{label}-{token}"
    name = f"{label}_{token}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{folder}/db'")
    return name, folder
