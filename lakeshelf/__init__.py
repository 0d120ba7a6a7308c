"""lakeshelf: lakehouse ELT on plain Spark.

Loads raw JSON, CSV, text, binary and Parquet files; reshapes nested order
data; updates, deletes and merges rows of versioned Parquet tables with time
travel, compaction, clustering and retention; and runs incremental
bronze -> silver -> gold pipelines with data-quality expectations.  Every job
is a DataFrame / SQL / Structured Streaming plan so that Catalyst and the
cluster do the heavy lifting.
"""

__all__ = ["workspace"]
