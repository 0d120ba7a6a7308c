"""Small file-system calls through Hadoop's FileSystem, so that the same code
works on local disks, HDFS and object stores.  Only metadata passes through
the driver: existence checks, directory listings and deletes of whole
folders that a job created itself."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (``file:/...``, ``hdfs://...``)."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """``path`` as an encoded URI, the form in which Spark names a row's file."""
    fs, p = _path(spark, path)
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fs.makeQualified(p).toString()).toUri().toString()


def from_uri(spark: SparkSession, uri: str) -> str:
    """An encoded URI as a path for Spark's readers, which take some characters for patterns."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()
    return "".join("\\" + c if c in "\\{}[]*?" else c for c in path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Immediate sub-folders of ``path`` as (qualified path, modification ms)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            out.append((st.getPath().toString(), int(st.getModificationTime())))
    return out


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Delete a folder this library created; returns whether it existed."""
    fs, p = _path(spark, path)
    return bool(fs.delete(p, True))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (for example a remembered schema)."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _path(spark, src)
    _, q = _path(spark, dst)
    return bool(fs.rename(p, q))


def mkdirs(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.mkdirs(p))
