"""Read the event logs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one log with its declared schema.

    The schema is given explicitly so that the reader never infers types and
    Catalyst can prune columns and push filters into the parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same log as a replayable file stream (a single file or a folder of files)."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if not _is_folder(spark, path):
        # A file stream lists folders; a single file is given as a pattern that matches only it.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        import os
        return os.path.isdir(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
