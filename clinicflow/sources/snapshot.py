"""Write a set of tables as one new snapshot and publish it last.

Parquet has no transactions, so a workflow that changes several tables writes
every table under a fresh snapshot folder and only then writes the
``_PUBLISHED`` marker. Readers take the newest published snapshot; a run that
fails half-way leaves an unpublished folder that nobody reads. A snapshot is
never written over a path being read.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.schema import MAIN_TIMESTAMP, SCHEMAS
from clinicflow.sources.tables import ClinicTables

MARKER = "_PUBLISHED"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint directory.

    The cluster names a shared folder in ``spark.checkpoint.dir``; jobs keep
    their snapshots and streaming checkpoints there. Only when the setting is
    missing (a local session) is a private temporary folder created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="clinicflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), "clinicflow", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the session's shared checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = workspace(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where a chained plan would otherwise recompute an expensive step for
    every later use; the saved copy also survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(*frames: DataFrame) -> list[DataFrame]:
    """Compute each frame once as Parquet in the shared checkpoint folder, side by side, and continue from there.

    Spark knows the size of stored files, unlike that of a checkpoint. So a few changed rows are
    sent to a large table, and the large table stays where it is.
    """
    spark = frames[0].sparkSession
    path = workspace(spark, "steps", uuid.uuid4().hex)
    tables = {f"rows-{i}": df for i, df in enumerate(frames)}
    write_tables(tables, path, partition_by_month=False)
    return [spark.read.schema(df.schema).parquet(f"{path}/{name}") for name, df in tables.items()]


def new_snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, name: str, partition_by_month: bool = True) -> None:
    """Write one table; facts are partitioned by the month of their main timestamp."""
    writer_df = df
    ts = MAIN_TIMESTAMP.get(name)
    if partition_by_month and ts and ts in df.columns:
        # Without this, every task would write a file for every month it has rows of.
        writer_df = df.withColumn("month", F.date_format(F.col(ts), "yyyy-MM")).hint("rebalance", F.col("month"))
        writer_df.write.mode("overwrite").partitionBy("month").parquet(f"{path}/{name}")
    else:
        writer_df.write.mode("overwrite").parquet(f"{path}/{name}")


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   partition_by_month: bool = True) -> str:
    """Write all tables under a new snapshot folder, then publish it."""
    path = new_snapshot_path(root)
    write_tables(tables, path, partition_by_month)
    publish(spark, path, sorted(tables))
    return path


def write_tables(tables: dict[str, DataFrame], path: str, partition_by_month: bool = True,
                 parallel: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs; any failure is raised after all end."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(write_table, df, path, name, partition_by_month) for name, df in tables.items()]
        for f in futures:
            f.result()


def publish(spark: SparkSession, path: str, names: list[str]) -> None:
    """Write the marker file that makes a snapshot visible to readers."""
    payload = json.dumps({"tables": names})
    spark.createDataFrame([(payload,)], "manifest string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/{MARKER}")


def is_published(spark: SparkSession, path: str) -> bool:
    """True when the snapshot's marker was written (works on any Hadoop file system)."""
    return path_exists(spark, f"{path}/{MARKER}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads; other errors are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_snapshot_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name not in MAIN_TIMESTAMP:
        return spark.read.parquet(f"{path}/{name}")
    # A month-partitioned table without rows has no file that would name its columns.
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}").select(SCHEMAS[name].fieldNames())


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """For each table published under ``root``, the newest published snapshot that holds it."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/{MARKER}/_SUCCESS")
    files = markers.getFileSystem(spark._jsc.hadoopConfiguration())
    snapshots = sorted((s.getModificationTime(), s.getPath().getParent().getParent().toString())
                       for s in files.globStatus(markers) or [])
    return {name: path for _, path in snapshots
            for s in files.listStatus(spark._jvm.org.apache.hadoop.fs.Path(path))
            if (name := s.getPath().getName()) in SCHEMAS}


def load_published(spark: SparkSession, path: str, root: str) -> ClinicTables:
    """The clinic tables as last published under ``root``; those never published come from ``path``."""
    return ClinicTables(spark, path, frames={
        name: read_snapshot_table(spark, folder, name) for name, folder in published_tables(spark, root).items()})
