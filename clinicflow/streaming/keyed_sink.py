"""A Parquet table that keeps one current row per key while micro-batches change it.

The table is parted into ranges of keys. A micro-batch writes a new version of each range that it
touches, with the range's other rows copied along, and readers take each range's newest version. A
micro-batch that is repeated after a stop starts from the versions before it and replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.snapshot import path_exists

KEYS_PER_RANGE = 1 << 20


class KeyedSink:
    """Rows of ``schema`` (DDL) in the folder ``path``, one per value of the whole-number column ``key``.

    Versions that this object wrote are removed once a later batch has replaced them and is
    committed itself. A reader that is still at such a version has to start again.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema
        self._newest: dict[int, int] = {}
        self._replaced: list[str] = []

    def rows(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that the batches ``before`` one left."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(f"{self.schema}, keys long, version long").parquet(self.path)
        if before is not None:
            stored = stored.where(F.col("version") < before)
        newest = stored.groupBy("keys").agg(F.max("version").alias("version"))
        return stored.join(newest, ["keys", "version"], "left_semi").drop("keys", "version")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Put the rows of ``changed``, one per key, in the place of those with the same key."""
        self._remove_replaced()
        keys = F.floor(F.col(self.key) / F.lit(KEYS_PER_RANGE)).cast("long")
        touched = [r.keys_ for r in changed.select(keys.alias("keys_")).distinct().collect()]
        kept = self.rows(before=batch_id).where(keys.isin(touched)).join(changed, self.key, "left_anti")
        (kept.unionByName(changed).withColumns({"keys": keys, "version": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("keys", "version").parquet(self.path))
        for part in touched:
            if self._newest.get(part, batch_id) < batch_id:
                self._replaced.append(f"{self.path}/keys={part}/version={self._newest[part]}")
            self._newest[part] = batch_id

    def _remove_replaced(self) -> None:
        for folder in self._replaced:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
        self._replaced = []
