"""Typed scans of the clinic tables.

Each table is one Parquet file or folder under a root path and is always read
with its declared schema from ``clinicflow.schema``. Spark fills columns that a
file lacks with nulls, so jobs that take in new files call ``check_columns`` first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinicflow.schema import SCHEMAS


class ClinicTables:
    """A bundle of clinic tables, read lazily and once per bundle.

    ``ClinicTables(spark, path)`` scans ``{path}/{name}.parquet`` on first
    use. ``ClinicTables.of(spark, frames)`` wraps DataFrames built elsewhere
    (a new snapshot, or rows a test builds); ``replace`` returns a bundle with
    some tables swapped, so a workflow can pass its next state along.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "ClinicTables":
        return cls(spark, None, frames=frames)

    def replace(self, **frames: DataFrame) -> "ClinicTables":
        merged = {n: self.table(n) for n in self._frames}
        merged.update(frames)
        out = ClinicTables(self.spark, self.path, self.fmt, frames=merged)
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} is not in this bundle")
            self._frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def table_location(path: str, name: str, fmt: str = "parquet") -> str:
    return f"{path.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_location(path, name, fmt))


def check_columns(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> None:
    """Raise an error if stored files lack a declared column or hold it with another type.

    Columns beyond the declared ones are never read. Text formats store no types to compare.
    """
    if fmt not in ("parquet", "orc"):
        return
    stored = spark.read.option("mergeSchema", "true").format(fmt).load(table_location(path, name, fmt)).schema
    types = {f.name: type_name(f) for f in stored.fields}
    wrong = [f"{f.name} is {types.get(f.name, 'missing')}, not {type_name(f)}"
             for f in SCHEMAS[name].fields if types.get(f.name) != type_name(f)]
    if wrong:
        raise ValueError(f"{name} does not match its declared columns: {'; '.join(wrong)}")


def type_name(field: T.StructField) -> str:
    return field.dataType.simpleString().replace("timestamp_ntz", "timestamp")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> ClinicTables:
    return ClinicTables(spark, path, fmt)


def save_tables(tables: "ClinicTables | dict[str, DataFrame]", path: str, fmt: str = "parquet",
                names: list[str] | None = None) -> None:
    """Write tables as ``{path}/{name}.{fmt}`` folders, readable again with ``load_tables``."""
    frames = tables if isinstance(tables, dict) else {n: tables.table(n) for n in (names or SCHEMAS)}
    for name, df in frames.items():
        df.write.mode("overwrite").format(fmt).save(table_location(path, name, fmt))
