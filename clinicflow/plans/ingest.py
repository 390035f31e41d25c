"""Load raw clinic tables, validate every row, quarantine rule breakers and publish the
accepted rows as month-partitioned tables.

A file that does not match its table's declared columns stops the run. Accepted and
quarantined rows are written under a new snapshot folder, which is published only after
every table is written: until then, readers keep the snapshot of the run before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.operators.validation import broken_keys, constraint_reasons
from clinicflow.schema import SCHEMAS, TABLES
from clinicflow.sources.snapshot import materialize, new_snapshot_path, publish, read_snapshot_table, write_table
from clinicflow.sources.tables import check_columns, load_tables, read_table


def _row_changes_split(changes: DataFrame) -> DataFrame:
    """The first copy of each ``seq`` is accepted; identical redeliveries are 'duplicate'."""
    cols = SCHEMAS["row_changes"].fieldNames()
    copy = F.row_number().over(Window.partitionBy("seq").orderBy(F.xxhash64(*cols)))
    return changes.withColumn("reason", F.when(copy > 1, F.lit("duplicate")))


def ingest_clinic_tables(spark: SparkSession, source: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Validate and publish all clinic tables from ``source``; returns one summary row per table
    (``rows_read``, ``rows_accepted``, ``rows_quarantined``) read back from what was written."""
    t = load_tables(spark, source, fmt)
    for name in TABLES:
        check_columns(spark, source, name, fmt)
    out = new_snapshot_path(target_root)
    broken = broken_keys(t)

    def one_table(name: str) -> None:
        # Checking rows again against the known broken keys costs less than a stored copy of the table.
        checked = (materialize(_row_changes_split(t.table(name))) if name == "row_changes"
                   else constraint_reasons(t, name, broken))
        write_table(checked.filter(F.col("reason").isNull()).drop("reason"), out, name)
        key = "seq" if name == "row_changes" else "id"
        quarantined = checked.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "reason")
        write_table(quarantined, out, f"_quarantine/{name}", partition_by_month=False)

    # Tables are independent: validate and write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(one_table, name) for name in TABLES]:
            f.result()
    publish(spark, out, list(TABLES))
    # One tagged union and a single aggregation: no per-table actions, no cross joins.
    # The first part names every table, so that those without rows are listed too.
    tagged = [spark.createDataFrame([(name, -1) for name in TABLES], "table_name string, kind int")]
    for name in TABLES:
        tagged.append(read_table(spark, source, name, fmt).select(F.lit(name).alias("table_name"),
                                                                  F.lit(0).alias("kind")))
        tagged.append(read_snapshot_table(spark, out, name).select(F.lit(name).alias("table_name"),
                                                                   F.lit(1).alias("kind")))
        tagged.append(spark.read.parquet(f"{out}/_quarantine/{name}").select(F.lit(name).alias("table_name"),
                                                                             F.lit(2).alias("kind")))
    kind = F.col("kind")
    return (reduce(lambda a, b: a.unionByName(b), tagged)
            .groupBy("table_name").agg(F.count_if(kind == 0).alias("rows_read"),
                                       F.count_if(kind == 1).alias("rows_accepted"),
                                       F.count_if(kind == 2).alias("rows_quarantined"))
            .orderBy("table_name"))
