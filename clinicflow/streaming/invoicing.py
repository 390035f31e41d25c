"""Invoice visits while the change feed reports them completed.

A visit is invoiced once, by its first completing change. Later copies and completions find its
invoice in the sink, however late they come. The sink is parted into ranges of visit ids, so a
micro-batch only reads the ranges it touches. A micro-batch that is repeated after a stop ignores
what it wrote itself and replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.columns import json_text
from clinicflow.schema import SCHEMAS
from clinicflow.sources.snapshot import path_exists
from clinicflow.streaming.jobs import read_stream

VISIT_RANGE = 1 << 20
# Streamed invoices get ids of their own, above those of stored ones.
FIRST_STREAMED_ID = 1 << 48


def completing_changes(changes: DataFrame) -> DataFrame:
    """appointment_id, seq, patient_id and at of each visit's first change to Completed."""
    old, new = json_text("old_values", "status"), json_text("new_values", "status")
    completed = changes.where((F.col("table_name") == "appointments") & (F.col("op") == "UPDATE") & (new == "Completed")
                              & ~old.eqNullSafe(F.lit("Completed")))
    first = F.min_by(F.struct("seq", json_text("new_values", "patient_id").try_cast("bigint").alias("patient_id"), "at"), "seq")
    return completed.groupBy(F.col("record_id").alias("appointment_id")).agg(first.alias("c")).select("appointment_id", "c.*")


def drafts(visits: DataFrame, treatment_records: DataFrame, invoices: DataFrame) -> DataFrame:
    """A Draft invoice, with the ``seq`` behind it, for each of ``visits`` that has something to bill and no invoice.

    Numbers end in V and the visit's id. Stored ones end in an invoice id, so none is given twice.
    """
    open_visits = visits.join(invoices.select("appointment_id"), "appointment_id", "left_anti")
    totals = (treatment_records.join(open_visits.select("appointment_id"), "appointment_id", "left_semi")
              .groupBy("appointment_id").agg(F.sum("total_price").alias("total")).where("total > 0"))
    number = F.concat(F.lit("INV-"), F.date_format("at", "yyyyMMdd"), F.lit("-V"), F.col("appointment_id"))
    new = {"id": F.col("appointment_id") + FIRST_STREAMED_ID, "invoice_number": number, "total_amount": F.col("total"),
           "status": F.lit("Draft"), "created_at": F.col("at"), "updated_at": F.col("at")}
    return open_visits.join(totals, "appointment_id").select("seq", *(
        new.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in SCHEMAS["invoices"].fields))


def invoice_batch_writer(treatment_records: DataFrame, invoices: DataFrame, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        visits = completing_changes(batch).withColumn("visits", F.floor(F.col("appointment_id") / VISIT_RANGE))
        if path_exists(batch.sparkSession, sink):
            low, high = visits.agg(F.min("visits"), F.max("visits")).first()
            earlier = read_sink(batch.sparkSession, sink).where(F.col("visits").between(low, high) & (F.col("batch_id") != batch_id))
            visits = visits.join(earlier.select("appointment_id"), "appointment_id", "left_anti")
        rows = drafts(visits, treatment_records, invoices)
        (rows.withColumns({"visits": F.floor(F.col("appointment_id") / VISIT_RANGE), "batch_id": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("visits", "batch_id").parquet(sink))

    return write


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    schema = ", ".join(["seq long", *(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["invoices"].fields)])
    return spark.read.schema(f"{schema}, visits long, batch_id long").parquet(sink)


def stream_invoicing(spark: SparkSession, source: str, treatment_records: DataFrame, invoices: DataFrame, checkpoint: str,
                     sink: str, until_done: bool = True, max_files: int | None = None):
    """Append a Draft invoice to ``sink`` for each visit that the feed under ``source`` reports completed.

    ``treatment_records`` and ``invoices`` are the stored tables; see ``with_streamed`` for the
    invoices table with the new ones appended.
    """
    writer = (read_stream(spark, source, "row_changes", max_files).writeStream
              .foreachBatch(invoice_batch_writer(treatment_records, invoices, sink)).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if until_done else writer).start()
    if until_done:
        query.awaitTermination()
    return query


def streamed_invoices(spark: SparkSession, sink: str) -> DataFrame:
    """The invoices made so far, each with the ``seq`` of the change that completed its visit."""
    return read_sink(spark, sink).drop("visits", "batch_id")


def with_streamed(invoices: DataFrame, sink: str) -> DataFrame:
    """The invoices table with all streamed invoices appended."""
    return invoices.unionByName(streamed_invoices(invoices.sparkSession, sink).drop("seq"))
