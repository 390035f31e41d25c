"""Structured Streaming twins of the change-driven rules.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its
progress in a checkpoint under the session's shared checkpoint directory, and
writes to a sink that survives restarts without loss or repeats:

* ``stream_audit``: stateless audit rows; each micro-batch is merged into the
  audit table by change id (an anti join restricted to the touched id
  blocks), so late changes are never dropped and replays add nothing.
* ``stream_notices``: notices of invoice, booking and policy writes; those of
  redelivered changes are found in the sink by change id, however late they come.
* ``stream_ledger``: payment admission on top of each invoice's accepted sum, kept in a table
  with one current row per invoice; a late payment is never dropped.
* ``stream_bookings``: booking admission next to the visits admitted before, of which a
  micro-batch reads only the days it asks for.

Outputs go to ``{sink}/{name}/batch_id={n}`` in overwrite mode, so a micro-batch repeated after
a stop replaces its own files. Arrival order is the id (or seq) order; across micro-batches it
holds by construction.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clinicflow.operators.admission import admit_appointments, decide_payments
from clinicflow.operators.audit import audit_rows
from clinicflow.operators.notifications import NOTICE_COLUMNS, change_notices_from
from clinicflow.schema import NOT_LIVE, SCHEMAS
from clinicflow.sources.snapshot import materialize, path_exists, workspace
from clinicflow.sources.tables import ClinicTables
from clinicflow.streaming.keyed_sink import KeyedSink

SEQ_BLOCK = 1 << 20
STATE_VERSION = "v4"


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stream_location(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Checkpoint and sink folders of a job over one source; the same source resumes the
    same checkpoint, so a rerun after a stop continues where it ended."""
    token = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = workspace(spark, "streams", STATE_VERSION, job, token)
    return f"{base}/checkpoint", f"{base}/sink"


def _run(query, until_done: bool) -> None:
    if until_done:
        query.awaitTermination()


def _trigger(writer, until_done: bool):
    return writer.trigger(availableNow=True) if until_done else writer


# -- audit ----------------------------------------------------------------------------------

def audit_batch_writer(sink: str, run: int | None = None):
    """``foreachBatch`` function merging a micro-batch of changes into the audit table.

    Entries remember the ``run`` that wrote them, if it has a number.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (audit_rows(batch.dropDuplicates(["seq"]))
                .withColumn("seq_block", F.floor(F.col("audit_id") / F.lit(SEQ_BLOCK)).cast("bigint")))
        if run is not None:
            rows = rows.withColumn("run", F.lit(run))
        if path_exists(spark, sink):
            # The range of blocks that a micro-batch touches lets the sink read prune its partitions.
            low, high = rows.agg(F.min("seq_block"), F.max("seq_block")).first()
            have = (spark.read.parquet(sink).filter(F.col("seq_block").between(low, high))
                    .select("seq_block", "audit_id"))
            rows = rows.join(have, ["seq_block", "audit_id"], "left_anti")
        rows.write.mode("append").partitionBy("seq_block").parquet(sink)

    return write


def stream_audit(spark: SparkSession, source: str, checkpoint: str, sink: str, until_done: bool = True,
                 max_files: int | None = None, run: int | None = None):
    changes = read_stream(spark, source, "row_changes", max_files)
    writer = changes.writeStream.foreachBatch(audit_batch_writer(sink, run)).option("checkpointLocation", checkpoint)
    query = _trigger(writer, until_done).start()
    _run(query, until_done)
    return query


def read_audit(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("seq_block")


# -- per-batch outputs ----------------------------------------------------------------------

def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All micro-batches' rows of one output table."""
    return spark.read.parquet(f"{root}/{name}").drop("batch_id")


# -- notices --------------------------------------------------------------------------------

NOTICE_KINDS = ["appointment_reminder", "invoice_sent", "invoice_overdue", "insurance_expiring"]
# Streamed notices get ids of their own, above those of stored notifications.
FIRST_STREAMED_ID = 1 << 48


def outbox_rows(notices: DataFrame) -> DataFrame:
    """Notices as pending rows of the notifications table."""
    kind = F.array_position(F.array(*map(F.lit, NOTICE_KINDS)), F.col("type"))
    new = {"id": F.lit(FIRST_STREAMED_ID) + F.col("seq") * len(NOTICE_KINDS) + kind - 1, "status": F.lit("pending"),
           "sent_at": F.lit(None), "created_at": F.col("at")}
    return notices.select(*((new[f.name] if f.name in new else F.col(f.name)).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS["notifications"].fields))


def notice_batch_writer(root: str):
    """``foreachBatch`` function appending the notices of changes that no earlier micro-batch had.

    There is no limit on how late a change or its copy may arrive: earlier notices are looked up in
    the sink itself, within the range of the batch's change ids. A replayed batch replaces its files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, changes = batch.sparkSession, batch.dropDuplicates(["seq"])
        rows = change_notices_from(changes, with_overdue=True).join(changes.select("seq", "at"), "seq")
        if path_exists(spark, f"{root}/notices"):
            low, high = batch.agg(F.min("seq"), F.max("seq")).first()
            earlier = spark.read.schema("seq long, type string, batch_id long").parquet(f"{root}/notices")
            rows = rows.join(earlier.where((F.col("batch_id") != batch_id) & F.col("seq").between(low, high))
                             .select("seq", "type"), ["seq", "type"], "left_anti")
        rows = materialize(rows)
        overdue = rows.filter(F.col("overdue")).select("seq", F.col("related_id").alias("invoice_id"))
        outputs = {"outbox": outbox_rows(rows), "overdue_invoices": overdue, "notices": rows.select(*NOTICE_COLUMNS)}
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")

    return write


def stream_notices(spark: SparkSession, source: str, checkpoint: str, sink: str, until_done: bool = True,
                   max_files: int | None = None):
    """Notices of each distinct change appended to ``{sink}/notices`` and, ready to be sent, to
    ``{sink}/outbox``; invoices made Overdue by a write flagged in ``{sink}/overdue_invoices``."""
    changes = read_stream(spark, source, "row_changes", max_files)
    writer = changes.writeStream.foreachBatch(notice_batch_writer(sink)).option("checkpointLocation", checkpoint)
    query = _trigger(writer, until_done).start()
    _run(query, until_done)
    return query


# -- admission ------------------------------------------------------------------------------

def write_decisions(decided: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's decisions, and those refused to the quarantine; read them back."""
    folder = f"{root}/decisions/batch_id={batch_id}"
    decided.write.mode("overwrite").parquet(folder)
    written = decided.sparkSession.read.schema(decided.schema).parquet(folder)
    refused = written.where(~F.col("accepted")).drop("accepted", "accepted_total", "invoice_status")
    refused.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
    return written


def invoice_statuses(spark: SparkSession, root: str) -> KeyedSink:
    """Accepted sum and status of each invoice that a payment was accepted for."""
    return KeyedSink(spark, f"{root}/invoice_status", "invoice_id",
                     "invoice_id long, accepted_total decimal(20,2), status string, last_payment_id long")


def ledger_batch_writer(invoices: DataFrame, root: str):
    """``foreachBatch`` function admitting payments on top of the sums that earlier micro-batches accepted."""
    statuses = invoice_statuses(invoices.sparkSession, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = ClinicTables.of(batch.sparkSession, {"invoices": invoices})
        status = F.when(F.col("accepted"), F.when(F.col("accepted_total") >= F.col("total"), "Paid").otherwise("Sent"))
        decided = decide_payments(tables, batch, accepted_before=statuses.rows(before=batch_id))
        decided = write_decisions(decided.withColumn("invoice_status", status).drop("total"), root, batch_id)
        accepted = decided.where("accepted")
        (batch.join(accepted.select("id"), "id", "left_semi")
         .write.mode("overwrite").parquet(f"{root}/ledger/batch_id={batch_id}"))
        statuses.upsert(accepted.groupBy("invoice_id").agg(
            F.max("accepted_total").alias("accepted_total"), F.max_by("invoice_status", "id").alias("status"),
            F.max("id").alias("last_payment_id")), batch_id)

    return write


def stream_ledger(spark: SparkSession, source: str, invoices: DataFrame, checkpoint: str, sink: str,
                  until_done: bool = True, max_files: int | None = None):
    """Admit streamed payments against static invoices; see ``decide_payments``.

    ``{sink}/decisions`` gets a row per payment, ``{sink}/ledger`` the accepted payments,
    ``{sink}/quarantine`` the refused ones, and ``invoice_statuses`` reads each invoice's current status.
    """
    writer = (read_stream(spark, source, "payments", max_files).writeStream
              .foreachBatch(ledger_batch_writer(invoices, sink)).option("checkpointLocation", checkpoint))
    query = _trigger(writer, until_done).start()
    _run(query, until_done)
    return query


def booked_nearby(requests: DataFrame, root: str, batch_id: int) -> DataFrame | None:
    """Live visits admitted by earlier micro-batches, of the doctors and days that ``requests`` ask for."""
    spark = requests.sparkSession
    if not path_exists(spark, f"{root}/bookings"):
        return None
    day = F.to_date("appointment_datetime")
    days = requests.select("doctor_id", F.explode(F.array(F.date_sub(day, 1), day, F.date_add(day, 1))).alias("day")).distinct()
    low, high = days.agg(F.date_format(F.min("day"), "yyyy-MM"), F.date_format(F.max("day"), "yyyy-MM")).first()
    live = ~F.coalesce("status", F.lit("Scheduled")).isin(*NOT_LIVE)
    return (read_bookings(spark, root).where(F.col("month").between(low, high) & (F.col("batch_id") != batch_id) & live)
            .withColumn("day", day).join(days, ["doctor_id", "day"], "left_semi"))


def read_bookings(spark: SparkSession, root: str) -> DataFrame:
    """All admitted visits, with the ``month`` of the visit and the ``batch_id`` that admitted it."""
    columns = SCHEMAS["appointments"].fields
    schema = StructType([*columns, StructField("month", StringType()), StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{root}/bookings")


def booking_batch_writer(branches: DataFrame, patients: DataFrame, root: str):
    """``foreachBatch`` function admitting booking requests next to the visits admitted before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = ClinicTables.of(batch.sparkSession, {"branches": branches, "patients": patients})
        decided = write_decisions(admit_appointments(tables, batch, booked_nearby(batch, root, batch_id)), root, batch_id)
        (batch.join(decided.where("accepted").select("id"), "id", "left_semi")
         .withColumns({"month": F.date_format("appointment_datetime", "yyyy-MM"), "batch_id": F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id")
         .parquet(f"{root}/bookings"))

    return write


def stream_bookings(spark: SparkSession, source: str, branches: DataFrame, patients: DataFrame, checkpoint: str,
                    sink: str, until_done: bool = True, max_files: int | None = None):
    """Admit streamed booking requests against static branches and patients; see ``admit_appointments``.

    ``{sink}/decisions`` gets a row per request, ``{sink}/bookings`` the admitted visits
    (``read_bookings``) and ``{sink}/quarantine`` the refused requests.
    """
    writer = (read_stream(spark, source, "appointments", max_files).writeStream
              .foreachBatch(booking_batch_writer(branches, patients, sink)).option("checkpointLocation", checkpoint))
    query = _trigger(writer, until_done).start()
    _run(query, until_done)
    return query
