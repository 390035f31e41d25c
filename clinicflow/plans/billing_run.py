"""Nightly billing and payment posting: chained operators published as one snapshot.

Each step sees the stored tables plus the output of the steps before it.
Results are written under a fresh snapshot folder and published only after
every step succeeded; the returned frames are read back from that snapshot,
which also cuts the lineage of the chained plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime, ts_lit, whole_days
from clinicflow.functions.keys import max_key, with_rank
from clinicflow.operators.admission import admit_payments
from clinicflow.operators.audit import audit_changes
from clinicflow.operators.billing import (
    INVOICE_COLUMNS, apply_invoice_status, billable_visits, generate_invoices, mark_overdue)
from clinicflow.operators.notifications import (
    OUTBOX_COLUMNS, OVERDUE_TITLE, SENT_MESSAGE, SENT_TITLE, appointment_reminders, overdue_message,
    overdue_notices)
from clinicflow.schema import SCHEMAS
from clinicflow.sources.snapshot import materialize, read_snapshot_table, stored, write_snapshot
from clinicflow.sources.tables import ClinicTables


def numbered_notifications(notifications: DataFrame, new: DataFrame, now, order_col: str = "related_id") -> DataFrame:
    """``new`` rows (outbox columns) as outbox rows, numbered after the largest id."""
    now_c = ts_lit(as_datetime(now))
    ranked = with_rank(new, order_col, "_rank")
    rows = ranked.select((max_key(notifications) + F.col("_rank")).alias("id"), *OUTBOX_COLUMNS,
                         F.lit(None).cast("timestamp_ntz").alias("sent_at"), now_c.alias("created_at"))
    return rows.select(*SCHEMAS["notifications"].fieldNames())


def append_notifications(notifications: DataFrame, new: DataFrame, now, order_col: str = "related_id") -> DataFrame:
    """Outbox plus ``new`` rows (outbox columns), numbered after the largest id."""
    return notifications.unionByName(numbered_notifications(notifications, new, now, order_col))


def nightly_billing(t: ClinicTables, now, days: int = 30) -> dict[str, DataFrame]:
    """Invoice completed visits, queue overdue notices, mark overdue invoices and queue
    next-day reminders, in that order. Returns ``actions`` and the next ``invoices`` and
    ``notifications``. New invoices are Draft, so they get no notice or mark this run.

    Every step's rows are stored once: the steps behind it and the next tables all read them."""
    [billable] = stored(billable_visits(t))
    [created] = stored(generate_invoices(t, now, billable))
    invoices1 = t.invoices.unionByName(created.select(*INVOICE_COLUMNS))
    t1 = t.replace(invoices=invoices1)
    notices, marks = stored(overdue_notices(t1, now, days), mark_overdue(t1, now, days))
    [queued] = stored(numbered_notifications(t.notifications, notices, now))
    outbox1 = t.notifications.unionByName(queued)
    invoices2 = apply_invoice_status(invoices1, marks, now)
    t2 = t1.replace(invoices=invoices2, notifications=outbox1)
    [reminders] = stored(appointment_reminders(t2, now))
    outbox2 = append_notifications(outbox1, reminders, now)
    actions = reduce(lambda a, b: a.unionByName(b), [
        created.select(F.lit("invoice_created").alias("kind"), F.col("appointment_id").alias("row_id")),
        notices.select(F.lit("overdue_notice").alias("kind"), F.col("related_id").alias("row_id")),
        marks.select(F.lit("marked_overdue").alias("kind"), F.col("invoice_id").alias("row_id")),
        reminders.select(F.lit("reminder").alias("kind"), F.col("related_id").alias("row_id"))])
    return {"actions": actions, "invoices": invoices2, "notifications": outbox2}


def run_nightly_billing(t: ClinicTables, now, root: str, days: int = 30) -> tuple[str, DataFrame]:
    """Run ``nightly_billing`` and publish invoices, notifications and the action log together."""
    out = nightly_billing(t, now, days)
    path = write_snapshot(t.spark, {"invoices": out["invoices"], "notifications": out["notifications"],
                                    "billing_actions": out["actions"]}, root)
    return path, read_snapshot_table(t.spark, path, "billing_actions")


def payment_posting(t: ClinicTables, now, payments: DataFrame | None = None) -> dict[str, DataFrame]:
    """Admit a batch of payments in order, settle the invoices that received accepted
    payments, flag sent and overdue notices, and produce the audit rows.

    Returns ``summary`` (one row per invoice with an accepted payment) and the
    next ``payments``, ``invoices``, ``notifications``, ``quarantine`` and ``audit``.
    """
    batch = payments if payments is not None else t.payments
    # Every output below derives from the admission decisions: compute them once.
    decided = materialize(admit_payments(t, batch))
    accepted = decided.filter("accepted")
    per_invoice = accepted.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("accepted_payments"))
    totals = decided.groupBy("invoice_id").agg(F.max("accepted_total").alias("accepted_total"))
    inv = t.invoices.select(F.col("id").alias("invoice_id"), "total_amount", F.col("status").alias("_old"),
                            "created_at")
    now_c = ts_lit(as_datetime(now))
    settled = F.when(F.col("accepted_total") >= F.col("total_amount"), F.lit("Paid")).otherwise(F.lit("Sent"))
    old_sent = F.coalesce(F.col("_old") == "Sent", F.lit(False))
    summary = (per_invoice.join(totals, "invoice_id").join(inv, "invoice_id")
               .withColumn("settled_status", settled)
               .withColumn("sent_notice", (F.col("settled_status") == "Sent") & ~old_sent)
               .withColumn("_days", whole_days("created_at", now_c))
               .withColumn("final_status", F.when((F.col("settled_status") == "Sent") & (F.col("_days") >= 30),
                                                  F.lit("Overdue")).otherwise(F.col("settled_status")))
               .withColumn("overdue_notice", F.col("final_status") == "Overdue"))
    invoices = apply_invoice_status(t.invoices, summary, now, status_col="final_status")
    by_id = batch.join(accepted.select("id"), "id", "left_semi")
    pays = t.payments.join(batch.select("id"), "id", "left_anti").unionByName(by_id.select(*t.payments.columns))
    patients = t.invoices.select(F.col("id").alias("invoice_id"), "patient_id")
    notice_rows = summary.join(patients, "invoice_id").select(
        F.explode(F.array_compact(F.array(
            F.when(F.col("sent_notice"), F.struct(F.lit("invoice_sent").alias("type"), F.lit(SENT_TITLE).alias("title"),
                                                  F.lit(SENT_MESSAGE).alias("message"))),
            F.when(F.col("overdue_notice"), F.struct(F.lit("invoice_overdue").alias("type"),
                                                     F.lit(OVERDUE_TITLE).alias("title"),
                                                     overdue_message(F.col("_days")).alias("message")))))).alias("n"),
        "invoice_id", "patient_id")
    new_notices = notice_rows.select(
        F.col("n.type").alias("type"), F.col("patient_id").alias("recipient_id"), F.lit("patient").alias("recipient_type"),
        F.col("n.title").alias("title"), F.col("n.message").alias("message"), F.lit("invoices").alias("related_table"),
        F.col("invoice_id").alias("related_id"), F.lit("pending").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("scheduled_for"),
        (F.col("invoice_id") * 2 + (F.col("n.type") == "invoice_overdue").cast("int")).alias("_order"))
    outbox = append_notifications(t.notifications, new_notices, now, "_order")
    quarantine = decided.filter(~F.col("accepted")).select(F.lit("payments").alias("table_name"),
                                                           F.col("id").alias("row_id"), "reason")
    # Only the touched rows can differ: diff those, not the whole tables.
    touched_invoices = summary.select(F.col("invoice_id").alias("id"))
    # The stored table may hold the batch already; before posting, none of its payments counted.
    before, touched_payments = t.payments.where(F.lit(False)), batch.select("id")
    audit = audit_changes("invoices", t.invoices.join(touched_invoices, "id", "left_semi"),
                          invoices.join(touched_invoices, "id", "left_semi"), now).unionByName(
        audit_changes("payments", before,
                      pays.join(touched_payments, "id", "left_semi"), now))
    out_summary = summary.select("invoice_id", "accepted_payments", "accepted_total", "settled_status",
                                 "sent_notice", "final_status", "overdue_notice")
    return {"summary": out_summary, "payments": pays, "invoices": invoices, "notifications": outbox,
            "quarantine": quarantine, "audit_log": audit}


def run_payment_posting(t: ClinicTables, now, root: str, payments: DataFrame | None = None
                        ) -> tuple[str, DataFrame]:
    out = payment_posting(t, now, payments)
    path = write_snapshot(t.spark, {k: v for k, v in out.items()}, root)
    return path, read_snapshot_table(t.spark, path, "summary")
