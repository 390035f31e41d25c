"""Billing workflows: invoice generation, visit completion, settlement and overdue marking,
plus the visit status moves that treatment lines and closures cause.

Each function returns new rows or per-request outcomes and mutates nothing;
``plans`` composes them and writes the next table state as one snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime, number_with_date, ts_lit, zero_money
from clinicflow.functions.keys import max_key, with_rank
from clinicflow.functions.money import paid_per_invoice
from clinicflow.operators.merge import overwrite_fields
from clinicflow.sources.tables import ClinicTables

INVOICE_COLUMNS = ["id", "patient_id", "appointment_id", "invoice_number", "total_amount", "status",
                   "created_at", "updated_at"]


def treatment_totals(t: ClinicTables) -> DataFrame:
    """``appointment_id, treatment_total``: sum of line totals per visit (nulls skipped)."""
    return t.treatment_records.groupBy("appointment_id").agg(
        F.sum("total_price").alias("treatment_total"))


def invoiced_visits(t: ClinicTables) -> DataFrame:
    return (t.invoices.filter(F.col("appointment_id").isNotNull())
            .select(F.col("appointment_id")).distinct())


def new_invoices(billable: DataFrame, t: ClinicTables, now) -> DataFrame:
    """Draft invoices for ``billable`` (``appointment_id, patient_id, treatment_total``).

    Ids continue after the largest existing invoice id in appointment id
    order; the number is ``INV-yyyyMMdd-<id>``.
    """
    now_c = ts_lit(as_datetime(now))
    ranked = with_rank(billable, "appointment_id")
    ids = max_key(t.invoices) + F.col("rank")
    return ranked.select(
        ids.alias("id"), "patient_id", "appointment_id",
        number_with_date("INV", now_c, ids).alias("invoice_number"),
        F.col("treatment_total").cast("decimal(10,2)").alias("total_amount"),
        F.lit("Draft").alias("status"), now_c.alias("created_at"), now_c.alias("updated_at"))


def billable_visits(t: ClinicTables) -> DataFrame:
    """Completed visits with a positive treatment total and no invoice."""
    visits = (t.appointments.filter(F.col("status") == "Completed")
              .select(F.col("id").alias("appointment_id"), "patient_id"))
    return (visits.join(invoiced_visits(t), "appointment_id", "left_anti")
            .join(treatment_totals(t), "appointment_id")
            .filter(F.col("treatment_total") > 0))


def generate_invoices(t: ClinicTables, now, billable: DataFrame | None = None) -> DataFrame:
    """One Draft invoice per billable visit; pass ``billable_visits`` if they are stored already.

    Running it again on the invoices plus its output adds nothing.
    """
    return new_invoices(billable if billable is not None else billable_visits(t), t, now)


def complete_appointments(t: ClinicTables, now, ids: DataFrame | None = None) -> DataFrame:
    """Complete visits by id; the first failing check gives the message.

    Checks: not found, already Completed, treatment total 0 or less, already
    invoiced. A success invoices the visit (as ``generate_invoices`` does) and
    marks it Completed from any status, Cancelled included.
    """
    req = (ids if ids is not None else t.appointments.select("id")).select(
        F.col("id").alias("appointment_id")).distinct()
    visits = t.appointments.select(F.col("id").alias("appointment_id"), "patient_id", "status",
                                   F.lit(True).alias("_found"))
    billed = invoiced_visits(t).withColumn("_billed", F.lit(True))
    rows = (req.join(visits, "appointment_id", "left")
            .join(treatment_totals(t), "appointment_id", "left")
            .join(billed, "appointment_id", "left")
            .withColumn("treatment_total", F.coalesce("treatment_total", zero_money())))
    message = (F.when(F.col("_found").isNull(), F.lit("Appointment not found"))
               .when(F.col("status") == "Completed", F.lit("Appointment is already completed"))
               .when(F.col("treatment_total") <= 0,
                     F.lit("Cannot complete appointment without treatment records"))
               .when(F.col("_billed").isNotNull(), F.lit("Invoice already exists for this appointment")))
    rows = rows.withColumn("_fail", message)
    made = new_invoices(rows.filter(F.col("_fail").isNull())
                        .select("appointment_id", "patient_id", "treatment_total"), t, now)
    made = made.select("appointment_id", F.col("id").alias("invoice_id"), "invoice_number", "total_amount")
    out = rows.join(made, "appointment_id", "left")
    ok = F.col("_fail").isNull()
    return out.select(
        "appointment_id", ok.alias("success"),
        F.coalesce("_fail", F.lit("Appointment completed successfully")).alias("message"),
        F.when(ok, F.lit("Completed")).otherwise(F.col("status")).alias("new_status"),
        "invoice_id", "invoice_number", "total_amount")


def settle_invoices(t: ClinicTables, payments: DataFrame | None = None) -> DataFrame:
    """Invoices that received payments become Paid when all their payments cover the total,
    otherwise Sent (whatever the old status). Others are not listed."""
    pays = payments if payments is not None else t.payments
    paid = paid_per_invoice(pays, "total_paid").withColumnRenamed("invoice_id", "id")
    return (t.invoices.select("id", F.col("status").alias("old_status"), "total_amount")
            .join(paid, "id")
            .select(F.col("id").alias("invoice_id"), "old_status", "total_paid",
                    F.when(F.col("total_paid") >= F.col("total_amount"), F.lit("Paid"))
                    .otherwise(F.lit("Sent")).alias("new_status")))


def mark_overdue(t: ClinicTables, now, days: int = 30) -> DataFrame:
    """Sent invoices created strictly before ``now - days`` and not fully paid become Overdue."""
    now = as_datetime(now)
    cutoff = ts_lit(now - dt.timedelta(days=days))
    paid = paid_per_invoice(t.payments, "total_paid").withColumnRenamed("invoice_id", "id")
    return (t.invoices.filter((F.col("status") == "Sent") & (F.col("created_at") < cutoff))
            .join(paid, "id", "left")
            .withColumn("total_paid", F.coalesce("total_paid", zero_money()))
            .filter(F.col("total_paid") < F.col("total_amount"))
            .select(F.col("id").alias("invoice_id"), "created_at", "total_paid",
                    F.lit("Overdue").alias("new_status"), ts_lit(now).alias("updated_at")))


def start_treated_appointments(t: ClinicTables, new_records: DataFrame | None = None) -> DataFrame:
    """Visits that received treatment lines: Scheduled moves to In Progress; lines on
    Cancelled or No Show visits are refused; other statuses stay."""
    recs = new_records if new_records is not None else t.treatment_records
    touched = recs.select(F.col("appointment_id").alias("id")).distinct()
    visits = t.appointments.select("id", F.col("status").alias("old_status")).join(touched, "id")
    return visits.select(
        F.col("id").alias("appointment_id"), "old_status",
        F.when(F.col("old_status") == "Scheduled", F.lit("In Progress")).otherwise(F.col("old_status"))
        .alias("new_status"),
        F.coalesce(F.col("old_status").isin("Cancelled", "No Show"), F.lit(False)).alias("refused"))


NO_SHOW_TEXT = "Patient did not show up for appointment"


def close_requests(t: ClinicTables) -> DataFrame:
    """Closure requests found in the stored visits: Cancelled ones as cancel, No Show as no_show."""
    a = t.appointments.filter(F.col("status").isin("Cancelled", "No Show"))
    return a.select(F.col("id").alias("appointment_id"),
                    F.when(F.col("status") == "Cancelled", F.lit("cancel")).otherwise(F.lit("no_show"))
                    .alias("action"), F.col("cancellation_reason").alias("reason"))


def close_appointments(t: ClinicTables, requests: DataFrame, now) -> DataFrame:
    """Cancel (needs a non-blank reason) or mark No Show (default reason text), from any status."""
    visits = t.appointments.select(F.col("id").alias("appointment_id"), "status", "cancellation_reason",
                                   "updated_at")
    rows = requests.join(visits, "appointment_id")
    cancel = F.col("action") == "cancel"
    refused = F.when(cancel & (F.col("reason").isNull() | (F.trim("reason") == "")),
                     F.lit("Cancellation reason is required"))
    ok = refused.isNull()
    reason = F.when(cancel, F.col("reason")).otherwise(
        F.when(F.col("reason").isNull() | (F.col("reason") == ""), F.lit(NO_SHOW_TEXT))
        .otherwise(F.col("reason")))
    return rows.select(
        "appointment_id", "action", refused.alias("refused_reason"),
        F.when(ok, F.when(cancel, F.lit("Cancelled")).otherwise(F.lit("No Show")))
        .otherwise(F.col("status")).alias("status"),
        F.when(ok, reason).otherwise(F.col("cancellation_reason")).alias("cancellation_reason"),
        F.when(ok, ts_lit(as_datetime(now))).otherwise(F.col("updated_at")).alias("updated_at"))


def apply_invoice_status(invoices: DataFrame, changes: DataFrame, now=None, id_col: str = "invoice_id",
                         status_col: str = "new_status") -> DataFrame:
    """Invoices with ``status`` replaced for the ids in ``changes``; ``updated_at`` is
    stamped with ``now`` when given."""
    ch = changes.select(F.col(id_col).alias("id"), F.col(status_col).alias("_new"))
    out = invoices.join(ch, "id", "left").withColumn("status", F.coalesce("_new", "status"))
    if now is not None:
        out = out.withColumn("updated_at", F.when(F.col("_new").isNotNull(), ts_lit(as_datetime(now)))
                             .otherwise(F.col("updated_at")))
    return out.select(*INVOICE_COLUMNS)


def apply_starts(visits: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Visits with the status that ``start_treated_appointments`` gives those that it moved."""
    moved = outcomes.where("NOT refused AND new_status <> old_status")
    return overwrite_fields(visits, moved.select(F.col("appointment_id").alias("id"), F.col("new_status").alias("status"),
                                                 ts_lit(as_datetime(now)).alias("updated_at")))


def apply_closures(visits: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Visits that ``close_appointments`` cancelled or marked as missed, with their reason."""
    return overwrite_fields(visits, outcomes.where("refused_reason IS NULL").select(
        F.col("appointment_id").alias("id"), "status", "cancellation_reason", "updated_at"))
