"""Visit-to-cash cycle: bookings through treatment, invoicing, claims and payments, ending
in a per-invoice money balance.

The run admits the stored booking requests, moves treated visits along,
invoices completed visits that have no bill, admits the stored payments in
order, pays out approved claims against what is left, and then checks for
every invoice that patient payments plus insurer payouts never exceed its
total and that the resulting status agrees with the remaining balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import zero_money
from clinicflow.operators.admission import admit_appointments, admit_payments
from clinicflow.operators.billing import INVOICE_COLUMNS, generate_invoices, start_treated_appointments
from clinicflow.operators.claims import claim_payouts, decisions_from_claims, payable_payouts
from clinicflow.sources.snapshot import materialize
from clinicflow.sources.tables import ClinicTables


def visit_to_cash_cycle(t: ClinicTables, now) -> DataFrame:
    """One row per invoice (stored or newly generated) with ``total_amount``,
    ``patient_paid``, ``insurer_paid``, ``remaining``, ``status`` and ``balanced``."""
    bookings = admit_appointments(t)
    booked = materialize(t.appointments.join(bookings.filter("accepted").select("id"), "id", "left_semi"))
    moved = start_treated_appointments(t.replace(appointments=booked))
    visits = (booked.join(moved.filter(~F.col("refused")).select(F.col("appointment_id").alias("id"),
                                                               F.col("new_status").alias("_moved")), "id", "left")
              .withColumn("status", F.coalesce("_moved", "status")).drop("_moved"))
    t1 = t.replace(appointments=materialize(visits))
    invoices = materialize(t.invoices.unionByName(generate_invoices(t1, now).select(*INVOICE_COLUMNS)))
    t2 = t1.replace(invoices=invoices)
    admitted = admit_payments(t2)
    accepted = materialize(t.payments.join(admitted.filter("accepted").select("id"), "id", "left_semi"))
    t3 = t2.replace(payments=accepted)
    payouts = payable_payouts(claim_payouts(t3, decisions_from_claims(t3), now), invoices)
    patient = accepted.groupBy("invoice_id").agg(F.sum("amount").alias("patient_paid"))
    insurer = payouts.groupBy("invoice_id").agg(F.sum("amount").alias("insurer_paid"))
    rows = (invoices.select(F.col("id").alias("invoice_id"), "total_amount", F.col("status").alias("stored_status"))
            .join(patient, "invoice_id", "left").join(insurer, "invoice_id", "left")
            .withColumn("patient_paid", F.coalesce(F.col("patient_paid").cast("decimal(20,2)"), zero_money()))
            .withColumn("insurer_paid", F.coalesce(F.col("insurer_paid").cast("decimal(20,2)"), zero_money()))
            .withColumn("remaining", (F.col("total_amount") - F.col("patient_paid") - F.col("insurer_paid"))
                        .cast("decimal(22,2)")))
    paid_any = (F.col("patient_paid") + F.col("insurer_paid")) > 0
    status = (F.when(paid_any & (F.col("remaining") <= 0), F.lit("Paid"))
              .when(paid_any, F.lit("Sent")).otherwise(F.col("stored_status")))
    # Money on a cancelled invoice is out of balance, whatever its total.
    on_cancelled = paid_any & (F.col("stored_status") == "Cancelled")
    balanced = ((F.col("remaining") >= 0) | (F.col("total_amount") < 0)) & ~on_cancelled
    return rows.select("invoice_id", "total_amount", "patient_paid", "insurer_paid", "remaining",
                       status.alias("status"), balanced.alias("balanced")).orderBy("invoice_id")
