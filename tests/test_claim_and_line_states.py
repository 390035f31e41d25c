"""Next states of claims, visits and treatment lines."""

from builders import T0, frame, money, tables, visit
from pyspark.sql import functions as F

from clinicflow.operators import billing, claims


def claim(id, status, **kw):
    return {"id": id, "invoice_id": id, "patient_insurance_id": 1, "claim_number": f"CLM-{id}", "claim_amount": money(50),
            "approved_amount": money(0), "status": status, "submission_date": T0, "created_at": T0, "updated_at": T0, **kw}


def test_resubmitted_claims_replace_rejected_ones(spark):
    t = tables(spark, insurance_claims=[claim(1, "Rejected", rejection_reason="no"), claim(2, "Paid"), claim(5, "Rejected")])
    after = claims.apply_resubmissions(t.insurance_claims, claims.resubmit_claims(t, T0), T0).collect()
    assert sorted((r.id, r.status, r.invoice_id, r.claim_amount) for r in after) == [
        (1, "Cancelled", 1, money(50)), (2, "Paid", 2, money(50)), (5, "Cancelled", 5, money(50)),
        (6, "Submitted", 1, money(50)), (7, "Submitted", 5, money(50))]


def test_decisions_change_only_accepted_claims(spark):
    t = tables(spark, insurance_claims=[claim(1, "Submitted"), claim(2, "Submitted"), claim(3, "Submitted", rejection_reason="old")])
    decisions = spark.createDataFrame([(1, "Approved", money(30), None), (2, "Rejected", None, " "), (3, "Paid", money(9), None)],
                                      "claim_id long, status string, amount decimal(10,2), reason string")
    after = claims.apply_decisions(t.insurance_claims, claims.process_claims(t, decisions, T0), T0)
    assert after.columns == t.insurance_claims.columns
    assert {(r.id, r.status, r.approved_amount, r.rejection_reason) for r in after.collect()} == {
        (1, "Approved", money(30), None), (2, "Submitted", money(0), None), (3, "Paid", money(0), "old")}


def test_closed_and_started_visits(spark):
    t = tables(spark, appointments=[visit(1, T0), visit(2, T0), visit(3, T0, status="Cancelled")],
               treatment_records=[{"id": i, "appointment_id": i, "created_at": T0} for i in (1, 3)])
    started = billing.apply_starts(t.appointments, billing.start_treated_appointments(t), T0)
    assert {(r.id, r.status) for r in started.collect()} == {(1, "In Progress"), (2, "Scheduled"), (3, "Cancelled")}
    requests = frame(spark, "appointments", [visit(1, T0), visit(2, T0)]).select(
        F.col("id").alias("appointment_id"), F.lit("cancel").alias("action"), F.expr("if(id = 1, 'ill', '')").alias("reason"))
    closed = billing.apply_closures(t.appointments, billing.close_appointments(t, requests, T0))
    assert {(r.id, r.status, r.cancellation_reason) for r in closed.collect()} == {
        (1, "Cancelled", "ill"), (2, "Scheduled", None), (3, "Cancelled", None)}
