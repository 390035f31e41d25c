"""Results do not depend on how many shuffle partitions a session uses."""

import os

import pytest
from builders import T0, invoice, tables
from frames import canon

from clinicflow import jobs
from clinicflow.functions import keys
from clinicflow.operators import claims

JOBS = ["admit_appointments", "admit_payments", "appointment_conflicts", "available_slots", "generate_invoices",
        "payment_receipts", "claim_payouts", "check_constraints", "outstanding_balances", "invoice_listing"]


def rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_other_partition_counts(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


@pytest.mark.parametrize("name", ["appointment_conflicts", "claim_analytics", "booking_reminders", "payment_receipts"])
def test_same_result_in_another_session_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_claims_go_to_more_tasks_as_they_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 4)
    t = tables(spark, invoices=[invoice(i, 100) for i in range(1, 41)],
               patient_insurance=[{"id": 1, "patient_id": 1, "is_active": True}])
    made = claims.submit_claims(t, claims.claim_requests(t), T0)
    assert made.rdd.getNumPartitions() >= 10
    assert sorted(r.claim_id for r in made.collect()) == list(range(1, 41))
