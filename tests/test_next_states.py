"""The table states that jobs publish, and how later runs find them."""

import datetime as dt
import json

import pytest
from builders import T0, frame, invoice, patient, payment, staff, tables, visit
from pyspark.sql import functions as F

from clinicflow.operators import merge
from clinicflow.plans import billing_run, ingest, publishing
from clinicflow.sources.snapshot import load_published, new_snapshot_path, read_snapshot_table, write_table
from clinicflow.sources.tables import load_tables, save_tables

REQUEST = ("seq long, id long, patient_id long, provider_id long, policy_number string, expiration_date date, "
           "coverage_percentage double, max_claim double, deductible double")
LATER, PAST = dt.date(2030, 1, 1), dt.date(2020, 1, 1)


def policy(id, number, **kw):
    return {"id": id, "patient_id": 1, "provider_id": 7, "provider_name": "Well", "policy_number": number,
            "coverage_details": '{"coverage_percentage":60.0}', "expiration_date": LATER, "is_active": True, "created_at": T0, **kw}


def test_files_with_other_columns_are_refused(spark, tmp_path):
    t = tables(spark, payments=[payment(1, 1, 5)])
    save_tables(t, f"{tmp_path}/in")
    t.payments.drop("notes").withColumn("id", F.col("id").cast("int")).write.mode("overwrite").parquet(f"{tmp_path}/in/payments.parquet")
    with pytest.raises(ValueError, match="id is int, not bigint; notes is missing, not string"):
        ingest.ingest_clinic_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert load_published(spark, f"{tmp_path}/in", f"{tmp_path}/out").invoices.count() == 0


def test_ingest_takes_empty_tables_and_readers_keep_the_last_whole_snapshot(spark, tmp_path):
    source, target = f"{tmp_path}/in", f"{tmp_path}/out"
    save_tables(tables(spark, patients=[patient(1, registered_branch=None)]), source)
    first = {r.table_name: (r.rows_read, r.rows_quarantined) for r in ingest.ingest_clinic_tables(spark, source, target).collect()}
    assert first.pop("patients") == (1, 1) and set(first.values()) == {(0, 0)}
    assert load_published(spark, source, target).patients.count() == 0
    # A run that stopped half-way left a table but no marker.
    write_table(frame(spark, "patients", [patient(2)]), new_snapshot_path(target), "patients")
    assert load_published(spark, source, target).patients.count() == 0


def test_billing_starts_from_the_night_before(spark, data_root, tmp_path):
    path, root, now = f"{data_root}/sf0.001", str(tmp_path), dt.datetime(2026, 7, 1, 9)
    assert billing_run.run_nightly_billing(load_tables(spark, path), now, root)[1].count() > 0
    tonight = load_published(spark, path, root)
    assert billing_run.run_nightly_billing(tonight, now, root)[1].count() == 0
    assert load_published(spark, path, root).invoices.count() == tonight.invoices.count()


def test_policy_writes(spark, tmp_path):
    t = tables(spark, patient_insurance=[policy(1, "A"), policy(2, "B")])
    requests = spark.createDataFrame([
        (1, 1, 1, 7, "A", LATER, None, None, None),      # no terms: the stored ones stay
        (2, 2, 1, 8, "B", LATER, 50.0, None, None),      # new terms and provider
        (3, None, 1, 7, "C", PAST, None, None, None),    # expired, so it holds no claim on C
        (4, None, 1, 7, "C", LATER, None, None, None),   # new
        (5, None, 1, 7, "C", LATER, None, None, None),   # the same again
        (6, 2, 1, 7, "A", LATER, None, None, None),      # belongs to policy 1
        (7, None, None, 7, "D", LATER, None, None, None)], REQUEST)
    path, outcomes = publishing.publish_policies(t, requests, T0, str(tmp_path))
    assert {r.seq: r.reason for r in outcomes.collect()} == {
        1: None, 2: None, 3: "policy expired", 4: None, 5: "duplicate policy", 6: "duplicate policy", 7: "missing field"}
    after = {r.id: r for r in read_snapshot_table(spark, path, "patient_insurance").collect()}
    assert set(after) == {1, 2, 3}
    assert {i: json.loads(r.coverage_details)["coverage_percentage"] for i, r in after.items()} == {1: 60, 2: 50, 3: 80}
    assert [after[i].provider_name for i in (1, 2, 3)] == ["Well", None, None]
    assert after[3].is_active and after[3].policy_number == "C"


def test_new_staff_and_patients_are_published(spark, tmp_path):
    t = tables(spark, medical_staff=[staff(1, license_number="L1")], patients=[patient(4)])
    rows = frame(spark, "medical_staff", [staff(8, first_name="Eve", license_number="L2"), staff(9, license_number="L1")])
    path, outcomes = publishing.publish_staff(t, rows.withColumn("seq", F.col("id")).drop("username"), T0, f"{tmp_path}/staff")
    assert outcomes.where("accepted").count() == 1
    directory = {r.id: r for r in read_snapshot_table(spark, path, "medical_staff").collect()}
    assert set(directory) == {1, 2} and directory[2].username == "eve.doc8" and directory[2].user_id == 502

    docs = merge.patient_documents(t).unionByName(spark.createDataFrame([(9, "{}")], "seq long, doc string"))
    path, outcomes = publishing.publish_registrations(t, docs, T0, f"{tmp_path}/patients")
    assert {r.seq: r.accepted for r in outcomes.collect()} == {4: True, 9: False}
    assert sorted(r.id for r in read_snapshot_table(spark, path, "patients").collect()) == [4, 5]


def test_unreadable_values_keep_the_stored_ones(spark, tmp_path):
    image = json.dumps({"id": 1, "patient_id": 1, "appointment_id": None, "invoice_number": "INV-1", "total_amount": 9,
                        "status": "Paid", "created_at": "not a date", "updated_at": "2026-07-01T09:00:00"})  # deliberately broken
    change = {"seq": 1, "op": "UPDATE", "at": T0, "table_name": "invoices", "record_id": 1, "new_values": image}
    t = tables(spark, invoices=[invoice(1, 5)], row_changes=[change])
    path, _ = publishing.publish_change_feed(t, str(tmp_path))
    after = read_snapshot_table(spark, path, "invoices").first()
    assert (after.status, after.created_at) == ("Paid", T0)
    assert [(r.record_id, r.fields) for r in read_snapshot_table(spark, path, "change_quarantine").collect()] == [(1, ["created_at"])]


def test_patches_and_deletes_are_audited(spark, tmp_path):
    t = tables(spark, appointments=[visit(1, T0)], invoices=[invoice(1, 5, appointment_id=1), invoice(2, 5)])
    patches = spark.createDataFrame([(1, 2, "Paid")], "seq long, id long, status string")
    path, _ = publishing.publish_patches(t, patches, T0, f"{tmp_path}/patch")
    assert [(r.action, r.record_id) for r in read_snapshot_table(spark, path, "audit_log").collect()] == [("UPDATE", "2")]
    requests = spark.createDataFrame([("appointments", 1), ("invoices", 2)], "table_name string, record_id long")
    path, _ = publishing.publish_deletes(t, requests, T0, f"{tmp_path}/delete")
    assert {(r.table_name, r.action, r.record_id) for r in read_snapshot_table(spark, path, "audit_log").collect()} == {
        ("appointments", "DELETE", "1"), ("invoices", "UPDATE", "1"), ("invoices", "DELETE", "2")}
