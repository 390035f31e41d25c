"""Laws of the multi-step jobs: reruns add nothing, counts add up, round trips hold."""

import os

from frames import canon
from pyspark.sql import functions as F

from clinicflow.jobs import AS_OF
from clinicflow.operators import merge, notifications
from clinicflow.plans import billing_run, cash_cycle, ingest
from clinicflow.schema import TABLES
from clinicflow.sources import export
from clinicflow.sources.snapshot import is_published, read_snapshot_table
from clinicflow.sources.tables import load_tables


def small(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.001"))


def rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=str)


def test_nightly_billing_second_run_adds_nothing(spark, data_root, tmp_path):
    t = small(spark, data_root)
    path, actions = billing_run.run_nightly_billing(t, AS_OF, str(tmp_path / "n1"))
    assert is_published(spark, path)
    assert actions.count() > 0
    t2 = t.replace(invoices=read_snapshot_table(spark, path, "invoices"),
                   notifications=read_snapshot_table(spark, path, "notifications"))
    again = billing_run.nightly_billing(t2, AS_OF)["actions"]
    assert again.count() == 0


def test_ingest_counts_add_up(spark, data_root, tmp_path):
    summary = ingest.ingest_clinic_tables(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "in"))
    got = {r.table_name: r for r in summary.collect()}
    assert set(got) == set(TABLES)
    for r in got.values():
        assert r.rows_accepted + r.rows_quarantined == r.rows_read
    again = ingest.ingest_clinic_tables(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "in"))
    assert rows(again) == rows(summary)


def test_patches_are_idempotent(spark, data_root):
    t = small(spark, data_root)
    once = merge.patch_rows(t, merge.invoice_patches(t), AS_OF)
    twice = merge.patch_rows(t.replace(invoices=once), merge.invoice_patches(t), AS_OF)
    assert rows(once) == rows(twice)


def test_change_feed_merge_is_idempotent(spark, data_root):
    t = small(spark, data_root)
    latest = merge.apply_change_feed(t)
    once = merge.merge_change_feed(t.invoices, latest, "invoices")
    twice = merge.merge_change_feed(once, latest, "invoices")
    assert rows(once) == rows(twice)
    deleted = latest.filter((F.col("table_name") == "invoices") & ~F.col("present")).select("record_id")
    assert once.join(deleted, once.id == deleted.record_id, "left_semi").count() == 0


def test_registration_round_trip(spark, data_root):
    t = small(spark, data_root)
    out = merge.register_patients(t, merge.patient_documents(t), AS_OF)
    accepted = out["outcomes"].filter("accepted")
    made = out["patients"].select("first_name", "last_name", "date_of_birth", "gender", "phone", "email")
    stored = (t.patients.join(accepted.select(F.col("seq").alias("id")), "id", "left_semi")
              .select("first_name", "last_name", "date_of_birth", "gender", "phone", "email"))
    assert rows(made) == rows(stored)
    assert out["outcomes"].count() == t.patients.count()


def test_reminders_are_not_queued_twice(spark, data_root):
    t = small(spark, data_root)
    first = notifications.overdue_notices(t, AS_OF)
    outbox = billing_run.append_notifications(t.notifications, first, AS_OF)
    assert notifications.overdue_notices(t.replace(notifications=outbox), AS_OF).count() == 0


def test_money_balances_through_the_cycle(spark, data_root):
    t = small(spark, data_root)
    out = cash_cycle.visit_to_cash_cycle(t, AS_OF)
    assert out.filter(~F.col("balanced")).count() == 0
    assert out.filter((F.col("remaining") == 0) & (F.col("patient_paid") + F.col("insurer_paid") > 0)
                      & (F.col("status") != "Paid")).count() == 0


def test_export_has_labelled_columns(spark, data_root, tmp_path):
    t = small(spark, data_root)
    path = export.export_report(t, "branch_summary", str(tmp_path / "b"), "csv")
    df = spark.read.option("header", "true").csv(path)
    assert df.columns == [label for _, label in export.EXPORTS["branch_summary"]]
    assert df.count() == t.branches.count()
