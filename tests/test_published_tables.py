"""What jobs write: published payouts, payment audit rows, late notices, exact rounding and patient search."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs, load_tables
from clinicflow.functions.columns import pct
from clinicflow.operators import claims, listings, merge
from clinicflow.operators.validation import payment_reason
from clinicflow.plans import billing_run, publishing
from clinicflow.sources.snapshot import read_snapshot_table
from clinicflow.streaming import jobs as streams


@pytest.fixture(scope="module")
def t(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


def test_published_payouts_pass_the_payment_checks(spark, t, tmp_path):
    path, payouts = publishing.publish_claim_payouts(t, claims.decisions_from_claims(t), jobs.AS_OF, str(tmp_path))
    added = read_snapshot_table(spark, path, "payments").join(t.payments.select("id"), "id", "left_anti")
    assert 0 < added.count() < payouts.count()
    assert payment_reason(added, t.invoices).where("pay_reason IS NOT NULL").count() == 0
    assert added.where("processed_by IS NULL").count() == 0
    cancelled = t.invoices.where("status = 'Cancelled'").select("id")
    assert read_snapshot_table(spark, path, "invoices").join(cancelled, "id", "left_semi").where("status <> 'Cancelled'").count() == 0


def test_each_accepted_payment_is_audited_as_an_insert(t):
    out = billing_run.payment_posting(t, jobs.AS_OF)
    rows = {(r.action, r["count"]) for r in out["audit_log"].where("table_name = 'payments'").groupBy("action").count().collect()}
    accepted = out["summary"].agg(F.sum("accepted_payments")).first()[0]
    assert rows == {("INSERT", accepted)} and out["quarantine"].count() > 0


def test_notices_of_very_late_changes_come_once_and_are_due(spark, t, tmp_path):
    changes = t.row_changes.where("table_name = 'invoices' AND op = 'INSERT' AND new_values LIKE '%\"Sent\"%'").dropDuplicates(["seq"])
    first, late = changes.orderBy("seq").limit(5), changes.orderBy("seq").limit(6)
    source, sink = f"{tmp_path}/in", f"{tmp_path}/out"
    first.write.parquet(source)
    streams.stream_notices(spark, source, f"{tmp_path}/ck", sink)
    late.withColumn("at", F.when(F.col("seq") == late.agg(F.max("seq")).first()[0], F.col("at") - F.expr("INTERVAL 40 DAYS"))
                    .otherwise(F.col("at"))).write.mode("append").parquet(source)
    streams.stream_notices(spark, source, f"{tmp_path}/ck", sink)
    sent = [r.seq for r in streams.read_output(spark, sink, "notices").where("type = 'invoice_sent'").collect()]
    assert sorted(sent) == sorted(r.seq for r in late.collect())
    outbox = streams.read_output(spark, sink, "outbox")
    assert outbox.columns == t.notifications.columns
    from clinicflow.operators.notifications import due_notifications
    assert due_notifications(t.replace(notifications=outbox), dt.datetime(2030, 1, 1)).count() == outbox.count() >= 6


def test_rates_are_rounded_once(spark):
    rows = [(1, 20001), (10000, 2000001), (1, 3), (2, 3), (1, 8), (-1, 8), (5, 0), (None, 5), (5, None), (1, 200)]
    found = spark.createDataFrame(rows, "n long, d long").select(pct(F.col("n"), F.col("d"), 2).alias("two"), pct(F.col("n"), F.col("d"), 0).alias("none")).collect()
    assert [r.two for r in found] == [None if x is None else Decimal(x) for x in (
        "0.00", "0.50", "33.33", "66.67", "12.50", "-12.50", "0.00", None, "0.00", "0.50")]
    assert [r.none for r in found] == [0, 0, 33, 67, 13, -13, 0, None, 0, 1]


def test_search_takes_any_sign(t):
    patients = t.patients.limit(1).withColumns({"first_name": F.lit("a\\b"), "is_active": F.lit(True)})
    one = t.replace(patients=patients)
    assert listings.search_patients(one, "A\\B").count() == 1
    assert listings.search_patients(one, "\\").count() == 1
    assert listings.search_patients(one, "²").count() == 0


def test_stored_staff_cannot_be_onboarded_again(t):
    again = t.medical_staff.withColumn("seq", F.col("id")).drop("user_id")
    assert merge.onboard_staff(t, again, jobs.AS_OF).where("accepted").count() == 0


def test_every_table_row_is_checked(spark, data_root, t):
    found = {r.table_name: r["count"] for r in jobs.check_constraints_all(spark, os.path.join(data_root, "sf0.01")).groupBy("table_name").count().collect()}
    assert found == {n: t.table(n).count() for n in jobs.CHECKED_TABLES}
