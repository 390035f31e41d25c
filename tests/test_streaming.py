"""Each streaming job equals its batch twin when the same rows arrive in several
micro-batches, with a stop and a restart half-way."""

import os

import pyarrow.parquet as pq
import pytest
from frames import canon
from pyspark.sql import functions as F

from clinicflow.operators import admission, audit, notifications
from clinicflow.sources.tables import load_tables
from clinicflow.streaming import jobs as streams


def split_into_files(src: str, folder: str, key: str, parts: int) -> list[str]:
    """Write ``src`` sorted by ``key`` as ``parts`` files with increasing modification times."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def staged(tmp_path, data_root, table, key, parts=4):
    """All files in a staging folder; the first half is moved into the source folder now."""
    stage = tmp_path / "stage"
    source = tmp_path / "source"
    files = split_into_files(os.path.join(data_root, "sf0.001", f"{table}.parquet"), str(stage), key, parts)
    source.mkdir()
    for f in files[: parts // 2]:
        os.replace(f, source / os.path.basename(f))

    def release_rest():
        for f in files[parts // 2:]:
            os.replace(f, source / os.path.basename(f))
    return str(source), release_rest


def as_set(df, cols):
    return sorted((tuple(canon(v) for v in r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture()
def bundle(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.001"))


def test_stream_audit_equals_audit_trail(spark, tmp_path, data_root, bundle):
    source, rest = staged(tmp_path, data_root, "row_changes", "seq")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    streams.stream_audit(spark, source, ck, sink, max_files=1)
    rest()
    streams.stream_audit(spark, source, ck, sink, max_files=1)
    streams.stream_audit(spark, source, ck, sink, max_files=1)
    got = streams.read_audit(spark, sink)
    want = audit.audit_trail(bundle)
    assert as_set(got, want.columns) == as_set(want, want.columns)


def test_stream_notices_equals_batch(spark, tmp_path, data_root, bundle):
    source, rest = staged(tmp_path, data_root, "row_changes", "seq")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    streams.stream_notices(spark, source, ck, sink, max_files=1)
    rest()
    streams.stream_notices(spark, source, ck, sink, max_files=1)
    got = streams.read_output(spark, sink, "notices")
    want = notifications.change_notices_from(bundle.row_changes.dropDuplicates(["seq"]))
    assert as_set(got, want.columns) == as_set(want, want.columns)


def test_stream_ledger_equals_admit_payments(spark, tmp_path, data_root, bundle):
    source, rest = staged(tmp_path, data_root, "payments", "id")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    streams.stream_ledger(spark, source, bundle.invoices, ck, sink, max_files=1)
    rest()
    streams.stream_ledger(spark, source, bundle.invoices, ck, sink, max_files=1)
    got = streams.read_output(spark, sink, "decisions")
    want = (admission.admit_payments(bundle)
            .join(bundle.invoices.select(F.col("id").alias("invoice_id"), "total_amount"), "invoice_id", "left")
            .withColumn("invoice_status", F.when(F.col("accepted"), F.when(
                F.col("accepted_total") >= F.col("total_amount"), "Paid").otherwise("Sent"))))
    cols = ["id", "invoice_id", "accepted", "reason", "accepted_total", "invoice_status"]
    assert as_set(got, cols) == as_set(want, cols)
    ledger = streams.read_output(spark, sink, "ledger")
    accepted = bundle.payments.join(want.where("accepted"), "id", "left_semi")
    assert as_set(ledger, accepted.columns) == as_set(accepted, accepted.columns)
    status = want.where("accepted").groupBy("invoice_id").agg(
        F.max("accepted_total").alias("accepted_total"), F.max_by("invoice_status", "id").alias("status"))
    current = streams.invoice_statuses(spark, sink).rows()
    assert as_set(current, status.columns) == as_set(status, status.columns)


def test_repeated_batch_starts_from_the_sums_before_it(spark, tmp_path, bundle):
    write = streams.ledger_batch_writer(bundle.invoices, str(tmp_path))
    halves = [bundle.payments.where("id % 2 = 0"), bundle.payments.where("id % 2 = 1")]
    write(halves[0], 0)
    write(halves[1], 1)
    first = as_set(streams.invoice_statuses(spark, str(tmp_path)).rows(), ["invoice_id", "accepted_total", "status"])
    streams.ledger_batch_writer(bundle.invoices, str(tmp_path))(halves[1], 1)
    again = as_set(streams.invoice_statuses(spark, str(tmp_path)).rows(), ["invoice_id", "accepted_total", "status"])
    assert again == first
    assert streams.read_output(spark, str(tmp_path), "decisions").count() == bundle.payments.count()


def test_stream_bookings_equals_admit_appointments(spark, tmp_path, data_root, bundle):
    source, rest = staged(tmp_path, data_root, "appointments", "id")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    streams.stream_bookings(spark, source, bundle.branches, bundle.patients, ck, sink, max_files=1)
    rest()
    streams.stream_bookings(spark, source, bundle.branches, bundle.patients, ck, sink, max_files=1)
    got = streams.read_output(spark, sink, "decisions")
    want = admission.admit_appointments(bundle)
    visits = bundle.appointments.join(want.where("accepted"), "id", "left_semi")
    assert as_set(streams.read_bookings(spark, sink), visits.columns) == as_set(visits, visits.columns)
    assert visits.count() + streams.read_output(spark, sink, "quarantine").count() == got.count()
    assert as_set(got, want.columns) == as_set(want, want.columns)


def test_redelivery_in_a_later_batch_appears_once(spark, tmp_path, data_root, bundle):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "row_changes.parquet")).sort_by("seq")
    n = table.num_rows
    source = tmp_path / "source"
    source.mkdir()
    first, rest = table.slice(0, n // 2), table.slice(n // 2)
    late_copies = table.slice(0, 25)
    for i, chunk in enumerate([first, rest, late_copies]):
        path = source / f"part-{i:03d}.parquet"
        pq.write_table(chunk, str(path))
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    streams.stream_audit(spark, str(source), ck, sink, max_files=1)
    got = streams.read_audit(spark, sink)
    want = audit.audit_trail(bundle)
    assert got.count() == want.count()
    assert as_set(got, want.columns) == as_set(want, want.columns)
    ck2, sink2 = str(tmp_path / "ck2"), str(tmp_path / "sink2")
    streams.stream_notices(spark, str(source), ck2, sink2, max_files=1)
    notices = streams.read_output(spark, sink2, "notices")
    expected = notifications.change_notices_from(bundle.row_changes.dropDuplicates(["seq"]))
    assert as_set(notices, expected.columns) == as_set(expected, expected.columns)
