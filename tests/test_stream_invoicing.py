"""Streamed invoices are the same for any split of the feed, and none is made twice. The feed is made up for the tests."""

import datetime as dt
import json
import random

import pytest
from builders import T0, frame, invoice, money

from clinicflow.streaming import invoicing


def made_up_feed():
    rng = random.Random(8)
    changes = []
    for seq in range(1, 400):
        old, new = ({"status": rng.choice(["Scheduled", "Completed", "Completed ", None]), "patient_id": 5} for _ in range(2))
        changes.append({"seq": seq, "op": rng.choice(["UPDATE", "UPDATE", "INSERT"]), "at": T0 + dt.timedelta(hours=rng.randint(-900, 900)),
                        "table_name": rng.choice(["appointments"] * 4 + ["invoices"]), "record_id": rng.choice([rng.randint(1, 90), 1 << 21]),
                        "old_values": rng.choice([None, json.dumps(old)]), "new_values": rng.choice([None, *[json.dumps(new)] * 5])})
    lines = [{"id": i, "appointment_id": rng.randint(1, 95), "treatment_id": 1, "total_price": rng.choice([None, money(0), money(12.5)]),
              "created_at": T0} for i in range(150)] + [{"id": 900, "appointment_id": 1 << 21, "total_price": money(3)}]
    return changes, lines, [invoice(i, 10, appointment_id=i or None) for i in range(0, 90, 6)]


def expected(changes, lines, invoices):
    billed, out = {i["appointment_id"] for i in invoices}, {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        old, new = (json.loads(c[k] or "{}") for k in ("old_values", "new_values"))
        visit = c["record_id"]
        total = sum(x["total_price"] or 0 for x in lines if x["appointment_id"] == visit)
        if ((c["table_name"], c["op"], new.get("status")) == ("appointments", "UPDATE", "Completed") and old.get("status") != "Completed"
                and visit not in billed and total > 0):
            out.setdefault(visit, (visit, c["seq"], new["patient_id"], total, c["at"]))
    return sorted(out.values())


@pytest.fixture()
def clinic(spark):
    changes, lines, invoices = made_up_feed()
    return changes, frame(spark, "treatment_records", lines), frame(spark, "invoices", invoices), expected(changes, lines, invoices)


def result(spark, sink):
    rows = invoicing.streamed_invoices(spark, sink).collect()
    assert len({r.invoice_number for r in rows}) == len(rows) and {r.status for r in rows} == {"Draft"}
    return sorted((r.appointment_id, r.seq, r.patient_id, r.total_amount, r.created_at) for r in rows)


def test_batches_copies_and_restarts_change_nothing(spark, tmp_path, clinic):
    changes, lines, invoices, want = clinic
    source, steps, whole = str(tmp_path / "feed"), str(tmp_path / "steps"), str(tmp_path / "whole")

    def deliver(rows):
        frame(spark, "row_changes", rows).coalesce(1).write.mode("append").parquet(source)

    def run(sink, **how):
        invoicing.stream_invoicing(spark, source, lines, invoices, f"{sink}-progress", sink, **how)
        return result(spark, sink)

    deliver(changes[:150])
    assert 0 < len(run(steps)) < len(want)
    deliver(changes[100:300])
    deliver(changes[300:])
    assert run(steps, max_files=1) == want
    deliver(changes)  # everything once more
    assert run(steps) == want
    assert run(whole) == want
    table = invoicing.with_streamed(invoices, steps)
    assert table.select("id").distinct().count() == table.count() == invoices.count() + len(want)


def test_repeated_batch_replaces_its_own_invoices(spark, tmp_path, clinic):
    changes, lines, invoices, want = clinic
    sink = str(tmp_path / "sink")
    write = invoicing.invoice_batch_writer(lines, invoices, sink)
    for batch_id in (0, 0, 1):
        write(frame(spark, "row_changes", changes), batch_id)
        assert result(spark, sink) == want
    write(frame(spark, "row_changes", []), 2)
    assert result(spark, sink) == want
