"""Order-dependent admission against a plain sequential version, on random small inputs."""

import datetime as dt
import random

from builders import T0, branch, invoice, money, patient, payment, tables, visit

from clinicflow.operators import admission


def sequential_bookings(requests, open_s=8 * 3600, close_s=18 * 3600):
    accepted_times = {}
    out = {}
    for r in sorted(requests, key=lambda r: r["id"]):
        when = r["appointment_datetime"]
        times = accepted_times.setdefault(r["doctor_id"], [])
        if any(abs((when - t).total_seconds()) <= 1800 for t in times):
            out[r["id"]] = (False, "conflict")
            continue
        secs = when.hour * 3600 + when.minute * 60 + when.second
        if r["type"] not in ("Emergency", "Walk-in") and not (open_s <= secs < close_s):
            out[r["id"]] = (False, "outside hours")
            continue
        out[r["id"]] = (True, None)
        if r["status"] not in ("Cancelled", "No Show"):
            times.append(when)
    return out


def test_bookings_match_sequential_fold(spark):
    rng = random.Random(7)
    requests = []
    for i in range(1, 400):
        day = T0.date() + dt.timedelta(days=rng.randrange(3))
        when = dt.datetime(day.year, day.month, day.day, rng.choice([7, 8, 9, 10, 17, 23]), rng.choice([0, 10, 20, 30, 45, 55]))
        requests.append(visit(rng.randrange(1, 100000) * 1000 + i, when, doctor_id=rng.randrange(1, 4),
                              status=rng.choice(["Scheduled", "Cancelled", "No Show", "Confirmed"]),
                              type=rng.choice(["Regular", "Walk-in", "Emergency", "Follow-up"])))
    t = tables(spark, branches=[branch(1)], patients=[patient(1)], appointments=requests)
    got = {r.id: (r.accepted, r.reason) for r in admission.admit_appointments(t).collect()}
    assert got == sequential_bookings(requests)
    live = [r for r in requests if got[r["id"]][0] and r["status"] not in ("Cancelled", "No Show")]
    for a in live:
        for b in live:
            if a["id"] < b["id"] and a["doctor_id"] == b["doctor_id"]:
                assert abs((a["appointment_datetime"] - b["appointment_datetime"]).total_seconds()) > 1800


def test_unbroken_chain_over_several_days(spark):
    """Walk-ins every 10 to 20 minutes, day and night, arriving in order of time, against it and at random."""
    rng = random.Random(3)
    for order in (1, -1, 0):
        when, requests = T0, []
        while when < T0 + dt.timedelta(days=4):
            requests.append(when)
            when += dt.timedelta(minutes=rng.choice([10, 20]))
        ids = list(range(1, len(requests) + 1))[::order or 1]
        if not order:
            rng.shuffle(ids)
        visits = [visit(i, w, doctor_id=1, status="Scheduled", type="Walk-in") for i, w in zip(ids, requests)]
        t = tables(spark, branches=[branch(1)], patients=[patient(1)], appointments=visits)
        got = {r.id: (r.accepted, r.reason) for r in admission.admit_appointments(t).collect()}
        assert got == sequential_bookings(visits)


def test_requests_meet_visits_booked_before(spark):
    visits = [visit(i, T0 + dt.timedelta(minutes=25 * i), doctor_id=1, status="Scheduled", type="Walk-in") for i in range(1, 9)]
    t = tables(spark, branches=[branch(1)], patients=[patient(1)], appointments=visits)
    first = admission.admit_appointments(t, t.appointments.where("id <= 4"))
    booked = t.appointments.join(first.where("accepted"), "id", "left_semi")
    then = admission.admit_appointments(t, t.appointments.where("id > 4"), booked)
    assert {r.id: (r.accepted, r.reason) for r in first.unionByName(then).collect()} == sequential_bookings(visits)


def sequential_payments(pays, totals):
    sums, out = {}, {}
    for p in sorted(pays, key=lambda p: p["id"]):
        total = totals.get(p["invoice_id"])
        s = sums.get(p["invoice_id"], money(0))
        if total is None:
            out[p["id"]] = (False, "invoice not found", s)
        elif p["amount"] <= 0:
            out[p["id"]] = (False, "amount not positive", s)
        elif s + p["amount"] > total:
            out[p["id"]] = (False, "overpayment", s)
        else:
            s = s + p["amount"]
            out[p["id"]] = (True, None, s)
        sums[p["invoice_id"]] = s
    return out


def test_payments_match_sequential_fold_and_never_overpay(spark):
    rng = random.Random(11)
    invoices = [invoice(i, rng.choice([50, 100, 120.5, 0])) for i in range(1, 30)]
    totals = {i["id"]: i["total_amount"] for i in invoices}
    pays = [payment(rng.randrange(1, 10**6) * 100 + k, rng.randrange(1, 33), rng.choice([10, 25, 60, 0, -5, 40.25]))
            for k in range(300)]
    t = tables(spark, invoices=invoices, payments=pays)
    rows = admission.admit_payments(t).collect()
    got = {r.id: (r.accepted, r.reason, r.accepted_total) for r in rows}
    assert got == sequential_payments(pays, totals)
    for inv_id, total in totals.items():
        paid = sum((p["amount"] for p in pays if p["invoice_id"] == inv_id and got[p["id"]][0]), money(0))
        assert paid <= total
