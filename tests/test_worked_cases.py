"""Boundary cases worked out by hand, each on a few rows built here."""

import datetime as dt
from decimal import Decimal

from builders import T0, branch, invoice, money, patient, payment, staff, tables, visit

from clinicflow.operators import (
    admission, billing, claims, listings, notifications, reports, scheduling, validation)
from clinicflow.sources.tables import ClinicTables


def at(h, m=0, s=0, day=T0.date()):
    return dt.datetime(day.year, day.month, day.day, h, m, s)


def test_branch_summary_rounds_half_up_and_keeps_empty_branches(spark):
    visits = [visit(i, at(9, i), branch_id=1, status="Completed" if i == 0 else "Scheduled") for i in range(8)]
    t = tables(spark, branches=[branch(1, "A"), branch(2, "B")], appointments=visits)
    rows = {r.branch_id: r for r in reports.branch_summary(t).collect()}
    assert rows[1].total == 8 and rows[1].completion_rate == 13
    assert (rows[2].total, rows[2].completion_rate) == (0, 0)


def test_outstanding_balance_nets_payments_of_open_invoices(spark):
    t = tables(spark, patients=[patient(1)],
               invoices=[invoice(1, 100, "Sent"), invoice(2, 40, "Draft"), invoice(3, 70, "Paid")],
               payments=[payment(1, 1, 30), payment(2, 1, 20)])
    (row,) = reports.outstanding_balances(t).collect()
    assert (row.total_invoices, row.total_amount, row.total_paid, row.outstanding_balance) == (
        2, money(140), money(50), money(90))


def test_revenue_counts_each_invoice_once(spark):
    t = tables(spark, branches=[branch(1)], patients=[patient(1)],
               appointments=[visit(1, at(10), status="Completed")],
               invoices=[invoice(1, 100, appointment_id=1, created_at=at(11))],
               payments=[payment(1, 1, 30, "Cash"), payment(2, 1, 20, "Credit Card")])
    (row,) = reports.revenue_analytics(t, T0).collect()
    assert (row.total_revenue, row.cash_revenue, row.card_revenue) == (money(100), money(30), money(20))


def test_insurance_coverage_does_not_cross_claims_with_payments(spark):
    t = tables(spark, patients=[patient(1)], invoices=[invoice(1, 100)],
               insurance_claims=[{"id": 1, "invoice_id": 1, "patient_insurance_id": 1, "claim_number": "C1",
                                  "claim_amount": money(40), "approved_amount": money(40), "status": "Paid",
                                  "submission_date": T0, "created_at": T0, "updated_at": T0}],
               payments=[payment(1, 1, 10), payment(2, 1, 20)])
    (row,) = reports.insurance_coverage(t).collect()
    assert (row.total_amount, row.insurance_coverage, row.out_of_pocket) == (money(100), money(40), money(30))
    assert row.coverage_percentage == Decimal("40.00")


def _slots(spark, visits, open_s=8 * 3600, close_s=18 * 3600):
    t = tables(spark, branches=[branch(1, open_s=open_s, close_s=close_s)], appointments=visits)
    req = spark.createDataFrame([(10, 1, T0.date())], "doctor_id long, branch_id long, date date")
    return [r.slot for r in scheduling.available_slots(t, req).collect()]


def test_available_slots_strict_thirty_minute_gap(spark):
    assert len(_slots(spark, [])) == 20
    assert len(_slots(spark, [visit(1, at(10))])) == 19
    assert len(_slots(spark, [visit(1, at(10, 15))])) == 18


def test_available_slots_first_hour_keeps_opening_minute(spark):
    got = _slots(spark, [], open_s=8 * 3600 + 15 * 60, close_s=10 * 3600)
    assert [s.strftime("%H:%M") for s in got] == ["08:15", "08:45", "09:00", "09:30"]


def test_conflicts_inclusive_at_thirty_minutes(spark):
    t = tables(spark, appointments=[visit(1, at(10)), visit(2, at(10, 30)), visit(3, at(11, 0, 1))])
    got = {r.id: r.conflicts for r in scheduling.appointment_conflicts(t).collect()}
    assert got == {1: 1, 2: 1, 3: 0}


def test_conflicts_cross_midnight(spark):
    t = tables(spark, appointments=[visit(1, at(23, 50)), visit(2, dt.datetime(2026, 7, 2, 0, 10))])
    got = {r.id: r.conflicts for r in scheduling.appointment_conflicts(t).collect()}
    assert got == {1: 1, 2: 1}


def test_receipt_previous_is_amount_paid_before(spark):
    t = tables(spark, patients=[patient(1)], invoices=[invoice(1, 100)],
               payments=[payment(11, 1, 30, when=at(9)), payment(12345, 1, 20, when=at(10))])
    row = [r for r in scheduling.payment_receipts(t).collect() if r.payment_id == 12345][0]
    assert (row.previous_balance, row.remaining_balance) == (money(30), money(50))
    assert row.receipt_number == "REC-20260701-12345"
    first = [r for r in scheduling.payment_receipts(t).collect() if r.payment_id == 11][0]
    assert first.receipt_number == "REC-20260701-0011"


def test_opening_hours(spark):
    t = tables(spark, branches=[branch(1)],
               appointments=[visit(1, at(8)), visit(2, at(18)), visit(3, at(22), type="Walk-in")])
    got = {r.id: r.reason for r in validation.check_opening_hours(t).collect()}
    assert got == {1: None, 2: "outside hours", 3: None}


def test_admission_in_arrival_order(spark):
    t = tables(spark, branches=[branch(1)], patients=[patient(1)],
               appointments=[visit(1, at(10)), visit(2, at(10, 20)), visit(3, at(10, 40))])
    got = {r.id: (r.accepted, r.reason) for r in admission.admit_appointments(t).collect()}
    assert got == {1: (True, None), 2: (False, "conflict"), 3: (True, None)}


def test_claim_amount_checks(spark):
    terms = '{"coverage_percentage": 80, "max_claim": 600}'
    claims_rows = [{"id": i, "invoice_id": 1, "patient_insurance_id": 1, "claim_number": f"C{i}",
                    "claim_amount": money(a), "approved_amount": money(0), "status": "Approved",
                    "submission_date": T0, "created_at": T0, "updated_at": T0}
                   for i, a in ((1, 1100), (2, 700), (3, 500))]
    t = tables(spark, invoices=[invoice(1, 1000)], insurance_claims=claims_rows,
               patient_insurance=[{"id": 1, "patient_id": 1, "provider_id": 1, "provider_name": "P",
                                   "policy_number": "X", "coverage_details": terms,
                                   "expiration_date": dt.date(2030, 1, 1), "created_at": T0}])
    got = {r.id: (r.reason, r.approved_amount) for r in validation.check_claim_amounts(t).collect()}
    # A refused claim keeps its stored amount.
    assert got == {1: ("claim exceeds invoice total", money(0)), 2: ("claim exceeds policy maximum", money(0)),
                   3: (None, money(400))}


def test_payment_admission_skips_refused_amounts(spark):
    t = tables(spark, invoices=[invoice(1, 100)],
               payments=[payment(1, 1, 60), payment(2, 1, 50), payment(3, 1, 40)])
    got = {r.id: (r.accepted, r.reason, r.accepted_total) for r in admission.admit_payments(t).collect()}
    assert got == {1: (True, None, money(60)), 2: (False, "overpayment", money(60)), 3: (True, None, money(100))}
    accepted = t.payments.join(admission.admit_payments(t).filter("accepted").select("id"), "id", "left_semi")
    (settled,) = billing.settle_invoices(t, accepted).collect()
    assert settled.new_status == "Paid"


def test_phone_cleaning(spark):
    t = tables(spark, patients=[patient(1, phone="+94 77-000 0000", emergency_contact_phone="077-000 0000")])
    (r,) = validation.clean_phones(t).collect()
    assert (r.phone_digits, r.phone_valid, r.contact_digits, r.contact_valid) == (
        "94770000000", False, "0770000000", True)


def test_exactly_thirty_days_is_not_overdue_in_batch_but_is_on_write(spark):
    created = T0 - dt.timedelta(days=30)
    t = tables(spark, invoices=[invoice(1, 100, "Sent", created_at=created)])
    assert billing.mark_overdue(t, T0).count() == 0
    image = ('{"id": 1, "patient_id": 1, "appointment_id": null, "invoice_number": "INV-1", '
             '"total_amount": "100.00", "status": "Sent", "created_at": "%s", "updated_at": null}'
             % created.isoformat())
    change = {"seq": 1, "op": "UPDATE", "at": T0, "table_name": "invoices", "record_id": 1,
              "old_values": image, "new_values": image}
    t2 = tables(spark, row_changes=[change])
    got = {(r.type, r.overdue) for r in notifications.invoice_change_notices(t2).collect()}
    assert got == {("invoice_overdue", True)}


def test_claim_payouts_cap_at_remaining_balance(spark):
    claims_rows = [{"id": i, "invoice_id": 1, "patient_insurance_id": 1, "claim_number": f"C{i}",
                    "claim_amount": money(a), "approved_amount": money(a), "status": "Approved",
                    "submission_date": T0, "created_at": T0, "updated_at": T0}
                   for i, a in ((1, 70), (2, 50), (3, 10))]
    t = tables(spark, invoices=[invoice(1, 100)], insurance_claims=claims_rows)
    got = {r.claim_id: r.amount for r in claims.claim_payouts(t, claims.decisions_from_claims(t), T0).collect()}
    assert got == {1: money(70), 2: money(30)}


def test_expiry_boundaries(spark):
    policies = [{"id": i, "patient_id": 1, "provider_id": 1, "provider_name": "P", "policy_number": f"N{i}",
                 "expiration_date": T0.date() + dt.timedelta(days=d), "is_active": True, "created_at": T0}
                for i, d in ((1, 0), (2, 30), (3, 31))]
    t = tables(spark, patients=[patient(1)], patient_insurance=policies)
    assert sorted(r.id for r in listings.expiring_policies(t, T0).collect()) == [1, 2]
    changes = [{"seq": p["id"], "op": "UPDATE", "at": T0, "table_name": "patient_insurance", "record_id": p["id"],
                "new_values": '{"id": %d, "patient_id": 1, "expiration_date": "%s"}'
                % (p["id"], p["expiration_date"].isoformat())} for p in policies]
    t2 = tables(spark, row_changes=changes)
    assert [r.related_id for r in notifications.policy_expiry_notices(t2).collect()] == [2]


def test_booking_reminder_rounds_hours(spark):
    def change(seq, ahead):
        when = T0 + ahead
        return {"seq": seq, "op": "INSERT", "at": T0, "table_name": "appointments", "record_id": seq,
                "new_values": '{"id": %d, "patient_id": 1, "appointment_datetime": "%s", "status": "Scheduled"}'
                % (seq, when.isoformat())}
    t = tables(spark, row_changes=[change(1, dt.timedelta(minutes=20)),
                                   change(2, dt.timedelta(hours=24, minutes=20)),
                                   change(3, dt.timedelta(hours=24, minutes=40))])
    assert [r.seq for r in notifications.booking_reminders(t).collect()] == [2]


def test_generate_invoices_is_idempotent(spark):
    lines = [{"id": 1, "appointment_id": 1, "treatment_id": 1, "quantity": 2, "unit_price": money(10),
              "total_price": money(20), "recorded_by": 10, "created_at": T0}]
    t = tables(spark, appointments=[visit(1, at(9), status="Completed")], treatment_records=lines,
               invoices=[invoice(7, 5)])
    made = billing.generate_invoices(t, T0)
    (row,) = made.collect()
    assert (row.id, row.invoice_number, row.total_amount) == (8, "INV-20260701-0008", money(20))
    again = t.replace(invoices=t.invoices.unionByName(made.select(*billing.INVOICE_COLUMNS)))
    assert billing.generate_invoices(again, T0).count() == 0


def test_visible_rows_scope_by_role(spark):
    t = tables(spark, medical_staff=[staff(10, user_id=100), staff(20, user_id=200, role="Nurse", branch_id=2)],
               appointments=[visit(1, at(9), doctor_id=10, branch_id=1), visit(2, at(9), doctor_id=11, branch_id=2)],
               invoices=[invoice(1, 10, appointment_id=1)])
    got = {(r.user_id, r.table_name, r.row_id) for r in listings.visible_rows(t).collect()}
    assert got == {(100, "appointments", 1), (100, "invoices", 1), (100, "patients", 1),
                   (200, "appointments", 2)}


def test_bundle_replace_keeps_other_tables(spark):
    t = tables(spark, patients=[patient(1)])
    t2 = t.replace(invoices=t.invoices)
    assert isinstance(t2, ClinicTables) and t2.patients.count() == 1


def test_repeated_rows_keep_one_original(spark):
    same = visit(1, at(9))
    t = tables(spark, branches=[branch(1)], patients=[patient(1)], medical_staff=[staff(10)],
               appointments=[same, dict(same), visit(1, at(11)), visit(2, at(12))])
    got = sorted(((r.id, r.reason) for r in validation.check_constraints(t, "appointments").collect()), key=str)
    assert got == sorted([(1, None), (1, "unique:id"), (1, "unique:id"), (2, None)], key=str)


def test_unique_keys_nulls_and_shared_usernames(spark):
    t = tables(spark,
               invoices=[invoice(1, 10), invoice(2, 10, invoice_number="INV-1"), invoice(3, 10, invoice_number=None)],
               medical_staff=[staff(1, user_id=7, username="dan"), staff(2, user_id=7, username="dan"),
                              staff(3, user_id=9, username="dan")])
    got = {(r.table_name, r.row_id, r.key_name) for r in validation.check_unique_keys(t).collect()}
    assert got == {("invoices", 2, "invoice_number"), ("medical_staff", 3, "username")}


def test_doctor_revenue_matches_by_visit_or_by_day_in_compat(spark):
    t = tables(spark, branches=[branch(1)], medical_staff=[staff(10)], patients=[patient(1)],
               appointments=[visit(1, at(9)), visit(2, at(15))],
               invoices=[invoice(1, 100, appointment_id=1, created_at=at(10)),
                         invoice(2, 50, appointment_id=2, created_at=at(16))])
    (row,) = reports.doctor_revenue(t).collect()
    assert row.total_revenue == money(150)
    (old,) = reports.doctor_revenue(t, compat=True).collect()
    assert old.total_revenue == money(300)


def test_revenue_compat_repeats_invoice_per_payment(spark):
    t = tables(spark, branches=[branch(1)], patients=[patient(1)],
               appointments=[visit(1, at(10), status="Completed")],
               invoices=[invoice(1, 100, appointment_id=1, created_at=at(11))],
               payments=[payment(1, 1, 30, "Cash"), payment(2, 1, 20, "Credit Card")])
    (row,) = reports.revenue_analytics(t, T0, compat=True).collect()
    assert (row.total_revenue, row.cash_revenue, row.card_revenue) == (money(200), money(30), money(20))


def test_coverage_compat_crosses_claims_with_payments(spark):
    t = tables(spark, patients=[patient(1)], invoices=[invoice(1, 100)],
               insurance_claims=[{"id": 1, "invoice_id": 1, "patient_insurance_id": 1, "claim_number": "C1",
                                  "claim_amount": money(40), "approved_amount": money(40), "status": "Paid",
                                  "submission_date": T0, "created_at": T0, "updated_at": T0}],
               payments=[payment(1, 1, 10), payment(2, 1, 20)])
    (row,) = reports.insurance_coverage(t, compat=True).collect()
    assert (row.total_amount, row.insurance_coverage, row.out_of_pocket) == (money(200), money(80), money(30))


def test_patient_patch_keeps_other_address_fields(spark):
    t = tables(spark, patients=[patient(1), patient(2)])
    patches = spark.createDataFrame(
        [(1, 1, None, {"line1": None, "line2": None, "city": "Port", "state": None, "postal_code": "99"}),
         (2, 1, "Bea", None)],
        "seq long, id long, first_name string, "
        "address struct<line1:string,line2:string,city:string,state:string,postal_code:string>")
    from clinicflow.operators import merge
    got = {r.id: r for r in merge.patch_rows(t, patches, T0, table="patients").collect()}
    assert got[1].first_name == "Bea" and got[1].address.city == "Port" and got[1].address.line1 == "1 Road"
    assert got[1].address.postal_code == "99" and got[2].first_name == "Ann"


def test_soft_delete_of_patients_stamps_update_time(spark):
    from clinicflow.operators import merge
    t = tables(spark, patients=[patient(1), patient(2)])
    ids = spark.createDataFrame([(2,)], "record_id long")
    later = dt.datetime(2026, 7, 2)
    got = {r.id: (r.is_active, r.deactivated, r.updated_at) for r in merge.deactivate_rows(t, ids, "patients", later).collect()}
    assert got == {1: (True, False, T0), 2: (False, True, later)}


def test_appended_rows_are_judged_like_a_full_check(spark):
    from clinicflow.operators import merge
    t = tables(spark, patients=[patient(1)], invoices=[invoice(1, 10, invoice_number="INV-A")])
    rows = spark.createDataFrame(
        [(1, 1, "INV-A", money(5)), (2, 1, "INV-B", money(-1)), (3, 9, "INV-C", money(5)),
         (4, 1, "INV-D", money(5)), (5, 1, "INV-D", money(5))],
        "seq long, patient_id long, invoice_number string, total_amount decimal(10,2)")
    after, outcome = merge.append_rows(t, "invoices", rows, T0)
    got = {r.id: r.reason for r in outcome.collect()}
    everything = tables(spark, patients=[patient(1)], invoices=[
        invoice(1, 10, invoice_number="INV-A"), invoice(2, 5, invoice_number="INV-A"), invoice(3, -1, invoice_number="INV-B"),
        invoice(4, 5, patient_id=9, invoice_number="INV-C"), invoice(5, 5, invoice_number="INV-D"),
        invoice(6, 5, invoice_number="INV-D")])
    full = {r.id: r.reason for r in validation.check_constraints(everything, "invoices").collect()}
    assert got == {i: full[i] for i in got}
    assert sorted(r.id for r in after.collect()) == [1, 5]  # refused rows stay out
    assert got == {2: "unique:invoice_number", 3: "check:total_amount", 4: "fk:patient_id", 5: None,
                   6: "unique:invoice_number"}
