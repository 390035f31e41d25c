"""Generated inputs: payment admission equals the sequential rule and never overpays."""

from builders import invoice, money, payment, tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_admission_bruteforce import sequential_payments

from clinicflow.operators import admission

amounts = st.sampled_from([0, -1, 5, 10, 25, 40, 60, 99.99, 100])
payment_rows = st.lists(st.tuples(st.integers(1, 4), amounts), min_size=1, max_size=25)
totals = st.lists(st.sampled_from([0, 50, 100, 120.5]), min_size=3, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=payment_rows, invoice_totals=totals, spread=st.sampled_from([1, 70_000, 9_000_000]))
def test_admission_matches_sequential_rule(spark, rows, invoice_totals, spread):
    invoices = [invoice(i + 1, total) for i, total in enumerate(invoice_totals)]
    pays = [payment(k * spread + 1, inv, amount) for k, (inv, amount) in enumerate(rows)]
    t = tables(spark, invoices=invoices, payments=pays)
    got = {r.id: (r.accepted, r.reason, r.accepted_total) for r in admission.admit_payments(t).collect()}
    want = sequential_payments(pays, {i["id"]: i["total_amount"] for i in invoices})
    assert got == want
    for inv in invoices:
        paid = sum((p["amount"] for p in pays if p["invoice_id"] == inv["id"] and got[p["id"]][0]), money(0))
        assert paid <= inv["total_amount"]
