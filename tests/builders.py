"""Small clinic tables built in memory for boundary-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clinicflow.schema import SCHEMAS
from clinicflow.sources.tables import ClinicTables

T0 = dt.datetime(2026, 7, 1, 9, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> ClinicTables:
    """A bundle with the given rows per table and every other table empty."""
    return ClinicTables.of(spark, {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def hours(open_s: int, close_s: int, days=range(7)) -> list[dict]:
    return [{"day_of_week": d, "open_time": open_s, "close_time": close_s} for d in days]


def branch(id, name="Main", open_s=8 * 3600, close_s=18 * 3600, **kw) -> dict:
    return {"id": id, "name": name, "hours": hours(open_s, close_s), "created_at": T0, **kw}


def patient(id, **kw) -> dict:
    base = {"id": id, "first_name": "Ann", "last_name": "Lee", "date_of_birth": dt.date(1980, 1, 1),
            "gender": "F", "phone": "0770000000", "registered_branch": 1, "is_active": True,
            "address": {"line1": "1 Road", "line2": None, "city": "Town", "state": None, "postal_code": None},
            "created_at": T0, "updated_at": T0}
    base.update(kw)
    return base


def visit(id, when, doctor_id=10, branch_id=1, patient_id=1, status="Scheduled", type="Regular", **kw) -> dict:
    return {"id": id, "patient_id": patient_id, "doctor_id": doctor_id, "branch_id": branch_id,
            "appointment_datetime": when, "status": status, "type": type, "created_at": T0, "updated_at": T0, **kw}


def invoice(id, total, status="Sent", patient_id=1, appointment_id=None, created_at=T0, **kw) -> dict:
    return {"id": id, "patient_id": patient_id, "appointment_id": appointment_id, "invoice_number": f"INV-{id}",
            "total_amount": money(total), "status": status, "created_at": created_at, "updated_at": created_at, **kw}


def payment(id, invoice_id, amount, method="Cash", when=T0, ref="R1", **kw) -> dict:
    return {"id": id, "invoice_id": invoice_id, "amount": money(amount), "payment_method": method,
            "payment_date": when, "transaction_reference": ref, "processed_by": 500, "created_at": when, **kw}


def staff(id, user_id=None, role="doctor", branch_id=1, **kw) -> dict:
    return {"id": id, "user_id": user_id if user_id is not None else 500 + id, "username": f"user{id}",
            "role": role, "first_name": "Dan", "last_name": f"Doc{id}", "branch_id": branch_id,
            "is_active": True, "created_at": T0, **kw}
