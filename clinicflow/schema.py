"""Declared schemas, enumerations and constraint rules of the clinic tables.

Tables are always read with these schemas; nothing is inferred. Timestamps
are clinic wall-clock time (``timestamp_ntz``), money is ``decimal(10,2)``.
The constraint lists drive the validators in ``operators.validation``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

ADDRESS = T.StructType([
    T.StructField("line1", T.StringType()),
    T.StructField("line2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

HOURS_ENTRY = T.StructType([
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("open_time", T.IntegerType()),
    T.StructField("close_time", T.IntegerType()),
])


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


L, S, B, D, I = T.LongType(), T.StringType(), T.BooleanType(), T.DateType(), T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "branches": _s(("id", L), ("name", S), ("address", ADDRESS), ("phone", S), ("email", S),
                   ("is_active", B), ("hours", T.ArrayType(HOURS_ENTRY)), ("created_at", TS)),
    "medical_staff": _s(("id", L), ("user_id", L), ("username", S), ("role", S), ("first_name", S),
                        ("last_name", S), ("specialty", S), ("license_number", S), ("phone", S),
                        ("email", S), ("branch_id", L), ("is_active", B), ("created_at", TS)),
    "patients": _s(("id", L), ("first_name", S), ("last_name", S), ("date_of_birth", D), ("gender", S),
                   ("address", ADDRESS), ("phone", S), ("email", S), ("registered_branch", L),
                   ("is_active", B), ("emergency_contact_name", S), ("emergency_contact_phone", S),
                   ("emergency_contact_relation", S), ("created_at", TS), ("updated_at", TS)),
    "patient_insurance": _s(("id", L), ("patient_id", L), ("provider_id", L), ("provider_name", S),
                            ("policy_number", S), ("coverage_details", S), ("expiration_date", D),
                            ("is_active", B), ("created_at", TS)),
    "treatments": _s(("id", L), ("name", S), ("description", S), ("price", MONEY), ("category", S),
                     ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "appointments": _s(("id", L), ("patient_id", L), ("doctor_id", L), ("branch_id", L),
                       ("appointment_datetime", TS), ("status", S), ("type", S), ("notes", S),
                       ("cancellation_reason", S), ("created_at", TS), ("updated_at", TS)),
    "treatment_records": _s(("id", L), ("appointment_id", L), ("treatment_id", L), ("quantity", I),
                            ("unit_price", MONEY), ("total_price", MONEY), ("consultation_notes", S),
                            ("recorded_by", L), ("created_at", TS)),
    "invoices": _s(("id", L), ("patient_id", L), ("appointment_id", L), ("invoice_number", S),
                   ("total_amount", MONEY), ("status", S), ("created_at", TS), ("updated_at", TS)),
    "payments": _s(("id", L), ("invoice_id", L), ("amount", MONEY), ("payment_method", S),
                   ("payment_date", TS), ("transaction_reference", S), ("processed_by", L),
                   ("notes", S), ("claim_id", L), ("created_at", TS)),
    "insurance_claims": _s(("id", L), ("invoice_id", L), ("patient_insurance_id", L),
                           ("claim_number", S), ("claim_amount", MONEY), ("approved_amount", MONEY),
                           ("status", S), ("submission_date", TS), ("response_date", TS),
                           ("rejection_reason", S), ("created_at", TS), ("updated_at", TS)),
    "notifications": _s(("id", L), ("type", S), ("recipient_id", L), ("recipient_type", S),
                        ("title", S), ("message", S), ("related_table", S), ("related_id", L),
                        ("status", S), ("scheduled_for", TS), ("sent_at", TS), ("created_at", TS)),
    "row_changes": _s(("seq", L), ("op", S), ("at", TS), ("user_id", L), ("table_name", S),
                      ("record_id", L), ("old_values", S), ("new_values", S)),
}

TABLES = tuple(SCHEMAS)

# Tables covered by the row validators (everything but the change feed).
VALIDATED_TABLES = tuple(t for t in TABLES if t != "row_changes")

# Enumerations in declaration order (the order reports sort by).
ROLES = ["admin", "doctor", "nurse", "receptionist", "manager"]
APPOINTMENT_STATUSES = ["Scheduled", "Confirmed", "In Progress", "Completed", "Cancelled", "No Show"]
APPOINTMENT_TYPES = ["Regular", "Emergency", "Walk-in", "Follow-up"]
INVOICE_STATUSES = ["Draft", "Sent", "Paid", "Overdue", "Cancelled"]
PAYMENT_METHODS = ["Cash", "Credit Card", "Debit Card", "Bank Transfer", "Insurance", "Cheque"]
CLAIM_STATUSES = ["Submitted", "Under Review", "Approved", "Rejected", "Paid", "Cancelled"]
NOTIFICATION_TYPES = ["appointment_reminder", "invoice_overdue", "insurance_expiring", "invoice_sent"]

OPEN_INVOICE = ["Draft", "Sent", "Overdue"]
NOT_LIVE = ["Cancelled", "No Show"]
REFERENCE_METHODS = ["Credit Card", "Debit Card", "Bank Transfer"]

# NOT NULL columns per table (empty text passes; only null fails).
REQUIRED: dict[str, list[str]] = {
    "branches": ["name", "address"],
    "medical_staff": ["user_id", "username", "role", "first_name", "last_name", "branch_id"],
    "patients": ["first_name", "last_name", "date_of_birth", "gender", "address", "registered_branch"],
    "patient_insurance": ["patient_id", "provider_id", "policy_number", "expiration_date"],
    "treatments": ["name", "price", "category"],
    "appointments": ["patient_id", "doctor_id", "branch_id", "appointment_datetime"],
    "treatment_records": ["appointment_id", "treatment_id", "unit_price", "recorded_by"],
    "invoices": ["patient_id", "invoice_number", "total_amount"],
    "payments": ["invoice_id", "amount", "payment_method", "processed_by"],
    "insurance_claims": ["invoice_id", "patient_insurance_id", "claim_number", "claim_amount"],
    "notifications": ["type", "title", "message"],
}

# Enumerated columns and their allowed values, compared exactly.
ENUMS: dict[str, dict[str, list[str]]] = {
    "medical_staff": {"role": ROLES},
    "appointments": {"status": APPOINTMENT_STATUSES, "type": APPOINTMENT_TYPES},
    "invoices": {"status": INVOICE_STATUSES},
    "payments": {"payment_method": PAYMENT_METHODS},
    "insurance_claims": {"status": CLAIM_STATUSES},
}

# Unique keys: name -> columns. "id" is unique in every table.
UNIQUE_KEYS: dict[str, dict[str, list[str]]] = {
    "invoices": {"invoice_number": ["invoice_number"]},
    "insurance_claims": {"claim_number": ["claim_number"]},
    "medical_staff": {"license_number": ["license_number"], "username": ["username"]},
    "patient_insurance": {"policy": ["patient_id", "provider_id", "policy_number"]},
}

# Foreign keys: (table, column) -> (parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("medical_staff", "branch_id", "branches", "id"),
    ("patients", "registered_branch", "branches", "id"),
    ("patient_insurance", "patient_id", "patients", "id"),
    ("appointments", "patient_id", "patients", "id"),
    ("appointments", "doctor_id", "medical_staff", "id"),
    ("appointments", "branch_id", "branches", "id"),
    ("treatment_records", "appointment_id", "appointments", "id"),
    ("treatment_records", "treatment_id", "treatments", "id"),
    ("treatment_records", "recorded_by", "medical_staff", "id"),
    ("invoices", "patient_id", "patients", "id"),
    ("invoices", "appointment_id", "appointments", "id"),
    ("payments", "invoice_id", "invoices", "id"),
    ("payments", "processed_by", "medical_staff", "user_id"),
    ("payments", "claim_id", "insurance_claims", "id"),
    ("insurance_claims", "invoice_id", "invoices", "id"),
    ("insurance_claims", "patient_insurance_id", "patient_insurance", "id"),
]

# Main timestamp of each table, used to partition written snapshots by month.
MAIN_TIMESTAMP: dict[str, str] = {
    "appointments": "appointment_datetime",
    "treatment_records": "created_at",
    "invoices": "created_at",
    "payments": "created_at",
    "insurance_claims": "submission_date",
    "notifications": "created_at",
    "row_changes": "at",
}

# JSON row images in the change feed, parsed with these schemas.
CHANGE_IMAGES: dict[str, T.StructType] = {
    "invoices": _s(("id", L), ("patient_id", L), ("appointment_id", L), ("invoice_number", S),
                   ("total_amount", S), ("status", S), ("created_at", TS), ("updated_at", TS)),
    "appointments": _s(("id", L), ("patient_id", L), ("doctor_id", L), ("branch_id", L),
                       ("appointment_datetime", TS), ("status", S), ("type", S), ("notes", S),
                       ("cancellation_reason", S)),
    "patient_insurance": _s(("id", L), ("patient_id", L), ("provider_id", L), ("policy_number", S),
                            ("expiration_date", S), ("is_active", B)),
    "payments": _s(("id", L), ("invoice_id", L), ("amount", S), ("payment_method", S)),
}
