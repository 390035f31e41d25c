"""Listings: filtered, joined and nested views of the clinic tables.

Optional filters are applied to the fact table before any join, so they reach
the Parquet scan. Child rows that become nested lists (payments of an invoice,
hours of a branch, policies of a patient) are grouped per parent key first and
joined once; lists are sorted with an explicit comparator and end with the id,
so their order is total and never depends on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.columns import (
    as_date, as_datetime, date_lit, empty_array, nested_list, sorted_structs, ts_lit, whole_days, zero_money)
from clinicflow.functions.money import paid_per_invoice
from clinicflow.sources.tables import ClinicTables


def _eq(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.filter(F.col(col) == F.lit(value))


def staff_usernames(t: ClinicTables) -> DataFrame:
    """``user_id, username``: one row per login account (staff rows of one account share it)."""
    return t.medical_staff.groupBy("user_id").agg(F.min_by("username", "id").alias("username"))


APPOINTMENT_COLUMNS = ["id", "patient_id", "doctor_id", "branch_id", "appointment_datetime", "status",
                       "type", "notes", "cancellation_reason"]


def appointment_listing(t: ClinicTables, id=None, branch_id=None, doctor_id=None, patient_id=None,
                        status=None, start=None, end=None) -> DataFrame:
    """Visits with patient, doctor, specialty and branch names, newest first.

    Only visits whose patient, doctor and branch all exist are listed.
    """
    a = t.appointments.select(*APPOINTMENT_COLUMNS)
    for col, value in (("id", id), ("branch_id", branch_id), ("doctor_id", doctor_id),
                       ("patient_id", patient_id), ("status", status)):
        a = _eq(a, col, value)
    if start is not None:
        a = a.filter(F.col("appointment_datetime") >= ts_lit(as_datetime(start)))
    if end is not None:
        a = a.filter(F.col("appointment_datetime") <= ts_lit(as_datetime(end)))
    patients = t.patients.select(F.col("id").alias("patient_id"),
                                 F.col("first_name").alias("patient_first_name"),
                                 F.col("last_name").alias("patient_last_name"))
    doctors = t.medical_staff.select(F.col("id").alias("doctor_id"),
                                     F.col("first_name").alias("doctor_first_name"),
                                     F.col("last_name").alias("doctor_last_name"), "specialty")
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return (a.join(patients, "patient_id").join(doctors, "doctor_id").join(branches, "branch_id")
            .select(*APPOINTMENT_COLUMNS, "patient_first_name", "patient_last_name",
                    "doctor_first_name", "doctor_last_name", "specialty", "branch_name")
            .orderBy(F.col("appointment_datetime").desc(), "id"))


def upcoming_appointments(t: ClinicTables, now, hours: float = 2, doctor_id=None) -> DataFrame:
    """Scheduled or Confirmed visits within ``[now, now + hours]``, soonest first."""
    now = as_datetime(now)
    rows = appointment_listing(t, doctor_id=doctor_id, start=now,
                               end=now + dt.timedelta(hours=hours))
    return (rows.filter(F.col("status").isin("Scheduled", "Confirmed"))
            .drop("notes", "cancellation_reason")
            .orderBy("appointment_datetime", "id"))


def treatment_lines(t: ClinicTables, appointment_id=None, invoice_id=None) -> DataFrame:
    """Treatment lines with treatment name, category and recorder, oldest first.

    With ``invoice_id`` the lines are those of the invoice's visit; an invoice
    without a visit has none.
    """
    r = _eq(t.treatment_records.select("id", "appointment_id", "treatment_id", "quantity",
                                       "unit_price", "total_price", "consultation_notes",
                                       "recorded_by", "created_at"),
            "appointment_id", appointment_id)
    if invoice_id is not None:
        visit = t.invoices.filter(F.col("id") == F.lit(invoice_id)).select("appointment_id")
        r = r.join(visit, "appointment_id", "left_semi")
    treatments = t.treatments.select(F.col("id").alias("treatment_id"),
                                     F.col("name").alias("treatment_name"), "category")
    staff = t.medical_staff.select(F.col("id").alias("recorded_by"),
                                   F.col("first_name").alias("recorded_by_first_name"),
                                   F.col("last_name").alias("recorded_by_last_name"))
    return (r.join(treatments, "treatment_id").join(staff, "recorded_by")
            .select("id", "appointment_id", "treatment_id", "quantity", "unit_price", "total_price",
                    "consultation_notes", "created_at", "treatment_name", "category",
                    "recorded_by_first_name", "recorded_by_last_name")
            .orderBy("created_at", "id"))


INVOICE_PAYMENT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("payment_method", T.StringType()), T.StructField("payment_date", T.TimestampNTZType()),
    T.StructField("transaction_reference", T.StringType()), T.StructField("processed_by", T.LongType())])


def invoice_listing(t: ClinicTables, patient_id=None, statuses: str | None = None, start=None,
                    end=None, doctor_id=None) -> DataFrame:
    """Invoices with patient names and their payments as a list (oldest payment first).

    ``statuses`` is a comma list; items are trimmed and matched exactly.
    """
    inv = _eq(t.invoices.select("id", "patient_id", "appointment_id", "invoice_number",
                                "total_amount", "status", "created_at"), "patient_id", patient_id)
    if statuses is not None:
        wanted = [s.strip() for s in statuses.split(",")]
        inv = inv.filter(F.col("status").isin(*wanted))
    if start is not None:
        inv = inv.filter(F.col("created_at") >= ts_lit(as_datetime(start)))
    if end is not None:
        inv = inv.filter(F.col("created_at") <= ts_lit(as_datetime(end)))
    if doctor_id is not None:
        visits = (t.appointments.filter(F.col("doctor_id") == F.lit(doctor_id))
                  .select(F.col("id").alias("appointment_id")))
        inv = inv.join(visits, "appointment_id", "left_semi")
    patients = t.patients.select(F.col("id").alias("patient_id"),
                                 F.col("first_name").alias("patient_first_name"),
                                 F.col("last_name").alias("patient_last_name"))
    pays = nested_list(t.payments, "invoice_id",
                       ["id", "amount", "payment_method", "payment_date", "transaction_reference",
                        "processed_by"],
                       [("payment_date", False, False), ("id", False, False)], "payments")
    out = (inv.join(patients, "patient_id")
           .join(pays, inv.id == pays.invoice_id, "left").drop("invoice_id")
           .withColumn("payments", F.coalesce("payments", empty_array(INVOICE_PAYMENT))))
    return (out.select("id", "patient_id", "appointment_id", "invoice_number", "total_amount", "status",
                       "created_at", "patient_first_name", "patient_last_name", "payments")
            .orderBy(F.col("created_at").desc(), "id"))


DETAIL_PAYMENT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("payment_method", T.StringType()), T.StructField("payment_date", T.TimestampNTZType())])
DETAIL_ITEM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("treatment_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("total_price", T.DecimalType(10, 2))])


def invoice_details(t: ClinicTables, id=None) -> DataFrame:
    """One nested document per invoice: bill, patient, optional visit and doctor,
    payments newest first and treatment items oldest first."""
    inv = _eq(t.invoices.select("id", "patient_id", "appointment_id", "invoice_number", "total_amount",
                                "status", "created_at"), "id", id)
    patients = t.patients.select(F.col("id").alias("patient_id"),
                                 F.col("first_name").alias("patient_first_name"),
                                 F.col("last_name").alias("patient_last_name"),
                                 F.col("phone").alias("patient_phone"),
                                 F.col("email").alias("patient_email"))
    visits = t.appointments.select(F.col("id").alias("appointment_id"), "appointment_datetime",
                                   F.col("type").alias("appointment_type"), "doctor_id")
    doctors = t.medical_staff.select(F.col("id").alias("doctor_id"),
                                     F.col("first_name").alias("doctor_first_name"),
                                     F.col("last_name").alias("doctor_last_name"))
    pays = nested_list(t.payments, "invoice_id", ["id", "amount", "payment_method", "payment_date"],
                       [("payment_date", True, True), ("id", True, False)], "payments")
    lines = (t.treatment_records.select("id", "appointment_id", "treatment_id", "quantity", "unit_price",
                                        "total_price", "created_at")
             .join(t.treatments.select(F.col("id").alias("treatment_id"),
                                       F.col("name").alias("treatment_name")), "treatment_id", "left"))
    items = nested_list(lines, "appointment_id",
                        ["id", "treatment_name", "quantity", "unit_price", "total_price"],
                        [("created_at", False, False), ("id", False, False)], "items")
    out = (inv.join(patients, "patient_id")
           .join(visits, "appointment_id", "left")
           .join(doctors, "doctor_id", "left")
           .join(pays, inv.id == pays.invoice_id, "left").drop("invoice_id")
           .join(items, "appointment_id", "left")
           .withColumn("payments", F.coalesce("payments", empty_array(DETAIL_PAYMENT)))
           .withColumn("items", F.coalesce("items", empty_array(DETAIL_ITEM))))
    return out.select("id", "invoice_number", "total_amount", "status", "created_at",
                      "patient_first_name", "patient_last_name", "patient_phone", "patient_email",
                      "appointment_datetime", "appointment_type", "doctor_first_name",
                      "doctor_last_name", "payments", "items").orderBy("id")


def overdue_invoices(t: ClinicTables, now) -> DataFrame:
    """Overdue invoices with contact details, amount paid and whole days since creation."""
    inv = (t.invoices.filter(F.col("status") == "Overdue")
           .select("id", "patient_id", "invoice_number", "total_amount", "created_at"))
    patients = t.patients.select(F.col("id").alias("patient_id"),
                                 F.col("first_name").alias("patient_first_name"),
                                 F.col("last_name").alias("patient_last_name"),
                                 F.col("phone").alias("patient_phone"),
                                 F.col("email").alias("patient_email"))
    paid = paid_per_invoice(t.payments, "total_paid").withColumnRenamed("invoice_id", "id")
    return (inv.join(patients, "patient_id").join(paid, "id", "left")
            .withColumn("total_paid", F.coalesce("total_paid", zero_money()))
            .withColumn("days_overdue", whole_days("created_at", ts_lit(as_datetime(now))))
            .orderBy(F.col("days_overdue").desc(), "id"))


PAYMENT_COLUMNS = ["id", "invoice_id", "amount", "payment_method", "payment_date",
                   "transaction_reference", "processed_by", "notes", "claim_id"]


def payment_history(t: ClinicTables, invoice_id=None) -> DataFrame:
    """Payments with the processing account's username, newest first (unknown dates last)."""
    pays = _eq(t.payments.select(*PAYMENT_COLUMNS), "invoice_id", invoice_id)
    users = staff_usernames(t).select(F.col("user_id").alias("processed_by"),
                                      F.col("username").alias("processed_by_username"))
    return (pays.join(users, "processed_by", "left")
            .select(*PAYMENT_COLUMNS, "processed_by_username")
            .orderBy(F.col("payment_date").desc_nulls_last(), F.col("id").desc()))


CLAIM_COLUMNS = ["id", "invoice_id", "patient_insurance_id", "claim_number", "claim_amount",
                 "approved_amount", "status", "submission_date", "response_date", "rejection_reason"]


def claim_listing(t: ClinicTables, patient_id=None, provider_id=None, status=None) -> DataFrame:
    """Claims with invoice number, insurer and the policy holder's name, newest first.

    The patient shown is the holder of the claimed policy, even when the
    invoice belongs to someone else.
    """
    claims = _eq(t.insurance_claims.select(*CLAIM_COLUMNS), "status", status)
    invoices = t.invoices.select(F.col("id").alias("invoice_id"), "invoice_number")
    policies = t.patient_insurance.select(F.col("id").alias("patient_insurance_id"), "provider_id",
                                          "provider_name", F.col("patient_id").alias("holder_id"))
    policies = _eq(_eq(policies, "holder_id", patient_id), "provider_id", provider_id)
    holders = t.patients.select(F.col("id").alias("holder_id"),
                                F.col("first_name").alias("patient_first_name"),
                                F.col("last_name").alias("patient_last_name"))
    return (claims.join(invoices, "invoice_id").join(policies, "patient_insurance_id")
            .join(holders, "holder_id")
            .select(*CLAIM_COLUMNS, "invoice_number", "provider_id", "provider_name",
                    "patient_first_name", "patient_last_name")
            .orderBy(F.col("submission_date").desc(), "id"))


CLAIM_PAYMENT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("payment_method", T.StringType()), T.StructField("payment_date", T.TimestampNTZType()),
    T.StructField("processed_by_username", T.StringType())])


def claim_details(t: ClinicTables, id=None) -> DataFrame:
    """A claim with its invoice total and status, policy terms and the invoice's payments."""
    claims = claim_listing(t)
    if id is not None:
        claims = claims.filter(F.col("id") == F.lit(id))
    invoices = t.invoices.select(F.col("id").alias("invoice_id"),
                                 F.col("total_amount").alias("invoice_total"),
                                 F.col("status").alias("invoice_status"))
    policies = t.patient_insurance.select(F.col("id").alias("patient_insurance_id"), "policy_number",
                                          "coverage_details", "expiration_date")
    pays = nested_list(payment_history(t), "invoice_id",
                       ["id", "amount", "payment_method", "payment_date", "processed_by_username"],
                       [("payment_date", True, True), ("id", True, False)], "payments")
    out = (claims.join(invoices, "invoice_id").join(policies, "patient_insurance_id")
           .join(pays, "invoice_id", "left")
           .withColumn("payments", F.coalesce("payments", empty_array(CLAIM_PAYMENT))))
    return out.select("id", "claim_number", "status", "claim_amount", "approved_amount",
                      "invoice_number", "invoice_total", "invoice_status", "provider_name",
                      "policy_number", "coverage_details", "expiration_date", "patient_first_name",
                      "patient_last_name", "payments").orderBy(F.col("id"))


def expiring_policies(t: ClinicTables, now, days_ahead: int = 30) -> DataFrame:
    """Active policies expiring within ``[today, today + days_ahead]``, soonest first."""
    today = as_date(now)
    pol = t.patient_insurance.filter(
        (F.col("is_active") == F.lit(True))
        & F.col("expiration_date").between(date_lit(today), date_lit(today + dt.timedelta(days=days_ahead))))
    people = t.patients.select(F.col("id").alias("patient_id"), "first_name", "last_name", "phone",
                               "email")
    return (pol.join(people, "patient_id")
            .select("id", "patient_id", "provider_id", "provider_name", "policy_number",
                    "expiration_date",
                    F.datediff("expiration_date", date_lit(today)).alias("days_until_expiry"),
                    "first_name", "last_name", "phone", "email")
            .orderBy("expiration_date", "id"))


PATIENT_COLUMNS = ["id", "first_name", "last_name", "date_of_birth", "gender", "phone", "email",
                   "registered_branch", "is_active"]


def patient_listing(t: ClinicTables, doctor_id=None) -> DataFrame:
    """All patients, or those with a visit of any status to ``doctor_id``, by name (code point)."""
    p = t.patients.select(*PATIENT_COLUMNS)
    if doctor_id is not None:
        seen = (t.appointments.filter(F.col("doctor_id") == F.lit(doctor_id))
                .select(F.col("patient_id").alias("id")))
        p = p.join(seen, "id", "left_semi")
    return p.orderBy(F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(), "id")


def search_patients(t: ClinicTables, q: str, doctor_id=None, limit: int = 20) -> DataFrame:
    """Up to 20 active patients matching ``q``.

    An all-digit term matches the id or a phone substring (ordered by id);
    any other term is a case-insensitive substring of first, last or full
    name (ordered by name). ``%`` and ``_`` in the term act as wildcards.
    """
    term = (q or "").strip()
    if not term:
        raise ValueError("search term is required")
    p = t.patients.filter(F.col("is_active") == F.lit(True)).select(
        "id", "first_name", "last_name", "phone", "email", "date_of_birth")
    if doctor_id is not None:
        seen = (t.appointments.filter(F.col("doctor_id") == F.lit(doctor_id))
                .select(F.col("patient_id").alias("id")))
        p = p.join(seen, "id", "left_semi")
    if term.isascii() and term.isdigit():
        # A number that no id can hold may still be part of a phone number.
        hit = F.col("id").eqNullSafe(F.lit(term).try_cast("bigint")) | F.col("phone").contains(term)
        return p.filter(hit).orderBy("id").limit(limit)
    pattern = "%" + term.lower().replace("\\", "\\\\") + "%"
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    hit = (F.lower("first_name").like(pattern) | F.lower("last_name").like(pattern)
           | F.lower(full).like(pattern))
    return p.filter(hit).orderBy(F.col("first_name").asc_nulls_first(),
                                 F.col("last_name").asc_nulls_first(), "id").limit(limit)


PROFILE_POLICY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("provider_id", T.LongType()),
    T.StructField("provider_name", T.StringType()), T.StructField("policy_number", T.StringType()),
    T.StructField("coverage_details", T.StringType()), T.StructField("expiration_date", T.DateType())])


def patient_profiles(t: ClinicTables, id=None) -> DataFrame:
    """One profile per patient: person, address, branch, emergency contact, active policies."""
    p = _eq(t.patients, "id", id)
    branches = t.branches.select(F.col("id").alias("registered_branch"), F.col("name").alias("branch_name"))
    pol = nested_list(t.patient_insurance.filter(F.col("is_active") == F.lit(True)), "patient_id",
                      ["id", "provider_id", "provider_name", "policy_number", "coverage_details",
                       "expiration_date"], [("id", False, False)], "policies")
    out = (p.join(branches, "registered_branch", "left")
           .join(pol, p.id == pol.patient_id, "left").drop("patient_id")
           .withColumn("policies", F.coalesce("policies", empty_array(PROFILE_POLICY))))
    return out.select("id", "first_name", "last_name", "date_of_birth", "phone", "email", "address",
                      "branch_name", "emergency_contact_name", "emergency_contact_phone",
                      "emergency_contact_relation", "policies").orderBy("id")


STAFF_COLUMNS = ["id", "user_id", "username", "role", "first_name", "last_name", "specialty",
                 "license_number", "phone", "email", "branch_id", "is_active"]


def staff_listing(t: ClinicTables, id=None, branch_id=None, role=None, specialty=None, is_active=None
                  ) -> DataFrame:
    """Staff directory with branch name; role ignores case, specialty is a substring match."""
    s = _eq(_eq(t.medical_staff.select(*STAFF_COLUMNS), "id", id), "branch_id", branch_id)
    if role is not None:
        s = s.filter(F.lower("role") == F.lit(role.lower()))
    if specialty is not None:
        s = s.filter(F.lower("specialty").contains(specialty.lower()))
    if is_active is not None:
        s = s.filter(F.col("is_active") == F.lit(bool(is_active)))
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    return (s.join(branches, "branch_id", "left").select(*STAFF_COLUMNS, "branch_name")
            .orderBy(F.col("first_name").asc_nulls_first(), F.col("last_name").asc_nulls_first(), "id"))


def branch_listing(t: ClinicTables, id=None, is_active=None) -> DataFrame:
    """Branches with address and opening hours in weekday order (0 = Sunday), by name."""
    b = _eq(t.branches, "id", id)
    if is_active is not None:
        b = b.filter(F.col("is_active") == F.lit(bool(is_active)))
    hours = sorted_structs(F.col("hours"), [("day_of_week", False, False), ("open_time", False, False),
                                            ("close_time", False, False)])
    return (b.select("id", "name", "address", "phone", "email", "is_active", hours.alias("hours"))
            .orderBy(F.col("name").asc_nulls_last(), "id"))


CATALOG_KINDS = ("treatments", "categories", "specialties", "providers")


def catalog_listing(t: ClinicTables, kind: str | None = None, category=None, is_active=None
                    ) -> DataFrame:
    """Reference listings: treatments, categories, specialties and insurers in name order.

    ``kind=None`` lists all four kinds one after the other.
    """
    kinds = CATALOG_KINDS if kind is None else (kind,)
    parts = []
    price_t, none_s = "decimal(10,2)", F.lit(None).cast("string")
    for k in kinds:
        if k == "treatments":
            tr = _eq(t.treatments, "category", category)
            if is_active is not None:
                tr = tr.filter(F.col("is_active") == F.lit(bool(is_active)))
            part = tr.select(F.lit(k).alias("kind"), "id", "name", "category", "price", "is_active",
                             F.lit(0).alias("_k"), F.col("category").alias("_o1"), F.col("name").alias("_o2"))
        elif k == "categories":
            part = (t.treatments.select("category").distinct()
                    .select(F.lit(k).alias("kind"), F.lit(None).cast("bigint").alias("id"),
                            F.col("category").alias("name"), none_s.alias("category"),
                            F.lit(None).cast(price_t).alias("price"),
                            F.lit(None).cast("boolean").alias("is_active"), F.lit(1).alias("_k"),
                            F.col("name").alias("_o1"), none_s.alias("_o2")))
        elif k == "specialties":
            part = (t.medical_staff.filter(F.col("specialty").isNotNull()).select("specialty").distinct()
                    .select(F.lit(k).alias("kind"), F.lit(None).cast("bigint").alias("id"),
                            F.col("specialty").alias("name"), none_s.alias("category"),
                            F.lit(None).cast(price_t).alias("price"),
                            F.lit(None).cast("boolean").alias("is_active"), F.lit(2).alias("_k"),
                            F.col("specialty").alias("_o1"), none_s.alias("_o2")))
        elif k == "providers":
            part = (t.patient_insurance.groupBy("provider_id")
                    .agg(F.min_by("provider_name", "id").alias("name"))
                    .select(F.lit(k).alias("kind"), F.col("provider_id").alias("id"), "name",
                            none_s.alias("category"), F.lit(None).cast(price_t).alias("price"),
                            F.lit(None).cast("boolean").alias("is_active"), F.lit(3).alias("_k"),
                            F.col("name").alias("_o1"), none_s.alias("_o2")))
        else:
            raise ValueError(f"unknown catalog kind {k!r}")
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return (out.orderBy("_k", F.col("_o1").asc_nulls_last(), F.col("_o2").asc_nulls_last(),
                        F.col("id").asc_nulls_last())
            .drop("_k", "_o1", "_o2"))


SCOPED_ROLES = ("doctor", "nurse", "receptionist")


def visible_rows(t: ClinicTables) -> DataFrame:
    """Row-level scoping: the visits, lines, invoices and patients each scoped account may see.

    Doctors see their own visits and those visits' treatment lines, invoices
    and patients; nurses and receptionists see their branch's visits. Other
    roles see whole tables and are not listed. An account uses its lowest-id
    staff row among the scoped roles.
    """
    accounts = (t.medical_staff.filter(F.lower("role").isin(*SCOPED_ROLES))
                .groupBy("user_id").agg(F.min_by(F.struct("id", F.lower("role").alias("role"), "branch_id"),
                                                 "id").alias("s"))
                .select("user_id", F.col("s.id").alias("staff_id"), F.col("s.role").alias("role"),
                        F.col("s.branch_id").alias("branch_id")))
    visits = t.appointments.select("id", "doctor_id", "branch_id", "patient_id")
    doctors = accounts.filter(F.col("role") == "doctor").select("user_id", F.col("staff_id").alias("doctor_id"))
    own = visits.join(doctors, "doctor_id").select("user_id", "id", "patient_id")
    desk = accounts.filter(F.col("role") != "doctor").select("user_id", "branch_id")
    branch_visits = visits.join(desk, "branch_id").select("user_id", "id")
    lines = (t.treatment_records.select("id", F.col("appointment_id").alias("visit"))
             .join(own.select("user_id", F.col("id").alias("visit")), "visit"))
    bills = (t.invoices.select("id", F.col("appointment_id").alias("visit"))
             .join(own.select("user_id", F.col("id").alias("visit")), "visit"))
    rows = (own.select("user_id", F.lit("appointments").alias("table_name"), F.col("id").alias("row_id"))
            .unionByName(branch_visits.select("user_id", F.lit("appointments").alias("table_name"),
                                              F.col("id").alias("row_id")))
            .unionByName(lines.select("user_id", F.lit("treatment_records").alias("table_name"),
                                      F.col("id").alias("row_id")))
            .unionByName(bills.select("user_id", F.lit("invoices").alias("table_name"),
                                      F.col("id").alias("row_id")))
            .unionByName(own.select("user_id", F.lit("patients").alias("table_name"),
                                    F.col("patient_id").alias("row_id")).distinct()))
    # Each visit, line and invoice has one visit and so one scoped account; only a patient
    # can be reached through several visits, so only that branch is deduplicated.
    return rows
