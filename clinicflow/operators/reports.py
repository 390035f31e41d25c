"""Aggregate reports: branch, doctor, patient, treatment, claim, visit and revenue figures.

Every report filters its fact table first (so filters reach the Parquet scan
and the empty groups of an outer join survive), pre-aggregates child tables per
invoice, and joins dimensions last. Dimension joins carry no broadcast hint:
adaptive execution broadcasts a side only once its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise, so no table whose size grows with the data is broadcast blindly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import (
    as_date, as_datetime, date_lit, enum_rank, full_name, month_start, months_back_bound, pct,
    ts_lit, zero_money)
from clinicflow.functions.money import paid_per_invoice, payments_by_method
from clinicflow.schema import OPEN_INVOICE, PAYMENT_METHODS
from clinicflow.sources.snapshot import materialize
from clinicflow.sources.tables import ClinicTables


def _between(df: DataFrame, col: str, start, end) -> DataFrame:
    """Inclusive range applied only when both ends are given."""
    if start is None or end is None:
        return df
    return df.filter(F.col(col).between(ts_lit(as_datetime(start)), ts_lit(as_datetime(end))))


def _since(df: DataFrame, col: str, start=None, end=None, dates: bool = False) -> DataFrame:
    """Inclusive bounds applied each on its own; with ``dates`` they compare calendar dates."""
    if dates:
        if start is not None:
            df = df.filter(F.col(col) >= ts_lit(as_date(start)))
        if end is not None:
            df = df.filter(F.col(col) < ts_lit(as_date(end) + dt.timedelta(days=1)))
        return df
    if start is not None:
        df = df.filter(F.col(col) >= ts_lit(as_datetime(start)))
    if end is not None:
        df = df.filter(F.col(col) <= ts_lit(as_datetime(end)))
    return df


def branch_summary(t: ClinicTables, start=None, end=None) -> DataFrame:
    """Per branch: visits by status and the completion rate (whole percent).

    "Scheduled" counts Scheduled and Confirmed. The date range applies only
    when both ends are given. Branches without visits stay, with zeros.
    """
    status = F.col("status")
    visits = _between(t.appointments.select("branch_id", "status", "appointment_datetime"),
                      "appointment_datetime", start, end)
    counts = visits.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status.isin("Scheduled", "Confirmed")).alias("scheduled"),
        F.count_if(status == "Completed").alias("completed"),
        F.count_if(status == "Cancelled").alias("cancelled"))
    out = (t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch"))
           .join(counts, "branch_id", "left")
           .fillna(0, ["total", "scheduled", "completed", "cancelled"]))
    return (out.withColumn("completion_rate", pct(F.col("completed"), F.col("total"), 0))
            .select("branch_id", "branch", "total", "scheduled", "completed", "cancelled",
                    "completion_rate")
            .orderBy(F.col("branch").asc_nulls_last(), "branch_id"))


def doctor_revenue(t: ClinicTables, start=None, end=None, branch_id=None, compat: bool = False) -> DataFrame:
    """Per doctor: visits and revenue billed, collected and open on their invoices.

    Invoices belong to a visit through ``appointment_id``; a visit with two
    invoices counts both. Revenue is gross (payments are not netted).

    ``compat=True`` reproduces the older figures that matched invoices to
    visits by patient and calendar day: two same-day visits count each of
    that day's invoices twice, and an invoice created on another day is lost.
    """
    visits = _between(t.appointments.select("id", "doctor_id", "branch_id", "status",
                                            "appointment_datetime"),
                      "appointment_datetime", start, end)
    if branch_id is not None:
        visits = visits.filter(F.col("branch_id") == F.lit(branch_id))
    status = F.col("status")
    amount = F.col("total_amount")
    per_visit = (t.invoices.filter(F.col("appointment_id").isNotNull())
                 .groupBy("appointment_id").agg(
                     F.sum(amount).alias("billed"),
                     F.sum(F.when(status == "Paid", amount)).alias("collected"),
                     F.sum(F.when(status.isin(*OPEN_INVOICE), amount)).alias("open")))
    if compat:
        day_bills = (t.invoices.select(F.col("patient_id").alias("_pid"), F.to_date("created_at").alias("_day"),
                                       F.col("total_amount"), F.col("status").alias("_istatus"))
                     .groupBy("_pid", "_day").agg(
                         F.sum("total_amount").alias("billed"),
                         F.sum(F.when(F.col("_istatus") == "Paid", F.col("total_amount"))).alias("collected"),
                         F.sum(F.when(F.col("_istatus").isin(*OPEN_INVOICE), F.col("total_amount"))).alias("open")))
        patient_visits = (t.appointments.select("id", F.col("patient_id").alias("_pid"),
                                                F.to_date("appointment_datetime").alias("_day"))
                          .join(visits.select("id"), "id", "left_semi"))
        # Each visit carries every invoice of its patient created that calendar day.
        per_visit = (patient_visits.join(day_bills, ["_pid", "_day"])
                     .select(F.col("id").alias("appointment_id"), "billed", "collected", "open"))
    per_doctor = (visits.join(per_visit, visits.id == per_visit.appointment_id, "left")
                  .groupBy("doctor_id").agg(
                      F.count("id").alias("total_appointments"),
                      F.count_if(F.col("status") == "Completed").alias("completed_appointments"),
                      F.sum("billed").alias("total_revenue"),
                      F.sum("collected").alias("collected_revenue"),
                      F.sum("open").alias("outstanding_revenue")))
    doctors = (t.medical_staff.filter(F.lower("role") == "doctor")
               .select(F.col("id").alias("doctor_id"),
                       full_name("first_name", "last_name").alias("doctor_name"),
                       F.coalesce("specialty", F.lit("General")).alias("specialty"),
                       F.col("branch_id").alias("home_branch")))
    branches = t.branches.select(F.col("id").alias("home_branch"), F.col("name").alias("branch_name"))
    out = (doctors.join(branches, "home_branch", "left")
           .join(per_doctor, "doctor_id", "left"))
    zero = zero_money()
    return (out.select(
        "doctor_id", "doctor_name", "specialty", "branch_name",
        F.coalesce("total_appointments", F.lit(0)).cast("bigint").alias("total_appointments"),
        F.coalesce("completed_appointments", F.lit(0)).cast("bigint").alias("completed_appointments"),
        F.coalesce(F.col("total_revenue").cast("decimal(20,2)"), zero).alias("total_revenue"),
        F.coalesce(F.col("collected_revenue").cast("decimal(20,2)"), zero).alias("collected_revenue"),
        F.coalesce(F.col("outstanding_revenue").cast("decimal(20,2)"), zero).alias("outstanding_revenue"))
        .orderBy(F.col("total_revenue").desc(), "doctor_id"))


def _open_invoice_balances(t: ClinicTables) -> DataFrame:
    """Open invoices with what was paid on each (0 if nothing). Callers join patients
    afterwards, which also drops invoices whose patient is missing."""
    open_inv = (t.invoices.filter(F.col("status").isin(*OPEN_INVOICE))
                .select("id", "patient_id", "total_amount", "status", "created_at"))
    paid = paid_per_invoice(t.payments).withColumnRenamed("invoice_id", "id")
    return (open_inv.join(paid, "id", "left")
            .withColumn("paid", F.coalesce("paid", zero_money())))


def outstanding_balances(t: ClinicTables) -> DataFrame:
    """Per patient: open invoices net of payments, only where money is still owed."""
    inv = _open_invoice_balances(t)
    per_patient = inv.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
        F.sum("paid").cast("decimal(20,2)").alias("total_paid"),
        F.max("created_at").alias("last_invoice_date"),
        F.min(F.when(F.col("status") == "Overdue", F.col("created_at"))).alias("oldest_overdue_date"))
    per_patient = (per_patient
                   .withColumn("outstanding_balance", F.col("total_amount") - F.col("total_paid"))
                   .filter(F.col("outstanding_balance") > 0))
    people = t.patients.select(F.col("id").alias("patient_id"),
                               full_name("first_name", "last_name").alias("patient_name"),
                               "phone", "email")
    return (per_patient.join(people, "patient_id")
            .select("patient_id", "patient_name", "phone", "email", "total_invoices", "total_amount",
                    "total_paid", "outstanding_balance", "last_invoice_date", "oldest_overdue_date")
            .orderBy(F.col("outstanding_balance").desc(),
                     F.col("oldest_overdue_date").asc_nulls_last(), "patient_id"))


def patient_outstanding(t: ClinicTables, id=None) -> DataFrame:
    """Per patient: balance owed on open invoices; 0.00 when nothing is open (negatives kept)."""
    inv = _open_invoice_balances(t)
    owed = inv.groupBy("patient_id").agg(
        F.sum(F.col("total_amount") - F.col("paid")).alias("outstanding"))
    people = t.patients.select(F.col("id").alias("patient_id"))
    if id is not None:
        people = people.filter(F.col("patient_id") == F.lit(id))
    return (people.join(owed, "patient_id", "left")
            .select("patient_id",
                    F.coalesce(F.col("outstanding"), F.lit(0)).cast("decimal(21,2)").alias("outstanding")))


def treatment_analysis(t: ClinicTables, start=None, end=None) -> DataFrame:
    """Per treatment category: lines, quantity, revenue and mean unit price; empty ones as zeros."""
    records = _between(t.treatment_records.select("id", "treatment_id", "quantity", "unit_price",
                                                  "total_price", "created_at"),
                       "created_at", start, end)
    catalogue = t.treatments.select(F.col("id").alias("treatment_id"), "category")
    per_cat = (records.join(catalogue, "treatment_id")
               .groupBy("category").agg(
                   F.count("id").alias("treatment_count"),
                   F.sum("quantity").alias("total_quantity"),
                   F.sum("total_price").alias("total_revenue"),
                   F.avg("unit_price").alias("avg_price")))
    categories = t.treatments.select("category").distinct()
    out = categories.join(per_cat, "category", "left")
    return (out.select(
        "category",
        F.coalesce("treatment_count", F.lit(0)).cast("bigint").alias("treatment_count"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.col("total_revenue").cast("decimal(20,2)"), zero_money()).alias("total_revenue"),
        F.coalesce(F.col("avg_price").cast("decimal(14,6)"), F.lit(0).cast("decimal(14,6)"))
        .alias("avg_price"))
        .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last()))


def claim_analytics(t: ClinicTables, now, months_back: int = 12) -> DataFrame:
    """Monthly claim counts, amounts, approval and coverage rates per insurer.

    "Approved" excludes Paid here; the approval rate counts both.
    """
    bound, first_month = months_back_bound(as_datetime(now), months_back)
    claims = (t.insurance_claims
              .filter(F.col("submission_date") >= ts_lit(first_month))
              .select("patient_insurance_id", "status", "claim_amount", "approved_amount",
                      "submission_date"))
    policies = t.patient_insurance.select(F.col("id").alias("patient_insurance_id"), "provider_name")
    status = F.col("status")
    agg = (claims.join(policies, "patient_insurance_id")
           .withColumn("month", month_start("submission_date"))
           .filter(F.col("month") >= ts_lit(bound))
           .groupBy("month", "provider_name").agg(
               F.count(F.lit(1)).alias("total_claims"),
               F.count_if(status == "Submitted").alias("submitted_claims"),
               F.count_if(status == "Approved").alias("approved_claims"),
               F.count_if(status == "Rejected").alias("rejected_claims"),
               F.count_if(status == "Paid").alias("paid_claims"),
               F.sum("claim_amount").cast("decimal(20,2)").alias("total_claim_amount"),
               F.sum("approved_amount").cast("decimal(20,2)").alias("total_approved_amount"),
               F.avg("claim_amount").cast("decimal(14,6)").alias("avg_claim_amount"),
               F.avg("approved_amount").cast("decimal(14,6)").alias("avg_approved_amount")))
    approval = pct(F.col("approved_claims") + F.col("paid_claims"), F.col("total_claims"), 2)
    coverage = F.when(F.col("total_claim_amount") == 0, F.lit(0).cast("decimal(10,2)")).otherwise(
        pct(F.col("total_approved_amount"), F.col("total_claim_amount"), 2, zero_when_empty=False))
    return (agg.withColumn("approval_rate", approval).withColumn("coverage_rate", coverage)
            .orderBy(F.col("month").desc(), F.col("provider_name").asc_nulls_last()))


def appointment_analytics(t: ClinicTables, now, months_back: int = 12, branch: str | None = None
                          ) -> DataFrame:
    """Monthly visit counts and completion, cancellation and no-show rates per branch name
    and doctor specialty. "Scheduled" here excludes Confirmed."""
    bound, first_month = months_back_bound(as_datetime(now), months_back)
    visits = (t.appointments.filter(F.col("appointment_datetime") >= ts_lit(first_month))
              .select("branch_id", "doctor_id", "status", "type", "appointment_datetime"))
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    if branch is not None:
        branches = branches.filter(F.col("branch_name") == F.lit(branch))
    doctors = t.medical_staff.select(F.col("id").alias("doctor_id"), "specialty")
    status, kind = F.col("status"), F.col("type")
    agg = (visits.join(branches, "branch_id").join(doctors, "doctor_id")
           .withColumn("month", month_start("appointment_datetime"))
           .filter(F.col("month") >= ts_lit(bound))
           .groupBy("month", "branch_name", "specialty").agg(
               F.count(F.lit(1)).alias("total_appointments"),
               F.count_if(status == "Scheduled").alias("scheduled_appointments"),
               F.count_if(status == "Completed").alias("completed_appointments"),
               F.count_if(status == "Cancelled").alias("cancelled_appointments"),
               F.count_if(status == "No Show").alias("no_show_appointments"),
               F.count_if(kind == "Emergency").alias("emergency_appointments"),
               F.count_if(kind == "Walk-in").alias("walk_in_appointments")))
    total = F.col("total_appointments")
    return (agg
            .withColumn("completion_rate", pct(F.col("completed_appointments"), total, 2))
            .withColumn("cancellation_rate", pct(F.col("cancelled_appointments"), total, 2))
            .withColumn("no_show_rate", pct(F.col("no_show_appointments"), total, 2))
            .orderBy(F.col("month").desc(), F.col("branch_name").asc_nulls_last(),
                     F.col("specialty").asc_nulls_last()))


def daily_appointment_summary(t: ClinicTables, start=None, end=None, branch: str | None = None
                              ) -> DataFrame:
    """Per calendar day and branch name: visits by status, distinct patients and doctors."""
    visits = _since(t.appointments.select("branch_id", "patient_id", "doctor_id", "status",
                                          "appointment_datetime"),
                    "appointment_datetime", start, end, dates=True)
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    if branch is not None:
        branches = branches.filter(F.col("branch_name") == F.lit(branch))
    status = F.col("status")
    return (visits.join(branches, "branch_id")
            .withColumn("appointment_date", F.to_date("appointment_datetime"))
            .groupBy("appointment_date", "branch_name").agg(
                F.count(F.lit(1)).alias("total_appointments"),
                F.count_if(status == "Scheduled").alias("scheduled"),
                F.count_if(status == "Completed").alias("completed"),
                F.count_if(status == "Cancelled").alias("cancelled"),
                F.count_if(status == "No Show").alias("no_show"),
                F.count_distinct("patient_id").alias("unique_patients"),
                F.count_distinct("doctor_id").alias("doctors_working"))
            .orderBy(F.col("appointment_date").desc(), F.col("branch_name").asc_nulls_last()))


def revenue_analytics(t: ClinicTables, now, months_back: int = 12, branch: str | None = None,
                      compat: bool = False) -> DataFrame:
    """Monthly invoicing and takings per branch of the billed visit.

    Each invoice counts once: payments are summed per invoice and method
    before the join, so an invoice with several payments is not repeated.
    ``compat=True`` reproduces the older figures in which an invoice's amount
    counted once per payment (takings by method are the same either way).
    """
    bound, first_month = months_back_bound(as_datetime(now), months_back)
    inv = (t.invoices.filter((F.col("created_at") >= ts_lit(first_month))
                             & F.col("appointment_id").isNotNull())
           .select("id", "patient_id", "appointment_id", "total_amount", "status", "created_at"))
    visits = t.appointments.select(F.col("id").alias("appointment_id"), "branch_id")
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    if branch is not None:
        branches = branches.filter(F.col("branch_name") == F.lit(branch))
    people = t.patients.select(F.col("id").alias("patient_id"))
    takings = payments_by_method(t.payments).withColumnRenamed("invoice_id", "id")
    status, amount = F.col("status"), F.col("total_amount")
    rows = (inv.join(visits, "appointment_id").join(branches, "branch_id")
            .join(people, "patient_id", "left_semi")
            .join(takings, "id", "left")
            .withColumn("month", month_start("created_at"))
            .filter(F.col("month") >= ts_lit(bound)))
    if compat:
        times = t.payments.groupBy(F.col("invoice_id").alias("id")).agg(F.count(F.lit(1)).alias("_times"))
        rows = (rows.join(times, "id", "left")
                .withColumn("_times", F.coalesce("_times", F.lit(1)))
                .withColumn("total_amount", F.col("total_amount") * F.col("_times")))
    zero = zero_money()
    return (rows.groupBy("month", "branch_name").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum(amount).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(status == "Paid", amount)).cast("decimal(20,2)"), zero)
        .alias("collected_revenue"),
        F.coalesce(F.sum(F.when(status.isin(*OPEN_INVOICE), amount)).cast("decimal(20,2)"), zero)
        .alias("outstanding_revenue"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.avg(amount).cast("decimal(14,6)").alias("avg_invoice_amount"),
        F.coalesce(F.sum("cash").cast("decimal(20,2)"), zero).alias("cash_revenue"),
        F.coalesce(F.sum("card").cast("decimal(20,2)"), zero).alias("card_revenue"),
        F.coalesce(F.sum("insurance").cast("decimal(20,2)"), zero).alias("insurance_revenue"))
        .orderBy(F.col("month").desc(), F.col("branch_name").asc_nulls_last()))


def _day_payments(t: ClinicTables, date) -> DataFrame:
    day = as_date(date)
    return t.payments.filter((F.col("payment_date") >= ts_lit(day))
                             & (F.col("payment_date") < ts_lit(day + dt.timedelta(days=1))))


def reconcile_payments(t: ClinicTables, date) -> DataFrame:
    """Takings of one calendar day per payment method, in declared method order.

    The reconciliation has no outside figures to compare with, so
    ``expected_total`` equals the takings and ``discrepancy`` is always 0.
    """
    per_method = _day_payments(t, date).groupBy("payment_method").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"))
    return (per_method
            .withColumn("expected_total", F.col("total_amount"))
            .withColumn("discrepancy", zero_money())
            .orderBy(enum_rank("payment_method", PAYMENT_METHODS), "payment_method"))


def reconciliation_summary(t: ClinicTables, date) -> DataFrame:
    """One row: a day's transactions, amount and number of methods (zeros on an empty day)."""
    rows = reconcile_payments(t, date)
    return rows.agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("methods"),
    ).select(date_lit(date).alias("date"), "total_transactions", "total_amount", "methods")


def notification_report(t: ClinicTables, start=None, end=None, type: str | None = None) -> DataFrame:
    """Counts per notification type and delivery status, with sent and failed counts."""
    rows = _since(t.notifications.select("type", "status", "sent_at", "created_at"),
                  "created_at", start, end)
    if type is not None:
        rows = rows.filter(F.col("type") == F.lit(type))
    return (rows.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("count"),
        F.count("sent_at").alias("sent_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"))
        .orderBy(F.col("type").asc_nulls_last(), F.col("status").asc_nulls_last()))


def insurance_coverage(t: ClinicTables, start=None, end=None, branch_id=None, compat: bool = False
                       ) -> DataFrame:
    """Per patient and branch: what was invoiced, what insurers paid, what the patient paid.

    Claims and payments are totalled per invoice before grouping, so neither
    multiplies the other or the invoice total. ``compat=True`` reproduces the
    older figures that crossed each invoice's claims with its payments.
    """
    inv = _between(t.invoices.select("id", "patient_id", "appointment_id", "total_amount",
                                     "created_at"), "created_at", start, end)
    visits = t.appointments.select(F.col("id").alias("appointment_id"), F.col("branch_id"))
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    inv = inv.join(visits, "appointment_id", "left")
    if branch_id is not None:
        inv = inv.filter(F.col("branch_id") == F.lit(branch_id))
    inv = inv.join(branches, "branch_id", "left")
    claims = t.insurance_claims.groupBy("invoice_id").agg(
        F.sum(F.when(F.col("status") == "Paid", F.col("approved_amount"))).alias("covered"),
        F.count(F.lit(1)).alias("claims"))
    own = payments_by_method(t.payments).select("invoice_id", "own", "own_count")
    known = t.patients.select(F.col("id").alias("patient_key"))
    rows = (inv.join(claims, inv.id == claims.invoice_id, "left").drop("invoice_id")
            .join(own, inv.id == own.invoice_id, "left").drop("invoice_id")
            .join(known, inv.patient_id == known.patient_key, "left"))
    if compat:
        # Each claim row met each non-insurance payment row of the invoice.
        c_rows = F.greatest(F.coalesce("claims", F.lit(0)), F.lit(1))
        p_rows = F.greatest(F.coalesce("own_count", F.lit(0)), F.lit(1))
        rows = (rows.withColumn("total_amount", F.col("total_amount") * c_rows * p_rows)
                .withColumn("covered", F.col("covered") * p_rows)
                .withColumn("own", F.col("own") * c_rows)
                .withColumn("claims", F.col("claims") * p_rows)
                .withColumn("own_count", F.col("own_count") * c_rows))
    zero = zero_money()
    agg = rows.groupBy("patient_key", "branch_name").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
        F.coalesce(F.sum("covered").cast("decimal(20,2)"), zero).alias("insurance_coverage"),
        F.coalesce(F.sum("own").cast("decimal(20,2)"), zero).alias("out_of_pocket"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claim_count"),
        F.coalesce(F.sum("own_count"), F.lit(0)).cast("bigint").alias("payment_count"))
    names = t.patients.select(F.col("id").alias("patient_key"),
                              full_name("first_name", "last_name").alias("patient_name"))
    share = F.when(F.col("total_amount") > 0,
                   pct(F.col("insurance_coverage"), F.col("total_amount"), 2)).otherwise(F.lit(0))
    return (agg.join(names, "patient_key", "left")
            .select(F.col("patient_key").alias("patient_id"), "patient_name", "branch_name",
                    "total_amount", "insurance_coverage", "out_of_pocket", "claim_count",
                    "payment_count", share.cast("decimal(10,2)").alias("coverage_percentage"))
            .orderBy(F.col("total_amount").desc(), F.col("patient_id").asc_nulls_last(),
                     F.col("branch_name").asc_nulls_last()))


def dashboard_stats(t: ClinicTables, now, doctor_id=None) -> DataFrame:
    """One row: today's visits by status and invoicing, all-time pending and open invoices
    (gross) and claims on existing invoices; with ``doctor_id`` only that doctor's share.

    The three parts are tagged rows of one union and reduced by a single global
    aggregation, so no one-row frames are cross joined.
    """
    today = as_date(now)
    start, end = ts_lit(today), ts_lit(today + dt.timedelta(days=1))
    visits = t.appointments.select("id", "doctor_id", "status", "appointment_datetime")
    invoices = t.invoices.select("id", "appointment_id", "total_amount", "status", "created_at")
    if doctor_id is not None:
        visits = visits.filter(F.col("doctor_id") == F.lit(doctor_id))
        mine = visits.select(F.col("id").alias("appointment_id"))
        invoices = invoices.join(mine, "appointment_id", "left_semi")
    claims = (t.insurance_claims.select(F.col("invoice_id").alias("id"))
              .join(invoices.select("id"), "id", "left_semi"))
    today_visits = visits.filter((F.col("appointment_datetime") >= start)
                                 & (F.col("appointment_datetime") < end))
    amount_t = "decimal(10,2)"
    tagged = (
        today_visits.select(F.lit("a").alias("part"), "status", F.lit(None).cast(amount_t).alias("amount"),
                            F.lit(False).alias("today"))
        .unionByName(invoices.select(
            F.lit("i").alias("part"), "status", F.col("total_amount").alias("amount"),
            ((F.col("created_at") >= start) & (F.col("created_at") < end)).alias("today")))
        .unionByName(claims.select(F.lit("c").alias("part"), F.lit(None).cast("string").alias("status"),
                                   F.lit(None).cast(amount_t).alias("amount"), F.lit(False).alias("today"))))
    part, status, amount = F.col("part"), F.col("status"), F.col("amount")
    zero = zero_money()
    return tagged.agg(
        F.count_if(part == "a").alias("total"),
        F.count_if((part == "a") & (status == "Scheduled")).alias("scheduled"),
        F.count_if((part == "a") & (status == "Completed")).alias("completed"),
        F.count_if((part == "a") & (status == "Cancelled")).alias("cancelled"),
        F.coalesce(F.sum(F.when((part == "i") & F.col("today"), amount)).cast("decimal(20,2)"), zero)
        .alias("today_revenue"),
        F.count_if((part == "i") & status.isin("Draft", "Sent")).alias("pending_invoices"),
        F.coalesce(F.sum(F.when((part == "i") & status.isin(*OPEN_INVOICE), amount))
                   .cast("decimal(20,2)"), zero).alias("outstanding_total"),
        F.count_if(part == "c").alias("insurance_claims"))


def claim_stats(t: ClinicTables) -> DataFrame:
    """One row of claim totals; here Paid counts as approved."""
    status = F.col("status")
    return t.insurance_claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(status.isin("Submitted", "Under Review")).alias("submitted"),
        F.count_if(status.isin("Approved", "Paid")).alias("approved"),
        F.count_if(status == "Rejected").alias("rejected"),
        F.coalesce(F.sum(F.when(status == "Paid", F.col("approved_amount"))).cast("decimal(20,2)"),
                   zero_money()).alias("total_reimbursed"))


def notification_stats(t: ClinicTables) -> DataFrame:
    """One row of outbox totals per delivery status and notification type (exact text)."""
    status, kind = F.col("status"), F.col("type")
    return t.notifications.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "pending").alias("pending"),
        F.count_if(status == "sent").alias("sent"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(kind == "appointment_reminder").alias("appointment_reminders"),
        F.count_if(kind == "invoice_overdue").alias("invoice_overdue"),
        F.count_if(kind == "insurance_expiring").alias("insurance_expiring"),
        F.count_if(kind == "invoice_sent").alias("invoice_sent"))


def month_end_close(t: ClinicTables) -> DataFrame:
    """Per branch and month: opening receivables, billed, collected and closing balance.

    Cancelled invoices and their payments don't count. Money belongs to the branch of the billed
    visit; invoices without a stored visit form a group of their own. Quiet months are listed from
    a group's first month to the last month of any group.
    """
    branch_of = t.appointments.select(F.col("id").alias("appointment_id"), "branch_id")
    billed = (t.invoices.where(~F.col("status").eqNullSafe(F.lit("Cancelled"))).join(branch_of, "appointment_id", "left")
              .select(F.col("id").alias("invoice_id"), "branch_id", "total_amount", "created_at"))
    paid = t.payments.select("invoice_id", "amount", F.coalesce("payment_date", "created_at").alias("paid_at")).join(
        billed.select("invoice_id", "branch_id"), "invoice_id")
    nothing = F.lit(0).cast("decimal(20,2)")

    def month(when: str) -> Column:
        return F.trunc(F.col(when).cast("date"), "month").alias("month")

    moves = (billed.select("branch_id", month("created_at"), F.col("total_amount").alias("billed"), nothing.alias("collected"))
             .unionAll(paid.select("branch_id", month("paid_at"), nothing, "amount"))
             .groupBy("branch_id", "month").agg(F.sum("billed").alias("billed"), F.sum("collected").alias("collected")))
    moves = materialize(moves)  # one row per branch and month
    last = moves.agg(F.max("month")).first()[0]
    months = moves.groupBy("branch_id").agg(F.min("month").alias("first")).select(
        F.col("branch_id").alias("_branch"), F.explode(F.expr(f"sequence(first, DATE'{last or '1970-01-01'}', INTERVAL 1 MONTH)")).alias("_month"))
    full = months.join(moves, F.col("_branch").eqNullSafe(F.col("branch_id")) & (F.col("_month") == F.col("month")), "left").select(
        F.col("_branch").alias("branch_id"), F.col("_month").alias("month"),
        F.coalesce("billed", nothing).alias("billed"), F.coalesce("collected", nothing).alias("collected"))
    closing = F.sum(F.col("billed") - F.col("collected")).over(Window.partitionBy("branch_id").orderBy("month"))
    money20 = "decimal(20,2)"
    return full.withColumn("closing", closing).select(
        "branch_id", "month", (F.col("closing") - F.col("billed") + F.col("collected")).cast(money20).alias("opening"),
        F.col("billed").cast(money20).alias("billed"), F.col("collected").cast(money20).alias("collected"),
        F.col("closing").cast(money20).alias("closing"))
