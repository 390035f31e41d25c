"""Ready-to-run jobs: each reads the clinic tables under ``path`` and runs one operator
with its standard parameters.

These are the entry points a scheduler calls, one per job, as ``job(spark, path)``.
``AS_OF`` is the point in time the stored tables describe (their
"today"); jobs that depend on the current time use it instead of the wall
clock, so reruns over the same tables give the same answer.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import (
    admission, audit, billing, claims, listings, merge, notifications, reports, scheduling, treatments, validation)
from clinicflow.plans import billing_run, cash_cycle, catch_up, ingest, night, publishing
from clinicflow.sources import export
from clinicflow.sources.snapshot import workspace
from clinicflow.sources.tables import load_tables, table_location
from clinicflow.streaming import invoicing
from clinicflow.streaming import jobs as streams

AS_OF = dt.datetime(2026, 7, 1, 9, 0, 0)
AS_OF_DAY = AS_OF.date()
DESK_NUMBER = "42"
CHECKED_TABLES = ["branches", "medical_staff", "patients", "patient_insurance", "treatments", "appointments",
                  "treatment_records", "invoices", "payments", "insurance_claims", "notifications"]


# -- reports --------------------------------------------------------------------------------

def branch_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_summary(load_tables(spark, path))


def doctor_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.doctor_revenue(load_tables(spark, path))


def outstanding_balances(spark: SparkSession, path: str) -> DataFrame:
    return reports.outstanding_balances(load_tables(spark, path))


def month_end_close(spark: SparkSession, path: str) -> DataFrame:
    return reports.month_end_close(load_tables(spark, path))


def treatment_analysis(spark: SparkSession, path: str) -> DataFrame:
    return reports.treatment_analysis(load_tables(spark, path))


def claim_analytics(spark: SparkSession, path: str) -> DataFrame:
    return reports.claim_analytics(load_tables(spark, path), AS_OF)


def appointment_analytics(spark: SparkSession, path: str) -> DataFrame:
    return reports.appointment_analytics(load_tables(spark, path), AS_OF)


def daily_appointment_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_appointment_summary(load_tables(spark, path))


def revenue_analytics(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_analytics(load_tables(spark, path), AS_OF)


def reconcile_payments(spark: SparkSession, path: str) -> DataFrame:
    return reports.reconcile_payments(load_tables(spark, path), AS_OF_DAY)


def reconciliation_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.reconciliation_summary(load_tables(spark, path), AS_OF_DAY)


def notification_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.notification_report(load_tables(spark, path))


def insurance_coverage(spark: SparkSession, path: str) -> DataFrame:
    return reports.insurance_coverage(load_tables(spark, path))


def dashboard_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_stats(load_tables(spark, path), AS_OF)


def claim_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.claim_stats(load_tables(spark, path))


def notification_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.notification_stats(load_tables(spark, path))


def patient_outstanding(spark: SparkSession, path: str) -> DataFrame:
    return reports.patient_outstanding(load_tables(spark, path))


# -- listings -------------------------------------------------------------------------------

def appointment_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.appointment_listing(load_tables(spark, path))


# The standing front-desk view looks a week ahead; the operator's own default is two hours.
UPCOMING_HOURS = 168


def upcoming_appointments(spark: SparkSession, path: str) -> DataFrame:
    return listings.upcoming_appointments(load_tables(spark, path), AS_OF, hours=UPCOMING_HOURS)


def treatment_lines(spark: SparkSession, path: str) -> DataFrame:
    return listings.treatment_lines(load_tables(spark, path))


def invoice_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.invoice_listing(load_tables(spark, path))


def invoice_details(spark: SparkSession, path: str) -> DataFrame:
    return listings.invoice_details(load_tables(spark, path))


def overdue_invoices(spark: SparkSession, path: str) -> DataFrame:
    return listings.overdue_invoices(load_tables(spark, path), AS_OF)


def payment_history(spark: SparkSession, path: str) -> DataFrame:
    return listings.payment_history(load_tables(spark, path))


def claim_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.claim_listing(load_tables(spark, path))


def claim_details(spark: SparkSession, path: str) -> DataFrame:
    return listings.claim_details(load_tables(spark, path))


def expiring_policies(spark: SparkSession, path: str) -> DataFrame:
    return listings.expiring_policies(load_tables(spark, path), AS_OF)


def patient_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.patient_listing(load_tables(spark, path))


# Search term used by the standing search job: a common name fragment.
SEARCH_TERM = "an"


def search_patients(spark: SparkSession, path: str) -> DataFrame:
    return listings.search_patients(load_tables(spark, path), SEARCH_TERM)


def search_patients_digits(spark: SparkSession, path: str) -> DataFrame:
    return listings.search_patients(load_tables(spark, path), DESK_NUMBER)


def patient_profiles(spark: SparkSession, path: str) -> DataFrame:
    return listings.patient_profiles(load_tables(spark, path))


def staff_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.staff_listing(load_tables(spark, path))


def branch_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.branch_listing(load_tables(spark, path))


def catalog_listing(spark: SparkSession, path: str) -> DataFrame:
    return listings.catalog_listing(load_tables(spark, path))


def visible_rows(spark: SparkSession, path: str) -> DataFrame:
    return listings.visible_rows(load_tables(spark, path))


# -- scheduling -----------------------------------------------------------------------------

def available_slots(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return scheduling.available_slots(t, scheduling.slot_requests(t, AS_OF))


def appointment_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.appointment_conflicts(load_tables(spark, path))


def payment_receipts(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.payment_receipts(load_tables(spark, path))


# -- validation -----------------------------------------------------------------------------

def check_required_fields(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_required_fields(load_tables(spark, path))


def check_enum_values(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_enum_values(load_tables(spark, path))


def check_value_rules(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_value_rules(load_tables(spark, path))


def check_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_unique_keys(load_tables(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_foreign_keys(load_tables(spark, path))


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_constraints(load_tables(spark, path), "appointments")


def check_constraints_all(spark: SparkSession, path: str) -> DataFrame:
    """Every row of every clinic table with the first rule it breaks."""
    t = load_tables(spark, path)
    broken = validation.broken_keys(t, CHECKED_TABLES)
    return reduce(DataFrame.unionByName, (
        validation.check_constraints(t, name, broken).select(F.lit(name).alias("table_name"), "id", "reason", "accepted")
        for name in CHECKED_TABLES))


def check_opening_hours(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_opening_hours(load_tables(spark, path))


def check_patient_eligibility(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_patient_eligibility(load_tables(spark, path))


def check_policy_expiry(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_policy_expiry(load_tables(spark, path), AS_OF)


def check_claim_amounts(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_claim_amounts(load_tables(spark, path))


def check_payments(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_payments(load_tables(spark, path))


def check_treatment_changes(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_treatment_changes(load_tables(spark, path))


def transition_invoices(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return validation.transition_invoices(t, validation.status_change_requests(t))


def clean_phones(spark: SparkSession, path: str) -> DataFrame:
    return validation.clean_phones(load_tables(spark, path))


def admit_appointments(spark: SparkSession, path: str) -> DataFrame:
    return admission.admit_appointments(load_tables(spark, path))


def admit_payments(spark: SparkSession, path: str) -> DataFrame:
    return admission.admit_payments(load_tables(spark, path))


# -- billing and claims ---------------------------------------------------------------------

def generate_invoices(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_generated_invoices(t, AS_OF, _run_folder(spark, "generate_invoices", path))[1]


def complete_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_completions(t, AS_OF, _run_folder(spark, "complete_appointments", path))[1]


def settle_invoices(spark: SparkSession, path: str) -> DataFrame:
    return billing.settle_invoices(load_tables(spark, path))


def mark_overdue(spark: SparkSession, path: str) -> DataFrame:
    return billing.mark_overdue(load_tables(spark, path), AS_OF)


def start_treated_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_visit_starts(t, AS_OF, _run_folder(spark, "start_treated_appointments", path))[1]


def close_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_visit_closures(t, billing.close_requests(t), AS_OF,
                                             _run_folder(spark, "close_appointments", path))[1]


def process_claims(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_claim_decisions(t, claims.decisions_from_claims(t), AS_OF,
                                              _run_folder(spark, "process_claims", path))[1]


def claim_payouts(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_claim_payouts(t, claims.decisions_from_claims(t), AS_OF,
                                            _run_folder(spark, "claim_payouts", path))[1]


def submit_claims(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_claim_submissions(t, claims.claim_requests(t), AS_OF,
                                                _run_folder(spark, "submit_claims", path))[1]


def amend_claims(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_claim_amendments(t, claims.coverage_edits(t), AS_OF,
                                               _run_folder(spark, "amend_claims", path))[1]


def resubmit_claims(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_claim_resubmissions(t, AS_OF, _run_folder(spark, "resubmit_claims", path))[1]


# -- merge, audit ---------------------------------------------------------------------------

def apply_change_feed(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_change_feed(t, _run_folder(spark, "apply_change_feed", path))[1]


def patch_rows(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_patches(t, merge.invoice_patches(t), AS_OF,
                                      _run_folder(spark, "patch_rows", path))[1]


def deactivate_rows(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return merge.deactivate_rows(t, merge.delete_requests(t, "patient_insurance"))


def delete_rows(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_deletes(t, merge.delete_requests(t), AS_OF, _run_folder(spark, "delete_rows", path))[1]


def register_patients(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_registrations(t, merge.patient_documents(t), AS_OF,
                                            _run_folder(spark, "register_patients", path))[1]


def upsert_policies(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_policies(t, merge.policy_requests(t), AS_OF, _run_folder(spark, "upsert_policies", path))[1]


def policy_register(spark: SparkSession, path: str) -> DataFrame:
    """Every insurance policy after the feed's additions, edits and removals."""
    t = load_tables(spark, path)
    return publishing.publish_policy_register(t, AS_OF, _run_folder(spark, "policy_register", path))[1].select(
        "id", "patient_id", "provider_id", "policy_number", "coverage_details", "expiration_date", "is_active")


def onboard_staff(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    rows = t.medical_staff.withColumn("seq", t.medical_staff.id).drop("username", "user_id")
    return publishing.publish_staff(t, rows, AS_OF, _run_folder(spark, "onboard_staff", path),
                                    existing=t.medical_staff.where(F.lit(False)))[1]


def split_flat_tables(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the tables split off from the flat ones, with the row it comes from."""
    return publishing.publish_split_tables(load_tables(spark, path), _run_folder(spark, "split_flat_tables", path))[1]


def correct_treatment_lines(spark: SparkSession, path: str) -> DataFrame:
    """The outcome of each correction that treatment lines need before billing."""
    t = load_tables(spark, path)
    return publishing.publish_line_corrections(t, treatments.line_corrections(t), AS_OF,
                                               _run_folder(spark, "correct_treatment_lines", path))[1]


def onboard_branches(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_branch_documents(t, _run_folder(spark, "onboard_branches", path))[1]


def audit_changes(spark: SparkSession, path: str) -> DataFrame:
    return audit.audit_settlement(load_tables(spark, path), AS_OF)


def audit_changes_text(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of settling invoices, with row images that can be compared as text."""
    return audit.audit_settlement(load_tables(spark, path), AS_OF, image=audit.fixed_json_image)


def audit_trail(spark: SparkSession, path: str) -> DataFrame:
    return audit.audit_trail(load_tables(spark, path))


# -- notifications --------------------------------------------------------------------------

def record_history(spark: SparkSession, path: str) -> DataFrame:
    return audit.record_history(load_tables(spark, path))


def appointment_reminders(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_notifications(t, notifications.appointment_reminders(t, AS_OF), AS_OF,
                                            _run_folder(spark, "appointment_reminders", path))[1]


def overdue_notices(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_notifications(t, notifications.overdue_notices(t, AS_OF), AS_OF,
                                            _run_folder(spark, "overdue_notices", path))[1]


def invoice_change_notices(spark: SparkSession, path: str) -> DataFrame:
    return notifications.invoice_change_notices(load_tables(spark, path))


def booking_reminders(spark: SparkSession, path: str) -> DataFrame:
    return notifications.booking_reminders(load_tables(spark, path))


def policy_expiry_notices(spark: SparkSession, path: str) -> DataFrame:
    return notifications.policy_expiry_notices(load_tables(spark, path))


def notification_listing(spark: SparkSession, path: str) -> DataFrame:
    return notifications.notification_listing(load_tables(spark, path))


def due_notifications(spark: SparkSession, path: str) -> DataFrame:
    return notifications.due_notifications(load_tables(spark, path), AS_OF)


def record_deliveries(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return publishing.publish_deliveries(t, notifications.delivery_results(t, AS_OF), AS_OF,
                                         _run_folder(spark, "record_deliveries", path))[1]


# -- workflows ------------------------------------------------------------------------------

def _run_folder(spark: SparkSession, job: str, path: str) -> str:
    """A workspace folder for one job over one input (reruns replace their own output)."""
    return workspace(spark, "jobs", job, hashlib.sha1(path.encode()).hexdigest()[:12])


def ingest_clinic_tables(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_clinic_tables(spark, path, _run_folder(spark, "ingest", path))


def export_reports(spark: SparkSession, path: str) -> DataFrame:
    """Write the five exportable reports as CSV and list the rows written per report."""
    t = load_tables(spark, path)
    root = _run_folder(spark, "export", path)
    # The reports are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(export.EXPORTS)) as pool:
        futures = {name: pool.submit(export.export_report, t, name, f"{root}/{name}", "csv")
                   for name in export.EXPORTS}
        paths = {name: f.result() for name, f in futures.items()}
    written = [spark.read.option("header", "true").csv(out)
               .select(F.lit(name).alias("report"), F.lit("csv").alias("format"), F.lit(out).alias("path"))
               for name, out in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), written).groupBy("report", "format", "path").agg(
        F.count(F.lit(1)).alias("rows"))


def nightly_billing(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    _, actions = billing_run.run_nightly_billing(t, AS_OF, _run_folder(spark, "nightly_billing", path))
    return actions


def billing_catch_up(spark: SparkSession, path: str) -> DataFrame:
    """Seven nights of billing in a row, each on the tables that the night before published."""
    return catch_up.billing_catch_up(load_tables(spark, path), AS_OF, 7, _run_folder(spark, "billing_catch_up", path))


def audited_night(spark: SparkSession, path: str) -> DataFrame:
    """Every row that the night's chained steps wrote."""
    return night.audited_night(load_tables(spark, path), AS_OF, _run_folder(spark, "audited_night", path))


def payment_posting(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    _, summary = billing_run.run_payment_posting(t, AS_OF, _run_folder(spark, "payment_posting", path))
    return summary


def visit_to_cash_cycle(spark: SparkSession, path: str) -> DataFrame:
    return cash_cycle.visit_to_cash_cycle(load_tables(spark, path), AS_OF)


def append_rows(spark: SparkSession, path: str) -> DataFrame:
    """Append tonight's generated invoices and queued reminders through the generic insert
    path (defaults, new keys, validation) and report each appended row's outcome."""
    t = load_tables(spark, path)
    invoices = billing.generate_invoices(t, AS_OF).drop("id").withColumn("seq", F.col("appointment_id"))
    _, inv_out = merge.append_rows(t, "invoices", invoices, AS_OF)
    reminders = (notifications.appointment_reminders(t, AS_OF)
                 .unionByName(notifications.overdue_notices(t, AS_OF))
                 .withColumn("seq", F.col("related_id") * 2 + (F.col("type") == "invoice_overdue").cast("int"))
                 .drop("status"))
    _, note_out = merge.append_rows(t, "notifications", reminders, AS_OF)
    return inv_out.unionByName(note_out)


# -- streams --------------------------------------------------------------------------------

def _stream_source(path: str, table: str) -> str:
    return table_location(path, table).replace(f"{table}.parquet", f"{table}*.parquet")


def stream_audit(spark: SparkSession, path: str) -> DataFrame:
    source = _stream_source(path, "row_changes")
    checkpoint, sink = streams.stream_location(spark, "audit", source)
    streams.stream_audit(spark, source, checkpoint, sink)
    return streams.read_audit(spark, sink)


def stream_notices(spark: SparkSession, path: str) -> DataFrame:
    source = _stream_source(path, "row_changes")
    checkpoint, sink = streams.stream_location(spark, "notices", source)
    streams.stream_notices(spark, source, checkpoint, sink)
    return streams.read_output(spark, sink, "notices")


def stream_invoicing(spark: SparkSession, path: str) -> DataFrame:
    """The Draft invoices of all visits that the change feed reports completed."""
    t = load_tables(spark, path)
    source = _stream_source(path, "row_changes")
    checkpoint, sink = streams.stream_location(spark, "invoicing", source)
    invoicing.stream_invoicing(spark, source, t.treatment_records, t.invoices, checkpoint, sink)
    return invoicing.streamed_invoices(spark, sink).select(
        "appointment_id", "seq", "patient_id", "invoice_number", "total_amount", "status", "created_at")


def stream_ledger(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    source = _stream_source(path, "payments")
    checkpoint, sink = streams.stream_location(spark, "ledger", source)
    streams.stream_ledger(spark, source, t.invoices, checkpoint, sink)
    return streams.read_output(spark, sink, "decisions")


def stream_bookings(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    source = _stream_source(path, "appointments")
    checkpoint, sink = streams.stream_location(spark, "bookings", source)
    streams.stream_bookings(spark, source, t.branches, t.patients, checkpoint, sink)
    return streams.read_output(spark, sink, "decisions")
