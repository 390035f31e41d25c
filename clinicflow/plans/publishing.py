"""Jobs that apply an operator's result to the stored tables and publish the next state.

Each function computes the operator's rows once (checkpointed, since they feed
several outputs), builds the next version of every table it changes, writes
them all under one new snapshot folder and publishes it last. It returns the snapshot path and the operator's rows read back from
that snapshot, so callers continue from the written copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime, ts_lit
from clinicflow.functions.keys import max_key, spread, with_rank
from clinicflow.operators import billing, claims, merge, notifications, policies, splitting, treatments
from clinicflow.operators.audit import audit_changes
from clinicflow.operators.billing import INVOICE_COLUMNS
from clinicflow.operators.validation import payment_reason
from clinicflow.plans.billing_run import append_notifications
from clinicflow.schema import SCHEMAS
from clinicflow.sources.snapshot import (
    materialize, new_snapshot_path, publish, read_snapshot_table, write_snapshot, write_tables)
from clinicflow.sources.tables import ClinicTables

RESULT = "result"


def _publish(t: ClinicTables, root: str, result: DataFrame, **tables: DataFrame) -> tuple[str, DataFrame]:
    path = write_snapshot(t.spark, {RESULT: result, **tables}, root)
    return path, read_snapshot_table(t.spark, path, RESULT)


def _audit(table: str, before: DataFrame, after: DataFrame, touched: DataFrame, now) -> DataFrame:
    """Audit rows of the ``touched`` ids; no other row can differ."""
    return audit_changes(table, before.join(touched, "id", "left_semi"), after.join(touched, "id", "left_semi"), now)


def publish_generated_invoices(t: ClinicTables, now, root: str) -> tuple[str, DataFrame]:
    """Append the generated invoices to a new snapshot of the invoices table."""
    new = materialize(billing.generate_invoices(t, now))
    invoices = new.select(*INVOICE_COLUMNS)
    return _publish(t, root, new, invoices=t.invoices.unionByName(invoices),
                    audit_log=audit_changes("invoices", t.invoices.where(F.lit(False)), invoices, now))


def publish_completions(t: ClinicTables, now, root: str, ids: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Complete visits: updated appointments, appended invoices and their audit rows as one snapshot."""
    outcomes = materialize(billing.complete_appointments(t, now, ids))
    done = outcomes.filter("success")
    now_c = ts_lit(as_datetime(now))
    flags = done.select(F.col("appointment_id").alias("id"), F.lit(True).alias("_done"))
    visits = (t.appointments.join(flags, "id", "left")
              .withColumn("status", F.when(F.col("_done"), F.lit("Completed")).otherwise(F.col("status")))
              .withColumn("updated_at", F.when(F.col("_done"), now_c).otherwise(F.col("updated_at")))
              .select(*SCHEMAS["appointments"].fieldNames()))
    visit_patients = t.appointments.select(F.col("id").alias("appointment_id"), "patient_id")
    new_invoices = done.join(visit_patients, "appointment_id").select(
        F.col("invoice_id").alias("id"), "patient_id", "appointment_id", "invoice_number", "total_amount",
        F.lit("Draft").alias("status"), now_c.alias("created_at"), now_c.alias("updated_at"))
    invoices = t.invoices.unionByName(new_invoices)
    # Only completed visits and their new invoices change: diff those rows only.
    touched_visits = done.select(F.col("appointment_id").alias("id"))
    touched_invoices = done.select(F.col("invoice_id").alias("id"))
    audit = (audit_changes("appointments", t.appointments.join(touched_visits, "id", "left_semi"),
                           visits.join(touched_visits, "id", "left_semi"), now)
             .unionByName(audit_changes("invoices", t.invoices.join(touched_invoices, "id", "left_semi"),
                                        invoices.join(touched_invoices, "id", "left_semi"), now)))
    return _publish(t, root, outcomes, appointments=visits, invoices=invoices, audit_log=audit)


def publish_patches(t: ClinicTables, patches: DataFrame, now, root: str, table: str = "invoices"
                    ) -> tuple[str, DataFrame]:
    """Write the patched table as a new snapshot (never over the path being read)."""
    patched = merge.patch_rows(t, patches, now, table)
    audit = _audit(table, t.table(table), patched, patches.select("id").distinct(), now)
    return _publish(t, root, patched, **{table: patched}, audit_log=audit)


def publish_deletes(t: ClinicTables, requests: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    """Write the tables without deleted rows and with nulled visit references."""
    outcomes = materialize(merge.delete_rows(t, requests))
    after, gone = merge.apply_deletes(t, outcomes), outcomes.where("deleted")
    touched = {name: gone.where(F.col("table_name") == name).select(F.col("record_id").alias("id")) for name in after}
    freed = t.invoices.join(touched["appointments"].toDF("appointment_id"), "appointment_id", "left_semi").select("id")
    touched["invoices"] = touched["invoices"].union(freed)
    audit = reduce(DataFrame.unionByName, (_audit(n, t.table(n), after[n], touched[n], now) for n in after))
    return _publish(t, root, outcomes, **after, audit_log=audit)


def publish_change_feed(t: ClinicTables, root: str) -> tuple[str, DataFrame]:
    """Upsert the change feed into snapshots of the four changed tables; rerunning gives
    the same snapshot. Values that can't be read are listed in ``change_quarantine``."""
    latest = materialize(merge.apply_change_feed(t))
    names = ("invoices", "appointments", "patient_insurance", "payments")
    tables = {name: merge.merge_change_feed(t.table(name), latest, name) for name in names}
    refused = reduce(DataFrame.unionByName, (merge.unreadable_changes(latest, name) for name in names))
    return _publish(t, root, latest, **tables, change_quarantine=refused)


def publish_notifications(t: ClinicTables, new: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    """Append queued notifications (outbox columns) to a new snapshot of the outbox."""
    return _publish(t, root, new, notifications=append_notifications(t.notifications, new, now))


def publish_deliveries(t: ClinicTables, results: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    """Write the outbox with delivery outcomes applied as a new snapshot."""
    outcomes = notifications.record_deliveries(t, results, now)
    return _publish(t, root, outcomes,
                    notifications=notifications.apply_deliveries(t.notifications, outcomes))


def processing_account(t: ClinicTables) -> int | None:
    """The account that books automatic payments: the first admin's, else the first manager's, else the first one's."""
    role = F.lower("role")
    order = F.when(role == "admin", 0).when(role == "manager", 1).otherwise(2)
    row = t.medical_staff.agg(F.min_by("user_id", F.struct(order, F.col("id")))).first()
    return row[0]


def publish_claim_payouts(t: ClinicTables, decisions: DataFrame, now, root: str,
                          processed_by: int | None = None) -> tuple[str, DataFrame]:
    """Append insurance payouts to payments (with ``claim_id``) and apply the invoice statuses that follow.

    Payouts are checked as payments are; refused ones are listed in ``payout_checks`` and change
    nothing. ``processed_by`` is the account that books them (see ``processing_account``).
    """
    payouts = materialize(claims.claim_payouts(t, decisions, now))
    now_c = ts_lit(as_datetime(now))
    ranked = with_rank(payouts, "claim_id", "_rank")
    account = processing_account(t) if processed_by is None else processed_by
    new_payments = ranked.select(
        (max_key(t.payments) + F.col("_rank")).alias("id"), "invoice_id", "amount", "payment_method",
        "payment_date", F.lit(None).cast("string").alias("transaction_reference"),
        F.lit(account).cast("bigint").alias("processed_by"), "notes", "claim_id", now_c.alias("created_at"))
    checked = payment_reason(new_payments, t.invoices).select("id", F.col("pay_reason").alias("reason"))
    passed = materialize(claims.payable_payouts(payouts, t.invoices))
    new_payments = new_payments.join(passed.select("claim_id"), "claim_id", "left_semi").select(new_payments.columns)
    statuses = passed.groupBy("invoice_id").agg(F.max_by("invoice_status", "claim_id").alias("new_status"))
    invoices = billing.apply_invoice_status(t.invoices, statuses, now)
    audit = audit_changes("payments", t.payments.where(F.lit(False)), new_payments, now).unionByName(
        _audit("invoices", t.invoices, invoices, statuses.select(F.col("invoice_id").alias("id")), now))
    return _publish(t, root, payouts, payments=t.payments.unionByName(new_payments), invoices=invoices,
                    payout_checks=checked, audit_log=audit)


def publish_next(t: ClinicTables, table: str, outcomes: DataFrame, after: DataFrame, touched: DataFrame, now, root: str
                 ) -> tuple[str, DataFrame]:
    """Write ``after``, the next state of ``table``, with audit rows of the ``touched`` ids and the ``outcomes`` behind it."""
    touched = spread(touched.where(F.col("id").isNotNull()), "id")
    return _publish(t, root, outcomes, **{table: after}, audit_log=_audit(table, t.table(table), after, touched, now))


def publish_claim_decisions(t: ClinicTables, decisions: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    outcomes = materialize(claims.process_claims(t, decisions, now))
    return publish_next(t, "insurance_claims", outcomes, claims.apply_decisions(t.insurance_claims, outcomes, now),
                        outcomes.select(F.col("claim_id").alias("id")), now, root)


def publish_claim_submissions(t: ClinicTables, requests: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    outcomes = materialize(claims.submit_claims(t, requests, now))
    return publish_next(t, "insurance_claims", outcomes, claims.apply_submissions(t.insurance_claims, outcomes),
                        outcomes.select(F.col("claim_id").alias("id")), now, root)


def publish_claim_amendments(t: ClinicTables, edits: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    outcomes = materialize(claims.amend_claims(t, edits, now))
    return publish_next(t, "insurance_claims", outcomes, claims.apply_amendments(t.insurance_claims, outcomes),
                        outcomes.select(F.col("claim_id").alias("id")), now, root)


def publish_claim_resubmissions(t: ClinicTables, now, root: str, ids: DataFrame | None = None) -> tuple[str, DataFrame]:
    outcomes = materialize(claims.resubmit_claims(t, now, ids))
    touched = outcomes.where("success").select(F.explode(F.array("claim_id", "new_claim_id")).alias("id"))
    return publish_next(t, "insurance_claims", outcomes, claims.apply_resubmissions(t.insurance_claims, outcomes, now),
                        touched, now, root)


def publish_visit_starts(t: ClinicTables, now, root: str, new_records: DataFrame | None = None) -> tuple[str, DataFrame]:
    outcomes = materialize(billing.start_treated_appointments(t, new_records))
    return publish_next(t, "appointments", outcomes, billing.apply_starts(t.appointments, outcomes, now),
                        outcomes.select(F.col("appointment_id").alias("id")), now, root)


def publish_visit_closures(t: ClinicTables, requests: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    outcomes = materialize(billing.close_appointments(t, requests, now))
    return publish_next(t, "appointments", outcomes, billing.apply_closures(t.appointments, outcomes),
                        outcomes.select(F.col("appointment_id").alias("id")), now, root)


def publish_line_corrections(t: ClinicTables, requests: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    """Write the treatment lines with accepted corrections applied."""
    outcomes = materialize(treatments.correct_treatment_lines(t, requests))
    return publish_next(t, "treatment_records", outcomes, treatments.apply_corrections(t.treatment_records, outcomes),
                        outcomes.select("id"), now, root)


def publish_split_tables(t: ClinicTables, root: str) -> tuple[str, DataFrame]:
    """Write the linked tables; they are published only if every reference finds its row."""
    path = new_snapshot_path(root)
    made = splitting.split_flat_tables(t)
    write_tables(made, path, partition_by_month=False)
    written = {name: t.spark.read.parquet(f"{path}/{name}") for name in made}
    lost = splitting.lost_references(written).collect()
    if lost:
        raise ValueError(f"references without a row: {lost}")
    publish(t.spark, path, sorted(made))
    rows = [written[name].select(F.lit(name).alias("table_name"), "source_table", "source_id", "name") for name in splitting.NEW_TABLES]
    return path, reduce(DataFrame.unionByName, rows)


def publish_registrations(t: ClinicTables, docs: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    """Append the patients and policies of accepted registration documents, with their contacts."""
    made = merge.register_patients(t, docs, now)
    return _publish(t, root, made["outcomes"], patients=t.patients.unionByName(made["patients"]),
                    patient_contacts=made["patient_contacts"],
                    patient_insurance=t.patient_insurance.unionByName(made["patient_insurance"]))


def publish_policies(t: ClinicTables, requests: DataFrame, now, root: str) -> tuple[str, DataFrame]:
    """Write the policies with all accepted inserts and updates applied."""
    outcomes = materialize(merge.upsert_policies(t, requests, now))
    return _publish(t, root, outcomes, patient_insurance=merge.apply_policies(t, outcomes, now))


def publish_policy_register(t: ClinicTables, now, root: str) -> tuple[str, DataFrame]:
    """Write the policy register after all of the feed's writes, and the refused writes to ``quarantine``."""
    made = policies.policy_register(t, now)
    refused = made["refused"].select(F.lit("patient_insurance").alias("table_name"), F.col("id").alias("row_id"), "seq", "op", "reason")
    path = write_snapshot(t.spark, {"patient_insurance": made["register"], "quarantine": refused}, root)
    return path, read_snapshot_table(t.spark, path, "patient_insurance")


def publish_staff(t: ClinicTables, rows: DataFrame, now, root: str, existing: DataFrame | None = None
                  ) -> tuple[str, DataFrame]:
    """Append accepted new employees to the directory (the stored one, unless ``existing`` is given)."""
    known = t.medical_staff if existing is None else existing
    outcomes = materialize(merge.onboard_staff(t, rows, now, known))
    return _publish(t, root, outcomes, medical_staff=known.unionByName(merge.staff_rows(rows, outcomes, known)))


def publish_branch_documents(t: ClinicTables, root: str, docs: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Write branches, addresses and opening-hours rows split from branch documents."""
    parts = merge.onboard_branches(t, docs)
    return _publish(t, root, parts["branch_hours"], branch_records=parts["branches"], addresses=parts["addresses"],
                    branch_hours=parts["branch_hours"])

