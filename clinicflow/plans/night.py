"""The night's chained writes with one audit log over all of them.

Each step works on the tables that the step before left and says which ids it may have changed. Only
those rows are compared for the log, and only they are replaced in the next state, so no step looks
through a whole table for its changes. All changed tables and the log are published together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime, ts_lit
from clinicflow.functions.keys import max_key, with_rank
from clinicflow.operators import billing, claims, merge
from clinicflow.operators.audit import audit_changes
from clinicflow.operators.billing import INVOICE_COLUMNS
from clinicflow.plans.publishing import processing_account
from clinicflow.sources.snapshot import materialize, read_snapshot_table, write_snapshot
from clinicflow.sources.tables import ClinicTables

CHANGED = ("invoices", "appointments", "patient_insurance", "payments", "insurance_claims")


class AuditedTables:
    """Tables that change step by step, and the audit rows of all steps."""

    def __init__(self, t: ClinicTables, now) -> None:
        self.t, self.now, self.log = t, now, []

    def write(self, step: str, table: str, ids: DataFrame, after: DataFrame) -> None:
        """Take the rows of ``after`` with these ``ids`` as the new state of ``table``'s rows with them."""
        ids = materialize(ids.select("id").where("id IS NOT NULL").distinct())
        before = self.t.table(table)
        new = materialize(after.join(ids, "id", "left_semi").select(before.columns))
        log = audit_changes(table, before.join(ids, "id", "left_semi").select(before.columns), new, self.now)
        self.log.append(materialize(log.select(F.lit(step).alias("step"), "*")))
        self.t = self.t.replace(**{table: before.join(ids, "id", "left_anti").select(before.columns).unionByName(new)})


def audited_night(t: ClinicTables, now, root: str) -> DataFrame:
    """Patch, delete, invoice, decide and pay out in this order: one row per step and changed record.

    Columns: step, table_name, record_id and action. Payouts that fail the checks for payments are
    not made; the ``quarantine`` table lists them. The images are in the ``audit_log`` table.
    """
    state, now_c = AuditedTables(t, now), ts_lit(as_datetime(now))

    patches = merge.invoice_patches(t)
    state.write("patch_rows", "invoices", patches, merge.patch_rows(t, patches, now))

    t = state.t
    removals = materialize(merge.delete_rows(t, merge.delete_requests(t)))
    gone, after = removals.where("deleted"), merge.apply_deletes(t, removals)
    visits = gone.where("table_name = 'appointments'").select(F.col("record_id").alias("appointment_id"))
    freed = t.invoices.join(visits, "appointment_id", "left_semi").select("id")
    for table in after:
        ids = gone.where(F.col("table_name") == table).select(F.col("record_id").alias("id"))
        state.write("delete_rows", table, ids.union(freed) if table == "invoices" else ids, after[table])

    new = materialize(billing.generate_invoices(state.t, now).select(*INVOICE_COLUMNS))
    state.write("generate_invoices", "invoices", new, new)

    t = state.t
    decisions = materialize(claims.decisions_from_claims(t))
    decided = materialize(claims.process_claims(t, decisions, now))
    state.write("process_claims", "insurance_claims", decided.select(F.col("claim_id").alias("id")),
                claims.apply_decisions(t.insurance_claims, decided, now))

    t = state.t
    payouts = materialize(claims.claim_payouts(t, decisions, now))
    made = materialize(claims.payable_payouts(payouts, t.invoices))
    payments = with_rank(made, "claim_id", "_rank").select(
        (max_key(t.payments) + F.col("_rank")).alias("id"), "invoice_id", "amount", "payment_method", "payment_date",
        F.lit(None).cast("string").alias("transaction_reference"), F.lit(processing_account(t)).cast("bigint").alias("processed_by"),
        "notes", "claim_id", now_c.alias("created_at"))
    payments = materialize(payments)
    state.write("claim_payouts", "payments", payments, payments)
    statuses = made.groupBy("invoice_id").agg(F.max_by("invoice_status", "claim_id").alias("new_status"))
    state.write("claim_payouts", "invoices", statuses.select(F.col("invoice_id").alias("id")),
                billing.apply_invoice_status(t.invoices, statuses, now))

    refused = payouts.join(made.select("claim_id"), "claim_id", "left_anti").select(
        F.lit("insurance_claims").alias("table_name"), F.col("claim_id").alias("row_id"), F.lit("invoice cancelled").alias("reason"))
    path = write_snapshot(t.spark, {name: state.t.table(name) for name in CHANGED}
                          | {"audit_log": reduce(DataFrame.unionByName, state.log), "quarantine": refused}, root)
    return read_snapshot_table(t.spark, path, "audit_log").select("step", "table_name", "record_id", "action")
