"""Insurance claim workflows: decisions, payouts, submission, amendment and resubmission.

Payout amounts need "what is left of the invoice after earlier payouts in
this run". With positive amounts that has a closed form over a running sum
``c`` per invoice (claims in id order) and the starting balance ``b``:
``payout = least(c, b) - least(c - amount, b)``, so a window replaces a fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime, number_with_date, ts_lit, zero_money
from clinicflow.functions.keys import max_key, spread, with_rank
from clinicflow.functions.money import paid_per_invoice
from clinicflow.operators.merge import overwrite_fields
from clinicflow.operators.validation import claim_amount_reason, claim_terms, payment_reason
from clinicflow.schema import SCHEMAS
from clinicflow.sources.snapshot import materialize
from clinicflow.sources.tables import ClinicTables


def decisions_from_claims(t: ClinicTables) -> DataFrame:
    """Insurer decisions as recorded on claims: ``claim_id, status, amount, reason``."""
    return (t.insurance_claims.filter(F.col("status").isin("Approved", "Paid", "Rejected"))
            .select(F.col("id").alias("claim_id"), "status", F.col("approved_amount").alias("amount"),
                    F.col("rejection_reason").alias("reason")))


def process_claims(t: ClinicTables, decisions: DataFrame, now) -> DataFrame:
    """Apply decisions: status and response date; the amount is kept only on Approved and
    the reason only on Rejected. Approved or Paid need an amount > 0; Rejected needs a
    non-blank reason. The prior status is not checked."""
    claims = t.insurance_claims.select(F.col("id").alias("claim_id"), F.col("status").alias("_old"),
                                       F.col("approved_amount").alias("_approved"),
                                       F.col("rejection_reason").alias("_rejection"),
                                       F.col("response_date").alias("_response"))
    rows = decisions.join(claims, "claim_id")
    status = F.col("status")
    refused = (F.when(status.isin("Approved", "Paid")
                      & ~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("amount required"))
               .when((status == "Rejected") & (F.col("reason").isNull() | (F.trim("reason") == "")),
                     F.lit("rejection reason required")))
    ok = refused.isNull()
    return rows.select(
        "claim_id", refused.alias("reason_refused"),
        F.when(ok, status).otherwise(F.col("_old")).alias("status"),
        F.when(ok & (status == "Approved"), F.col("amount")).otherwise(F.col("_approved"))
        .cast("decimal(10,2)").alias("approved_amount"),
        F.when(ok & (status == "Rejected"), F.col("reason")).otherwise(F.col("_rejection"))
        .alias("rejection_reason"),
        F.when(ok, ts_lit(as_datetime(now))).otherwise(F.col("_response")).alias("response_date"))


def claim_payouts(t: ClinicTables, decisions: DataFrame, now) -> DataFrame:
    """One Insurance payment per newly approved or paid claim, capped at what is left of the
    invoice after stored payments and earlier payouts of this run (claims in id order)."""
    decided = process_claims(t, decisions, now).filter(
        F.col("reason_refused").isNull() & F.col("status").isin("Approved", "Paid"))
    amounts = decisions.select("claim_id", F.col("amount").alias("payout_amount"))
    already = (t.payments.filter(F.col("claim_id").isNotNull())
               .select("claim_id").distinct())
    claims = t.insurance_claims.select(F.col("id").alias("claim_id"), "invoice_id", "claim_number")
    invoices = t.invoices.select(F.col("id").alias("invoice_id"), "total_amount",
                                 F.col("status").alias("invoice_status_old"))
    paid = paid_per_invoice(t.payments)
    rows = (decided.select("claim_id").join(amounts, "claim_id")
            .join(already, "claim_id", "left_anti")
            .join(claims, "claim_id").join(invoices, "invoice_id")
            .join(paid, "invoice_id", "left")
            .withColumn("balance", F.col("total_amount") - F.coalesce("paid", zero_money())))
    w = Window.partitionBy("invoice_id").orderBy("claim_id").rowsBetween(Window.unboundedPreceding, 0)
    c = F.sum("payout_amount").over(w)
    bal = F.col("balance")
    rows = (rows.withColumn("_c", c)
            .withColumn("_before", bal - F.least(F.col("_c") - F.col("payout_amount"), bal))
            .withColumn("_pay", F.least(F.col("_c"), bal) - F.least(F.col("_c") - F.col("payout_amount"), bal)))
    made = rows.filter((F.col("_before") > 0) & (F.col("_pay") > 0))
    status = (F.when(F.col("_pay") >= F.col("_before"), F.lit("Paid"))
              .when(F.col("invoice_status_old") == "Draft", F.lit("Sent"))
              .otherwise(F.col("invoice_status_old")))
    return made.select(
        "claim_id", "invoice_id", F.col("_pay").cast("decimal(10,2)").alias("amount"),
        F.lit("Insurance").alias("payment_method"), ts_lit(as_datetime(now)).alias("payment_date"),
        F.concat(F.lit("Insurance claim payment - "), F.col("claim_number")).alias("notes"),
        status.alias("invoice_status"))


def claim_requests(t: ClinicTables) -> DataFrame:
    """One claim request per invoice without a claim whose patient holds an active policy:
    the invoice total against that patient's lowest-id active policy."""
    policies = (t.patient_insurance.filter(F.col("is_active") == F.lit(True))
                .groupBy("patient_id").agg(F.min("id").alias("patient_insurance_id")))
    claimed = t.insurance_claims.select("invoice_id").distinct()
    return (spread(t.invoices.select(F.col("id").alias("invoice_id"), "patient_id", "total_amount"), "invoice_id")
            .join(claimed, "invoice_id", "left_anti")
            .join(policies, "patient_id")
            .select("invoice_id", "patient_insurance_id", F.col("total_amount").alias("claim_amount")))


def payable_payouts(payouts: DataFrame, invoices: DataFrame) -> DataFrame:
    """The payouts that pass the checks every payment has to pass."""
    as_payments = payouts.withColumn("id", F.col("claim_id")).withColumn(
        "transaction_reference", F.lit(None).cast("string"))
    passed = payment_reason(as_payments, invoices).where(F.col("pay_reason").isNull())
    return passed.select(payouts.columns)


def submit_claims(t: ClinicTables, requests: DataFrame, now) -> DataFrame:
    """Create numbered Submitted claims, each checked against invoice total and policy cap;
    refused requests carry the reason and no claim fields."""
    now_c = ts_lit(as_datetime(now))
    # Numbering reads the checked requests several times.
    checked = materialize(claim_terms(spread(materialize(requests), "invoice_id"), t.invoices, t.patient_insurance)
                          .withColumn("reason", claim_amount_reason(F.col("claim_amount"))))
    checked = spread(checked, "invoice_id")
    ok = checked.filter(F.col("reason").isNull())
    numbered = with_rank(ok.select("invoice_id"), "invoice_id").select(
        "invoice_id", (max_key(t.insurance_claims) + F.col("rank")).alias("claim_id"))
    rows = checked.join(numbered, "invoice_id", "left")
    made = F.col("claim_id").isNotNull()
    return rows.select(
        "invoice_id", "patient_insurance_id", F.col("claim_amount").cast("decimal(10,2)").alias("claim_amount"),
        "reason", "claim_id",
        F.when(made, number_with_date("CLM", now_c, F.col("claim_id"))).alias("claim_number"),
        F.when(made, F.lit("Submitted")).alias("status"),
        F.when(made, zero_money(10)).alias("approved_amount"),
        F.when(made, now_c).alias("submission_date"))


def coverage_edits(t: ClinicTables) -> DataFrame:
    """Edits that set each claim to its policy's covered share of the invoice total."""
    rows = claim_terms(t.insurance_claims.select(F.col("id").alias("claim_id"), "invoice_id",
                                                 "patient_insurance_id"),
                       t.invoices, t.patient_insurance)
    return rows.select("claim_id", F.round(F.col("total") * F.col("pct") / 100, 2)
                       .cast("decimal(10,2)").alias("claim_amount"))


def amend_claims(t: ClinicTables, edits: DataFrame, now) -> DataFrame:
    """Edit claim amounts: only Submitted claims may change, and the new amount must pass
    the invoice-total and policy-cap checks. Returns one outcome per edit."""
    claims = t.insurance_claims.select(F.col("id").alias("claim_id"), "invoice_id", "patient_insurance_id",
                                       "status", F.col("claim_amount").alias("old_amount"), "updated_at")
    rows = claim_terms(edits.select("claim_id", F.col("claim_amount").alias("new_amount"))
                       .join(claims, "claim_id", "left"), t.invoices, t.patient_insurance)
    reason = (F.when(F.col("status").isNull(), F.lit("Insurance claim not found"))
              .when(F.col("status") != "Submitted", F.lit("Only submitted claims can be edited"))
              .otherwise(claim_amount_reason(F.col("new_amount"))))
    ok = reason.isNull()
    return rows.select(
        "claim_id", "status", "old_amount", "new_amount", reason.alias("reason"), ok.alias("accepted"),
        F.when(ok, F.col("new_amount")).otherwise(F.col("old_amount")).alias("claim_amount"),
        F.when(ok, ts_lit(as_datetime(now))).otherwise(F.col("updated_at")).alias("updated_at"))


def resubmit_claims(t: ClinicTables, now, ids: DataFrame | None = None) -> DataFrame:
    """Rejected claims are resubmitted as new Submitted claims (same invoice, policy and
    amount); the originals become Cancelled. Other statuses and unknown ids fail."""
    now_c = ts_lit(as_datetime(now))
    req = (ids if ids is not None else t.insurance_claims.select("id")).select(
        F.col("id").alias("claim_id")).distinct()
    claims = t.insurance_claims.select(F.col("id").alias("claim_id"), F.col("status").alias("original_status"),
                                       F.lit(True).alias("_found"))
    rows = req.join(claims, "claim_id", "left")
    message = (F.when(F.col("_found").isNull(), F.lit("Insurance claim not found"))
               .when(F.col("original_status") != "Rejected", F.lit("Only rejected claims can be resubmitted"))
               .when(F.col("original_status").isNull(), F.lit("Only rejected claims can be resubmitted")))
    rows = rows.withColumn("_fail", message)
    numbered = with_rank(rows.filter(F.col("_fail").isNull()).select("claim_id"), "claim_id").select(
        "claim_id", (max_key(t.insurance_claims) + F.col("rank")).alias("new_claim_id"))
    out = rows.join(numbered, "claim_id", "left")
    ok = F.col("_fail").isNull()
    return out.select(
        "claim_id", ok.alias("success"),
        F.coalesce("_fail", F.lit("Claim resubmitted successfully")).alias("message"),
        "original_status", "new_claim_id",
        F.when(ok, number_with_date("CLM", now_c, F.col("new_claim_id"))).alias("new_claim_number"))


# -- next states of the claims table ---------------------------------------------------------

def apply_decisions(claims: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Claims after the decisions that ``process_claims`` accepted."""
    return overwrite_fields(claims, outcomes.where("reason_refused IS NULL").select(
        F.col("claim_id").alias("id"), "status", "approved_amount", "rejection_reason", "response_date",
        ts_lit(as_datetime(now)).alias("updated_at")))


def apply_amendments(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Claims with the amounts that ``amend_claims`` accepted."""
    return overwrite_fields(claims, outcomes.where("accepted").select(F.col("claim_id").alias("id"), "claim_amount", "updated_at"))


def apply_submissions(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Claims with those that ``submit_claims`` made."""
    made = outcomes.where("claim_id IS NOT NULL").withColumns(
        {"id": F.col("claim_id"), "created_at": F.col("submission_date"), "updated_at": F.col("submission_date")})
    return claims.unionByName(claim_rows(made))


def apply_resubmissions(claims: DataFrame, outcomes: DataFrame, now) -> DataFrame:
    """Claims after ``resubmit_claims``: originals cancelled, and a new Submitted claim for each."""
    done, now_c = outcomes.where("success"), ts_lit(as_datetime(now))
    cancelled = done.select(F.col("claim_id").alias("id"), F.lit("Cancelled").alias("status"), now_c.alias("updated_at"))
    same = claims.select(F.col("id").alias("claim_id"), "invoice_id", "patient_insurance_id", "claim_amount")
    again = done.join(same, "claim_id").withColumns({
        "id": F.col("new_claim_id"), "claim_number": F.col("new_claim_number"), "status": F.lit("Submitted"),
        "approved_amount": zero_money(10), "submission_date": now_c, "created_at": now_c, "updated_at": now_c})
    return overwrite_fields(claims, cancelled).unionByName(claim_rows(again))


def claim_rows(rows: DataFrame) -> DataFrame:
    """``rows`` in the columns of the claims table; missing ones are null."""
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS["insurance_claims"].fields))
