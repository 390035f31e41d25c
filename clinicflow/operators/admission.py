"""Order-dependent admission of booking requests and payments.

A request's fate depends on which earlier requests were accepted, so no
window function expresses it (a running sum would count refused payments).
Both operators do every order-free check set-based first and then fold the
remaining decision over small groups with the ``aggregate`` higher-order
function, in arrival (id) order, inside the JVM. Both can go on from what was
accepted before, so streams admit each micro-batch with them.

* payments: everything up to an invoice's first would-be overpayment is
  decided from a running total (no fold); only the rest is folded per invoice;
* bookings fold per doctor and day, over the first request of each start time
  only. A visit near midnight that depends on the neighbouring day waits for the
  next round, so no task ever holds more than a day, however long visits chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import epoch_micros
from clinicflow.operators.scheduling import MICROS_PER_DAY, WINDOW_MINUTES
from clinicflow.operators.validation import eligibility_reason, opening_hours_reason, payment_reason
from clinicflow.schema import NOT_LIVE
from clinicflow.sources.snapshot import materialize
from clinicflow.sources.tables import ClinicTables

RADIUS = WINDOW_MINUTES * 60 * 1_000_000

PAYMENT_OUTCOME = "array<struct<id:bigint,accepted:boolean,reason:string,accepted_total:decimal(20,2)>>"


def admit_payments(t: ClinicTables, payments: DataFrame | None = None) -> DataFrame:
    """``id, invoice_id, accepted, reason, accepted_total`` of each payment; see ``decide_payments``."""
    return decide_payments(t, payments).drop("total")


def decide_payments(t: ClinicTables, payments: DataFrame | None = None, accepted_before: DataFrame | None = None) -> DataFrame:
    """Admit payments in id order per invoice.

    A payment first needs ``check_payments`` to pass; then it is refused as
    'overpayment' when the invoice's accepted sum plus its amount would
    exceed the invoice total. Refused payments never count. Each row carries
    the invoice's accepted sum after its own decision.

    Up to an invoice's first would-be overpayment every valid payment is
    accepted, so that prefix is decided set-based from a running total
    (computed per id block, then offset, so a huge invoice is not sorted in
    one task). Only payments from the first overflow on are folded in order.

    ``accepted_before`` holds the ``accepted_total`` of invoices (``invoice_id``) that earlier payments
    were accepted for. Besides the decision, each row has its invoice's ``total``.
    """
    pays = (payments if payments is not None else t.payments).select(
        "id", "invoice_id", "amount", "payment_method", "transaction_reference")
    checked = (payment_reason(pays, t.invoices)
               .withColumn("_v", F.when(F.col("pay_reason").isNull(), F.col("amount")).otherwise(F.lit(0)))
               .withColumn("_b", F.shiftright("id", 16)))
    blocks = checked.groupBy("invoice_id", "_b").agg(F.sum("_v").alias("_bs"))
    before = blocks.select("invoice_id", "_b", F.coalesce(F.sum("_bs").over(
        Window.partitionBy("invoice_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_bb"))
    if accepted_before is not None:
        before = (before.join(accepted_before.select("invoice_id", "accepted_total"), "invoice_id", "left")
                  .withColumn("_bb", F.col("_bb") + F.coalesce("accepted_total", F.lit(0))))
    within = F.sum("_v").over(Window.partitionBy("invoice_id", "_b").orderBy("id")
                              .rowsBetween(Window.unboundedPreceding, 0))
    before = before.select(F.col("invoice_id").alias("_invoice"), F.col("_b").alias("_block"), "_bb")
    # Null-safe, so that a payment without an invoice still gets its verdict.
    run = (checked.withColumn("_in", within)
           .join(before, F.col("invoice_id").eqNullSafe(F.col("_invoice")) & F.col("_b").eqNullSafe(F.col("_block")))
           .drop("_invoice", "_block")
           .withColumn("_run", (F.col("_bb") + F.col("_in")).cast("decimal(20,2)")))
    overflow = (run.filter(F.col("pay_reason").isNull() & (F.col("_run") > F.col("total")))
                .groupBy("invoice_id").agg(F.min_by(F.struct(F.col("id").alias("id"),
                                                             (F.col("_run") - F.col("amount")).alias("start")),
                                                    "id").alias("_o"))
                .select("invoice_id", F.col("_o.id").alias("_first"),
                        F.col("_o.start").cast("decimal(20,2)").alias("_start")))
    rows = run.join(overflow, "invoice_id", "left")
    in_tail = F.col("_first").isNotNull() & (F.col("id") >= F.col("_first"))
    head = rows.filter(~in_tail).select(
        "id", "invoice_id", F.col("pay_reason").isNull().alias("accepted"), F.col("pay_reason").alias("reason"),
        F.col("_run").alias("accepted_total"), "total")
    tail = _fold_payments(rows.filter(in_tail))
    return head.unionByName(tail)


def _fold_payments(rows: DataFrame) -> DataFrame:
    """Sequential admission of each invoice's remaining payments, starting from ``_start``."""
    grouped = rows.groupBy("invoice_id").agg(
        F.max("total").alias("total"), F.max("_start").alias("_start"),
        F.sort_array(F.collect_list(F.struct("id", "amount", F.col("pay_reason").alias("reason"))))
        .alias("reqs"))
    init = F.struct(F.col("_start").alias("sum"), F.array().cast(PAYMENT_OUTCOME).alias("out"))

    def step(acc, x):
        fits = x["reason"].isNull() & ((acc["sum"] + x["amount"]) <= F.col("total"))
        fits = F.coalesce(fits, F.lit(False))
        total = F.when(fits, acc["sum"] + x["amount"]).otherwise(acc["sum"]).cast("decimal(20,2)")
        reason = F.when(x["reason"].isNotNull(), x["reason"]).when(~fits, F.lit("overpayment"))
        row = F.struct(x["id"].alias("id"), fits.alias("accepted"), reason.cast("string").alias("reason"),
                       total.alias("accepted_total"))
        return F.struct(total.alias("sum"), F.concat(acc["out"], F.array(row)).alias("out"))

    folded = grouped.select("invoice_id", "total", F.inline(F.aggregate("reqs", init, step)["out"]))
    return folded.select("id", "invoice_id", "accepted", "reason", "accepted_total", "total")


def booking_requests(t: ClinicTables, requests: DataFrame | None = None) -> DataFrame:
    """Booking requests with every order-free check done.

    Adds ``missing`` (a required field is null), ``live`` (status, defaulting
    to Scheduled, is not Cancelled or No Show), ``later_reason`` (opening
    hours, then patient eligibility) and ``_m`` (start in microseconds).
    """
    req = (requests if requests is not None else t.appointments).select(
        "id", "patient_id", "doctor_id", "branch_id", "appointment_datetime", "status", "type")
    req = opening_hours_reason(req, t.branches)
    req = eligibility_reason(req, t.patients)
    missing = (F.col("patient_id").isNull() | F.col("doctor_id").isNull() | F.col("branch_id").isNull()
               | F.col("appointment_datetime").isNull())
    return (req.withColumn("missing", missing)
            .withColumn("live", ~F.coalesce(F.col("status"), F.lit("Scheduled")).isin(*NOT_LIVE))
            .withColumn("later_reason", F.coalesce("hours_reason", "elig_reason"))
            .withColumn("_m", epoch_micros("appointment_datetime")))


def day_of(micros) -> F.Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def nearby_days(micros) -> F.Column:
    """The day of a start time, and the neighbouring one if midnight is within 30 minutes."""
    return F.array_distinct(F.array(*(day_of(micros + shift) for shift in (-RADIUS, 0, RADIUS))))


PLACES = "array<struct<id:bigint,_m:bigint,settled:boolean>>"


def settle_days(visits: DataFrame) -> DataFrame:
    """One round of decisions over ``doctor_id, id, _m, settled``, for each doctor's day on its own.

    Settled visits stay. Another one goes if a settled one with a smaller id lies within 30 minutes. It
    is settled unless its fate hangs on an undecided visit across midnight; then it waits, unsettled.
    """
    days = (visits.withColumn("_day", F.explode(nearby_days(F.col("_m")))).groupBy("doctor_id", "_day")
            .agg(F.sort_array(F.collect_list(F.struct("id", "_m", "settled"))).alias("visits")))

    def step(acc, x):
        def near(places):
            return F.exists(places, lambda p: F.abs(p["_m"] - x["_m"]) <= F.lit(RADIUS))

        goes = ~x["settled"] & near(acc["places"])
        waits = ~x["settled"] & ~goes & ((day_of(x["_m"]) != F.col("_day")) | near(acc["waiting"]))
        place = F.struct(x["id"].alias("id"), x["_m"].alias("_m"), (~waits).alias("settled"))
        return F.struct(
            F.when(goes | waits, acc["places"]).otherwise(F.concat(acc["places"], F.array(place))).alias("places"),
            F.when(waits, F.concat(acc["waiting"], F.array(place))).otherwise(acc["waiting"]).alias("waiting"))

    init = F.struct(F.array().cast(PLACES).alias("places"), F.array().cast(PLACES).alias("waiting"))
    decided = days.select("doctor_id", "_day", F.aggregate("visits", init, step, lambda acc: F.concat(acc["places"], acc["waiting"])).alias("v"))
    return decided.select("doctor_id", "_day", F.inline("v")).where(day_of(F.col("_m")) == F.col("_day")).drop("_day")


def blocking_visits(checked: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """``doctor_id, id, _m`` of the accepted live visits, those ``booked`` before included.

    Only requests that pass all other checks can block. Of those for one doctor and time only the first
    can be accepted, so the others are left out before anything is grouped. A day is decided in one
    round; only unbroken chains of visits across midnight need another round for each further day.
    """
    able = checked.where(~F.col("missing") & F.col("live") & F.col("later_reason").isNull())
    visits = able.groupBy("doctor_id", "_m").agg(F.min("id").alias("id")).withColumn("settled", F.lit(False))
    if booked is not None:
        visits = visits.unionByName(booked.select("doctor_id", "_m", "id").withColumn("settled", F.lit(True)))
    visits = materialize(settle_days(visits))
    while not visits.where(~F.col("settled")).isEmpty():
        visits = materialize(settle_days(visits))
    return visits.drop("settled")


def admit_appointments(t: ClinicTables, requests: DataFrame | None = None, booked: DataFrame | None = None) -> DataFrame:
    """Admit booking requests in id order.

    Reasons, first that applies: 'missing field'; 'conflict' with an earlier
    accepted live request of the same doctor within 30 minutes (inclusive; the
    request's own status is ignored); the opening-hours reason; the patient
    eligibility reason. Only accepted live requests block later ones.

    ``booked`` holds live visits admitted before (``doctor_id, id, appointment_datetime``), with smaller ids.
    """
    checked = booking_requests(t, requests)
    if booked is not None:
        booked = booked.withColumn("_m", epoch_micros("appointment_datetime"))
    slot = F.floor(F.col("_m") / F.lit(RADIUS))
    # Accepted visits lie over 30 minutes apart, so at most three meet in a slot and its neighbours.
    near = (blocking_visits(checked, booked)
            .select("doctor_id", F.explode(F.array(slot - 1, slot, slot + 1)).alias("_slot"), F.struct("id", "_m").alias("_v"))
            .groupBy("doctor_id", "_slot").agg(F.collect_list("_v").alias("_near")))
    # Requests without a time are spread over slots, so they don't meet in one task.
    rows = checked.withColumn("_slot", F.coalesce(slot, F.pmod("id", F.lit(4096)))).join(near, ["doctor_id", "_slot"], "left")
    blocked = F.exists("_near", lambda v: (v["id"] < F.col("id")) & (F.abs(v["_m"] - F.col("_m")) <= F.lit(RADIUS)))
    reason = (F.when(F.col("missing"), F.lit("missing field"))
              .when(blocked, F.lit("conflict"))
              .otherwise(F.col("later_reason")))
    return rows.select("id", reason.isNull().alias("accepted"), reason.alias("reason"))
