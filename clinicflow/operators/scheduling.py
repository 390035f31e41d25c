"""Time-range operators: free slots, booking conflicts and payment receipts.

Spark has no range-join optimisation, so every range condition here rides on
an equi key. Conflicts per doctor are counted with a RANGE window frame, but
the window is partitioned by (doctor, day) rather than by doctor alone: a
doctor who holds a large share of all visits is spread over many tasks. Visits
within the frame radius of a day boundary are copied into the neighbouring
day as context rows, so counts across midnight stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import (
    MICROS_PER_SECOND, as_datetime, epoch_micros, full_name, number_with_date, ts_lit, weekday0)
from clinicflow.operators.listings import staff_usernames
from clinicflow.schema import NOT_LIVE
from clinicflow.sources.tables import ClinicTables

MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
WINDOW_MINUTES = 30


def live_visit(status: Column) -> Column:
    """A visit that still occupies its doctor: status set and not exactly Cancelled or No Show."""
    return status.isNotNull() & ~status.isin(*NOT_LIVE)


def count_in_range(df: DataFrame, key: str, t_col: str, lower: int, upper: int, out: str,
                   counted: Column | None = None) -> DataFrame:
    """For each row, count rows of the same ``key`` whose ``t_col`` lies in
    ``[t + lower, t + upper]`` (microseconds, inclusive, the row itself included).

    ``counted`` marks which rows count (default: all). The window runs per
    (key, day); rows within ``max(|lower|, |upper|)`` of a day boundary are
    also placed in the neighbouring day as context rows, which count but are
    not returned. Radii must be shorter than a day.
    """
    radius = max(abs(lower), abs(upper))
    def day(shift: int) -> Column:
        return F.floor((F.col("_t") + shift) / F.lit(MICROS_PER_DAY)).cast("bigint")

    rows = (df.withColumn("_t", F.col(t_col))
            .withColumn("_w", (counted if counted is not None else F.lit(True)).cast("int"))
            .withColumn("_day", F.explode(F.array_distinct(F.array(day(0), day(-radius), day(radius)))))
            .withColumn("_own", F.col("_day") == day(0)))
    w = Window.partitionBy(key, "_day").orderBy("_t").rangeBetween(lower, upper)
    return (rows.withColumn(out, F.coalesce(F.sum("_w").over(w), F.lit(0)).cast("bigint"))
            .filter(F.col("_own")).drop("_t", "_w", "_day", "_own"))


def appointment_conflicts(t: ClinicTables) -> DataFrame:
    """For each live visit, the number of other live visits of the same doctor within
    30 minutes either side (inclusive, any branch, across midnight)."""
    radius = WINDOW_MINUTES * 60 * MICROS_PER_SECOND
    live = (t.appointments.filter(live_visit(F.col("status")) & F.col("doctor_id").isNotNull()
                                  & F.col("appointment_datetime").isNotNull())
            .select("id", "doctor_id", "appointment_datetime")
            .withColumn("_m", epoch_micros("appointment_datetime")))
    counted = count_in_range(live, "doctor_id", "_m", -radius, radius, "_n")
    return counted.select("id", "doctor_id", "appointment_datetime",
                          (F.col("_n") - 1).alias("conflicts"))


def _slot_candidates(open_min: Column, close_sec: Column) -> Column:
    """Half-hour starts from ``open`` (HH:MM) that begin before ``close``.

    The first hour keeps the opening minute (08:15, 08:45); from the next full
    hour on the grid is :00 and :30.
    """
    first = F.array(open_min, F.when(open_min % 60 < 30, open_min + 30))
    grid_start = F.when(open_min % 60 == 0, open_min).otherwise((F.floor(open_min / 60) + 1) * 60)
    grid = F.filter(F.array(*[F.lit(m) for m in range(0, 24 * 60, 30)]), lambda m: m >= grid_start)
    every = F.array_distinct(F.concat(F.array_compact(first), grid))
    return F.filter(every, lambda m: (m * 60) < close_sec)


def slot_requests(t: ClinicTables, now) -> DataFrame:
    """Distinct (doctor, branch, date) of visits at or after ``now``."""
    return (t.appointments.filter(F.col("appointment_datetime") >= ts_lit(as_datetime(now)))
            .select("doctor_id", "branch_id", F.to_date("appointment_datetime").alias("date"))
            .distinct())


def available_slots(t: ClinicTables, requests: DataFrame) -> DataFrame:
    """Free 30-minute slots per (doctor_id, branch_id, date) request.

    Candidates follow the branch's hours for that weekday (none when closed or
    the branch is missing). A candidate is removed when a live visit of the
    doctor that day, at any branch, starts (HH:MM) strictly less than 30
    minutes from it. The removal is an anti join on (doctor, date, half-hour
    bucket), each visit being offered to its own and both neighbouring
    buckets, so no candidate is compared with the doctor's whole day.
    """
    hours = (t.branches.select(F.col("id").alias("branch_id"), F.explode("hours").alias("h"))
             .select("branch_id", F.col("h.day_of_week").alias("dow"),
                     F.col("h.open_time").alias("open_time"), F.col("h.close_time").alias("close_time")))
    req = requests.select("doctor_id", "branch_id", "date").withColumn("dow", weekday0(F.col("date")))
    cands = (req.join(hours, ["branch_id", "dow"])
             .select("doctor_id", "branch_id", "date",
                     F.explode(_slot_candidates(F.floor(F.col("open_time") / 60).cast("int"),
                                                F.col("close_time"))).alias("m"))
             .distinct()
             .withColumn("bucket", F.floor(F.col("m") / 30)))
    dt = F.col("appointment_datetime")
    busy = (t.appointments.filter(live_visit(F.col("status")) & dt.isNotNull())
            .select("doctor_id", F.to_date(dt).alias("date"),
                    (F.hour(dt) * 60 + F.minute(dt)).alias("v"))
            .withColumn("vb", F.floor(F.col("v") / 30))
            .select("doctor_id", "date", "v",
                    F.explode(F.array(F.col("vb") - 1, F.col("vb"), F.col("vb") + 1)).alias("bucket")))
    clash = (cands["doctor_id"] == busy["doctor_id"]) & (cands["date"] == busy["date"]) \
        & (cands["bucket"] == busy["bucket"]) & (F.abs(cands["m"] - busy["v"]) < 30)
    free = cands.join(busy, clash, "left_anti")
    slot = F.timestamp_add("MINUTE", F.col("m"), F.col("date").cast("timestamp_ntz"))
    return (free.select("doctor_id", "branch_id", "date", slot.alias("slot"))
            .orderBy("doctor_id", "branch_id", "slot"))


def running_paid(pays: DataFrame) -> DataFrame:
    """Add ``cumulative_paid``: the invoice's payments dated at or before each one (equal
    times together; undated payments only among themselves).

    Two levels, so one invoice with a huge number of payments is not sorted in a
    single task: per (invoice, day) totals get a prefix over days (one row per
    day), and each day adds its own running sum.
    """
    day = F.coalesce(F.to_date("payment_date"), F.lit("1970-01-01").cast("date"))
    keyed = pays.withColumn("_undated", F.col("payment_date").isNull()).withColumn("_day", day)
    days = keyed.groupBy("invoice_id", "_undated", "_day").agg(F.sum("amount").alias("_day_sum"))
    before = days.select(
        "invoice_id", "_undated", "_day",
        F.coalesce(F.sum("_day_sum").over(Window.partitionBy("invoice_id", "_undated").orderBy("_day")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("invoice_id", "_undated", "_day").orderBy("payment_date")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (keyed.withColumn("_in_day", F.sum("amount").over(within))
            .join(before, ["invoice_id", "_undated", "_day"])
            .withColumn("cumulative_paid", (F.col("_before") + F.col("_in_day")).cast("decimal(20,2)"))
            .drop("_undated", "_day", "_in_day", "_before"))


def payment_receipts(t: ClinicTables, payment_id=None) -> DataFrame:
    """A receipt per payment whose invoice exists.

    ``cumulative_paid`` sums the invoice's payments dated at or before this
    one (equal times count together; undated payments only among
    themselves); ``previous_balance`` is what was paid before it and
    ``remaining_balance`` what is left of the invoice total, floored at 0.
    """
    pays = t.payments.select("id", "invoice_id", "amount", "payment_date", "processed_by")
    invoices = t.invoices.select(F.col("id").alias("invoice_id"), "invoice_number", "total_amount",
                                 "patient_id")
    rows = running_paid(pays.join(invoices, "invoice_id"))
    if payment_id is not None:
        rows = rows.filter(F.col("id") == F.lit(payment_id))
    people = t.patients.select(F.col("id").alias("patient_id"),
                               full_name("first_name", "last_name").alias("patient_name"))
    users = staff_usernames(t).select(F.col("user_id").alias("processed_by"), "username")
    remaining = F.greatest(F.col("total_amount") - F.col("cumulative_paid"), F.lit(0))
    return (rows.join(people, "patient_id", "left").join(users, "processed_by", "left")
            .select(F.col("id").alias("payment_id"),
                    number_with_date("REC", F.col("payment_date"), F.col("id")).alias("receipt_number"),
                    "invoice_id", "invoice_number", "patient_name", "total_amount", "cumulative_paid",
                    (F.col("cumulative_paid") - F.col("amount")).cast("decimal(21,2)").alias("previous_balance"),
                    F.col("amount").alias("amount_paid"),
                    remaining.cast("decimal(21,2)").alias("remaining_balance"),
                    F.coalesce("username", F.lit("System")).alias("processed_by_name"))
            .orderBy("payment_id"))
