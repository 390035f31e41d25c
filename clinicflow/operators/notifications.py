"""Notification jobs: reminders and notices into the outbox, the outbox listing, due rows
and delivery outcomes.

Queue jobs are idempotent: a notice is added only when the outbox holds none
of its kind for the same row (an anti join on type, related table and id), so
a second run after appending adds nothing. The change-feed notices are pure
row-wise functions of one change, which lets the streaming jobs reuse them
unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime, full_name, ts_lit, whole_days
from clinicflow.operators.merge import distinct_changes
from clinicflow.schema import CHANGE_IMAGES
from clinicflow.sources.tables import ClinicTables

REMINDER_TITLE = "Appointment Reminder"
OVERDUE_TITLE = "Overdue Invoice Notice"
SENT_TITLE = "New Invoice Available"
EXPIRING_TITLE = "Insurance Policy Expiring Soon"
SENT_MESSAGE = "A new invoice has been generated for your recent appointment. Please review and make payment."

OUTBOX_COLUMNS = ["type", "recipient_id", "recipient_type", "title", "message", "related_table", "related_id",
                  "status", "scheduled_for"]


def reminder_message(when: Column) -> Column:
    return F.concat(F.lit("You have an appointment scheduled for "), F.date_format(when, "yyyy-MM-dd HH:mm"),
                    F.lit(". Please arrive 15 minutes early."))


def overdue_message(days: Column) -> Column:
    return F.concat(F.lit("Your invoice has been outstanding for "), days.cast("string"),
                    F.lit(" days. Please make payment immediately."))


def expiring_message(days: Column) -> Column:
    return F.concat(F.lit("Your insurance policy expires in "), days.cast("string"),
                    F.lit(" days. Please renew your coverage."))


def _already_sent(notifications: DataFrame, kind: str, table: str) -> DataFrame:
    return (notifications.filter((F.col("type") == kind) & (F.col("related_table") == table))
            .select(F.col("related_id").alias("_rid")).filter(F.col("_rid").isNotNull()).distinct())


def appointment_reminders(t: ClinicTables, now) -> DataFrame:
    """A pending reminder for each Scheduled visit in ``[now + 23h, now + 25h]`` without one."""
    now = as_datetime(now)
    visits = t.appointments.filter(
        (F.col("status") == "Scheduled")
        & F.col("appointment_datetime").between(ts_lit(now + dt.timedelta(hours=23)),
                                                ts_lit(now + dt.timedelta(hours=25))))
    sent = _already_sent(t.notifications, "appointment_reminder", "appointments")
    todo = visits.join(sent, visits.id == sent._rid, "left_anti")
    return todo.select(
        F.lit("appointment_reminder").alias("type"), F.col("patient_id").alias("recipient_id"),
        F.lit("patient").alias("recipient_type"), F.lit(REMINDER_TITLE).alias("title"),
        reminder_message(F.col("appointment_datetime")).alias("message"),
        F.lit("appointments").alias("related_table"), F.col("id").alias("related_id"),
        F.lit("pending").alias("status"),
        F.timestamp_add("HOUR", F.lit(-24), F.col("appointment_datetime")).alias("scheduled_for"))


def overdue_notices(t: ClinicTables, now, days: int = 30) -> DataFrame:
    """A pending overdue notice for each Sent invoice created strictly before ``now - days``
    that has none yet; the text holds its age in whole days."""
    now = as_datetime(now)
    inv = t.invoices.filter((F.col("status") == "Sent")
                            & (F.col("created_at") < ts_lit(now - dt.timedelta(days=days))))
    sent = _already_sent(t.notifications, "invoice_overdue", "invoices")
    todo = inv.join(sent, inv.id == sent._rid, "left_anti")
    return todo.select(
        F.lit("invoice_overdue").alias("type"), F.col("patient_id").alias("recipient_id"),
        F.lit("patient").alias("recipient_type"), F.lit(OVERDUE_TITLE).alias("title"),
        overdue_message(whole_days("created_at", ts_lit(now))).alias("message"),
        F.lit("invoices").alias("related_table"), F.col("id").alias("related_id"),
        F.lit("pending").alias("status"), F.lit(None).cast("timestamp_ntz").alias("scheduled_for"))


def table_writes(changes: DataFrame, table: str) -> DataFrame:
    """INSERT and UPDATE changes of one table with parsed ``old`` and ``new`` images (row-wise)."""
    schema = CHANGE_IMAGES[table]
    writes = changes.filter((F.col("table_name") == table) & F.col("op").isin("INSERT", "UPDATE"))
    # Images are parsed once per change: they come out of a one-row generator, so the
    # filters that follow are not rewritten into one parse per referenced field.
    parsed = F.struct(F.from_json("new_values", schema).alias("new"), F.from_json("old_values", schema).alias("old"))
    return writes.select("*", F.inline(F.array(parsed)))


def invoice_notices_from(changes: DataFrame) -> DataFrame:
    """Invoice writes: entering Sent emits ``invoice_sent``; a write leaving an invoice Sent
    at 30 or more whole days emits ``invoice_overdue`` (overdue = true)."""
    w = table_writes(changes, "invoices")
    new_status, old_status = F.col("new.status"), F.col("old.status")
    days_old = whole_days(F.col("new.created_at"), F.col("at"))
    base = {"recipient_id": F.col("new.patient_id"), "related_id": F.col("record_id")}
    sent = F.when((new_status == "Sent") & (old_status.isNull() | (old_status != "Sent")), F.struct(
        F.lit("invoice_sent").alias("type"), F.lit(SENT_TITLE).alias("title"),
        F.lit(SENT_MESSAGE).alias("message"), F.lit(False).alias("overdue")))
    overdue = F.when((new_status == "Sent") & (days_old >= 30), F.struct(
        F.lit("invoice_overdue").alias("type"), F.lit(OVERDUE_TITLE).alias("title"),
        overdue_message(days_old).alias("message"), F.lit(True).alias("overdue")))
    rows = w.select("seq", base["recipient_id"].alias("recipient_id"), base["related_id"].alias("related_id"),
                    F.explode(F.array_compact(F.array(sent, overdue))).alias("n"))
    return rows.select("seq", F.col("n.type").alias("type"), "recipient_id",
                       F.lit("patient").alias("recipient_type"), F.col("n.title").alias("title"),
                       F.col("n.message").alias("message"), F.lit("invoices").alias("related_table"),
                       "related_id", F.col("n.overdue").alias("overdue"))


def booking_reminders_from(changes: DataFrame) -> DataFrame:
    """Appointment writes entering Scheduled emit a reminder when the hours to the visit,
    rounded half away from zero, are 1 to 24."""
    w = table_writes(changes, "appointments")
    when = F.col("new.appointment_datetime")
    micros = F.timestamp_diff("MICROSECOND", F.col("at"), when)
    hours = F.round(micros.cast("decimal(38,6)") / F.lit(3_600_000_000), 0)
    entering = (F.col("new.status") == "Scheduled") & (
        F.col("old.status").isNull() | (F.col("old.status") != "Scheduled"))
    hit = w.filter(entering & hours.between(1, 24))
    return hit.select(
        "seq", F.lit("appointment_reminder").alias("type"), F.col("new.patient_id").alias("recipient_id"),
        F.lit("patient").alias("recipient_type"), F.lit(REMINDER_TITLE).alias("title"),
        reminder_message(when).alias("message"), F.lit("appointments").alias("related_table"),
        F.col("record_id").alias("related_id"),
        F.timestamp_add("HOUR", F.lit(-24), when).alias("scheduled_for"))


def policy_notices_from(changes: DataFrame) -> DataFrame:
    """Policy writes with 1 to 30 days left (expiry date minus the write's date) emit a warning."""
    w = table_writes(changes, "patient_insurance")
    days = F.datediff(F.col("new.expiration_date").try_cast("date"), F.to_date("at"))
    return w.filter(days.between(1, 30)).select(
        "seq", F.lit("insurance_expiring").alias("type"), F.col("new.patient_id").alias("recipient_id"),
        F.lit("patient").alias("recipient_type"), F.lit(EXPIRING_TITLE).alias("title"),
        expiring_message(days).alias("message"), F.lit("patient_insurance").alias("related_table"),
        F.col("record_id").alias("related_id"))


def invoice_change_notices(t: ClinicTables) -> DataFrame:
    return invoice_notices_from(distinct_changes(t.row_changes.where(F.col("table_name") == "invoices")))


def booking_reminders(t: ClinicTables) -> DataFrame:
    return booking_reminders_from(distinct_changes(t.row_changes.where(F.col("table_name") == "appointments")))


def policy_expiry_notices(t: ClinicTables) -> DataFrame:
    return policy_notices_from(distinct_changes(t.row_changes.where(F.col("table_name") == "patient_insurance")))


NOTICE_COLUMNS = ["seq", "type", "recipient_id", "recipient_type", "title", "message", "related_table",
                  "related_id", "scheduled_for"]


def change_notices_from(changes: DataFrame, with_overdue: bool = False) -> DataFrame:
    """Union of invoice, booking and policy notices of a change feed (row-wise); with
    ``with_overdue`` an ``overdue`` column marks notices that flip an invoice to Overdue."""
    no_time = F.lit(None).cast("timestamp_ntz").alias("scheduled_for")
    flag = [F.col("overdue")] if with_overdue else []
    no_flag = [F.lit(False).alias("overdue")] if with_overdue else []
    inv = invoice_notices_from(changes).select(*NOTICE_COLUMNS[:-1], no_time, *flag)
    pol = policy_notices_from(changes).select(*NOTICE_COLUMNS[:-1], no_time, *no_flag)
    return booking_reminders_from(changes).select(*NOTICE_COLUMNS, *no_flag).unionByName(inv).unionByName(pol)


LISTING_COLUMNS = ["id", "type", "recipient_id", "recipient_type", "title", "message", "related_table",
                   "related_id", "status", "scheduled_for", "sent_at", "created_at"]


def notification_listing(t: ClinicTables, id=None, recipient_type=None, status=None, type=None,
                         start=None, end=None) -> DataFrame:
    """Outbox rows with the recipient's display name, newest first.

    Patients show their full name and staff their username; other recipient
    types show 'Unknown'; an id with no matching row gives null.
    """
    n = t.notifications.select(*LISTING_COLUMNS)
    for col, value in (("id", id), ("recipient_type", recipient_type), ("status", status), ("type", type)):
        if value is not None:
            n = n.filter(F.col(col) == F.lit(value))
    if start is not None:
        n = n.filter(F.col("created_at") >= ts_lit(as_datetime(start)))
    if end is not None:
        n = n.filter(F.col("created_at") <= ts_lit(as_datetime(end)))
    people = t.patients.select(F.col("id").alias("_pid"), full_name("first_name", "last_name").alias("_pname"),
                               F.lit(True).alias("_pfound"))
    staff = t.medical_staff.select(F.col("id").alias("_sid"), F.col("username").alias("_sname"),
                                   F.lit(True).alias("_sfound"))
    rows = (n.join(people, (F.col("recipient_type") == "patient") & (F.col("recipient_id") == F.col("_pid")), "left")
            .join(staff, (F.col("recipient_type") == "staff") & (F.col("recipient_id") == F.col("_sid")), "left"))
    kind = F.col("recipient_type")
    name = (F.when(kind == "patient", F.col("_pname"))
            .when(kind == "staff", F.col("_sname"))
            .otherwise(F.lit("Unknown")))
    return (rows.select(*LISTING_COLUMNS, name.alias("recipient_name"))
            .orderBy(F.col("created_at").desc(), "id"))


def due_notifications(t: ClinicTables, now, recipient_id=None, recipient_type=None) -> DataFrame:
    """Pending outbox rows due at ``now`` (no schedule or scheduled at or before it), oldest first."""
    rows = notification_listing(t, recipient_type=recipient_type, status="pending")
    if recipient_id is not None:
        rows = rows.filter(F.col("recipient_id") == F.lit(recipient_id))
    due = F.col("scheduled_for").isNull() | (F.col("scheduled_for") <= ts_lit(as_datetime(now)))
    return (rows.filter(due).drop("status", "sent_at").orderBy("created_at", "id"))


def delivery_results(t: ClinicTables, now) -> DataFrame:
    """Delivery outcomes for the rows due at ``now``: even ids were delivered, odd ids failed."""
    return due_notifications(t, now).select(
        "id", F.when(F.col("id") % 2 == 0, F.lit("sent")).otherwise(F.lit("failed")).alias("status"))


def record_deliveries(t: ClinicTables, results: DataFrame, now) -> DataFrame:
    """Apply delivery outcomes: set the status; stamp ``sent_at`` only on 'sent'.
    Results naming a missing notification are dropped."""
    stored = t.notifications.select("id", F.col("sent_at").alias("_sent_at"))
    rows = results.select("id", "status").join(stored, "id")
    return rows.select("id", "status",
                       F.when(F.col("status") == "sent", ts_lit(as_datetime(now)))
                       .otherwise(F.col("_sent_at")).alias("sent_at"))


def apply_deliveries(notifications: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The outbox with delivery outcomes applied."""
    o = outcomes.select("id", F.col("status").alias("_status"), F.col("sent_at").alias("_sent"),
                        F.lit(True).alias("_hit"))
    rows = notifications.join(o, "id", "left")
    return rows.select(*[F.when(F.col("_hit"), F.col("_status")).otherwise(F.col("status")).alias("status")
                         if c == "status" else
                         F.when(F.col("_hit"), F.col("_sent")).otherwise(F.col("sent_at")).alias("sent_at")
                         if c == "sent_at" else F.col(c) for c in notifications.columns])
