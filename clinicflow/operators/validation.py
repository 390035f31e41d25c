"""Row validators: schema rules, booking rules, claim, payment and treatment checks.

Validators never raise on a bad row. The per-rule listings return one row per
finding; ``check_constraints`` and the business checks return every input row
with a nullable ``reason`` (the first rule it breaks), so a load can split
accepted rows from quarantined ones in one pass.

Row-local rules (not null, enum domain, value checks) are plain column
expressions evaluated in the scan's code-generated stage. Only unique keys and
foreign keys need a shuffle: keys are aggregated first (partial aggregation
absorbs hot keys) and only broken values are joined back.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, date_lit, seconds_of_day, weekday0
from clinicflow.schema import (
    ENUMS, FOREIGN_KEYS, REFERENCE_METHODS, REQUIRED, SCHEMAS, UNIQUE_KEYS, VALIDATED_TABLES)
from clinicflow.sources.snapshot import workspace
from clinicflow.sources.tables import ClinicTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _findings(df: DataFrame, table: str, checks: list[tuple[str, Column]], label: str) -> DataFrame:
    """Explode ``(name, broken)`` checks into ``table_name, row_id, <label>`` rows."""
    flags = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                     F.explode(flags).alias(label))


# -- not null -------------------------------------------------------------------------------

def required_checks(table: str) -> list[tuple[str, Column]]:
    return [(col, F.col(col).isNull()) for col in REQUIRED.get(table, [])]


def check_required_fields(t: ClinicTables, tables=VALIDATED_TABLES) -> DataFrame:
    """One row per (table, row id, column) whose required column is null (empty text passes)."""
    parts = [_findings(t.table(n), n, required_checks(n), "column_name") for n in tables if n in REQUIRED]
    return _union(parts).distinct()


# -- enumerations ---------------------------------------------------------------------------

def enum_checks(table: str) -> list[tuple[str, Column]]:
    return [(col, F.col(col).isNotNull() & ~F.col(col).isin(*values))
            for col, values in ENUMS.get(table, {}).items()]


def check_enum_values(t: ClinicTables, tables=VALIDATED_TABLES) -> DataFrame:
    """One row per (table, row id, column) holding a value outside its declared list."""
    parts = []
    for n in tables:
        checks = ENUMS.get(n)
        if not checks:
            continue
        hits = F.array_compact(F.array(*[
            F.when(broken, F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value")))
            for col, broken in enum_checks(n)]))
        parts.append(t.table(n).select(F.lit(n).alias("table_name"), F.col("id").alias("row_id"),
                                       F.explode(hits).alias("h"))
                     .select("table_name", "row_id", "h.column_name", "h.value"))
    return _union(parts).distinct()


# -- value rules ----------------------------------------------------------------------------

def value_checks(table: str) -> list[tuple[str, Column]]:
    """``(rule, broken)`` per value check; a null value passes."""
    col = F.col
    if table == "treatments":
        return [("price", col("price") < 0)]
    if table == "treatment_records":
        product = col("quantity") * col("unit_price")
        return [("quantity", col("quantity") <= 0), ("unit_price", col("unit_price") < 0),
                ("total_price", col("quantity").isNotNull() & col("unit_price").isNotNull()
                 & col("total_price").isNotNull() & (col("total_price") != product))]
    if table == "invoices":
        return [("total_amount", col("total_amount") < 0)]
    if table == "payments":
        return [("amount", col("amount") <= 0)]
    if table == "insurance_claims":
        return [("claim_amount", col("claim_amount") < 0),
                ("approved_amount", col("approved_amount") < 0)]
    if table == "patients":
        return [("phone", F.char_length("phone") > 15)]
    if table == "branches":
        days = F.filter(F.transform("hours", lambda h: h["day_of_week"]), lambda d: d.isNotNull())
        bad_day = F.exists(days, lambda d: (d < 0) | (d > 6))
        repeated = F.size(F.array_distinct(days)) < F.size(days)
        return [("hours", F.coalesce(bad_day | repeated, F.lit(False)))]
    return []


def check_value_rules(t: ClinicTables, tables=VALIDATED_TABLES) -> DataFrame:
    """One row per (table, row id, rule) broken: negative money, non-positive quantities or
    payments, line totals that are not quantity x price, over-long phones, bad weekdays."""
    parts = [_findings(t.table(n), n, value_checks(n), "rule") for n in tables if value_checks(n)]
    return _union(parts).distinct()


# -- unique keys ----------------------------------------------------------------------------

def _unique_violations(df: DataFrame, table: str) -> list[tuple[str, DataFrame]]:
    """``(key_name, row ids)`` of rows that repeat a key value held by a lower id.

    Only key values held by more than one owner are joined back, so the
    join's build side is the (normally tiny) set of duplicated values.
    """
    out = [("id", df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id"))]
    for key, cols in UNIQUE_KEYS.get(table, {}).items():
        owner = "user_id" if key == "username" else "id"
        keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        repeated = (keyed.groupBy(*cols).agg(F.min(owner).alias("_first"), F.max(owner).alias("_last"))
                    .filter(F.col("_first") < F.col("_last")).drop("_last"))
        dup = (keyed.join(repeated, cols).filter(F.col(owner) > F.col("_first")).select("id").distinct())
        out.append((key, dup))
    return out


def check_unique_keys(t: ClinicTables, tables=VALIDATED_TABLES) -> DataFrame:
    """One row per (table, row id, key) repeating a unique value held by a lower-id row.

    Nulls never collide. For usernames, rows of one login account may share
    the name; the account with the lowest ``user_id`` owns it.
    """
    parts = []
    for n in tables:
        for key, ids in _unique_violations(t.table(n), n):
            parts.append(ids.select(F.lit(n).alias("table_name"), F.col("id").alias("row_id"),
                                    F.lit(key).alias("key_name")))
    return _union(parts)


# -- foreign keys ---------------------------------------------------------------------------

def _parent_keys(t: ClinicTables, parent: str, pcol: str) -> DataFrame:
    return t.table(parent).select(F.col(pcol).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()


def check_foreign_keys(t: ClinicTables, tables=VALIDATED_TABLES) -> DataFrame:
    """One row per (table, row id, column) whose reference names a missing parent (null passes)."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables:
            continue
        refs = t.table(child).select("id", F.col(col).alias("value")).filter(F.col("value").isNotNull())
        orphans = refs.join(_parent_keys(t, parent, pcol), refs.value == F.col("_pk"), "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                                    F.lit(col).alias("column_name"), "value"))
    return _union(parts).distinct()


# -- all schema rules -----------------------------------------------------------------------

def _text_key(cols: list[str]) -> Column:
    """A row's key value as text; null if any part is null."""
    value = F.col(cols[0]).cast("string") if len(cols) == 1 else F.to_json(F.struct(*cols))
    return F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]), value)


def _unique_keys(table: str) -> list[tuple[str, list[str], str]]:
    """``(key, columns, owner column)`` of a table's unique keys beside its id, in column order."""
    order = SCHEMAS[table].fieldNames()
    keys = sorted(UNIQUE_KEYS.get(table, {}).items(), key=lambda k: order.index(k[1][0]))
    return [(key, cols, "user_id" if key == "username" else "id") for key, cols in keys]


def _references(table: str) -> list[tuple[str, str, str]]:
    """``(column, parent table, parent column)`` of a table's foreign keys, in column order."""
    order = SCHEMAS[table].fieldNames()
    return sorted(((c, p, pc) for child, c, p, pc in FOREIGN_KEYS if child == table), key=lambda r: order.index(r[0]))


def broken_keys(t: ClinicTables, tables=VALIDATED_TABLES) -> DataFrame:
    """``key_name, value, first, repeated`` of all key values that break a unique or foreign key of ``tables``.

    ``first`` is the lowest owner of a value that has several owners or rows, and null for a value
    that is only referred to. Every table is read once: its rows give all their key values and
    references, tagged with the key's name, and a single grouping judges them. The result is stored.
    """
    parents = {(p, pc) for n in tables for _, p, pc in _references(n)}
    parts = []
    for n in sorted({*tables, *(p for p, _ in parents)}):
        owned = {f"{n}.id": (["id"], "id")} if n in tables else {}
        owned |= {f"{n}.{pc}": ([pc], pc) for p, pc in parents if p == n}
        if n in tables:
            owned |= {f"{n}.{key}": (cols, owner) for key, cols, owner in _unique_keys(n)}
        used = [(name, cols, F.col(owner)) for name, (cols, owner) in owned.items()]
        if n in tables:
            used += [(f"{p}.{pc}", [c], F.lit(None)) for c, p, pc in _references(n)]
        tagged = F.array(*(F.struct(F.lit(name).alias("key_name"), _text_key(cols).alias("value"),
                                    owner.cast("bigint").alias("owner")) for name, cols, owner in used))
        parts.append(t.table(n).select(F.inline(tagged)).where(F.col("value").isNotNull()))
    judged = _union(parts).groupBy("key_name", "value").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last"), F.count("owner").alias("rows"))
    repeated = F.col("key_name").endswith(".id") & (F.col("rows") > 1)
    broken = judged.where(F.col("first").isNull() | (F.col("first") < F.col("last")) | repeated)
    # As a file its size is known, so the usual few values are broadcast and many are not.
    folder = workspace(t.spark, "broken_keys", uuid.uuid4().hex)
    broken.select("key_name", "value", "first", repeated.alias("repeated")).write.parquet(folder)
    return t.spark.read.parquet(folder)


def constraint_reasons(t: ClinicTables, table: str, broken: DataFrame | None = None) -> DataFrame:
    """All columns of every row of ``table`` plus ``reason``: the first schema rule it breaks,
    in this order:
    required (``required:col``), enum (``enum:col``), value (``check:rule``), unique
    (``unique:key``), foreign key (``fk:col``); within a check, in column order.

    Repeated input rows are all returned; of rows sharing an id, one is the
    original and the others carry ``unique:id``. ``broken`` is the result of ``broken_keys``,
    for callers that check several tables.
    """
    if table not in VALIDATED_TABLES:
        raise ValueError(f"no schema rules for {table!r}")
    broken = broken_keys(t, [table]) if broken is None else broken
    rows, cols = t.table(table), SCHEMAS[table].fieldNames()
    values = sorted(value_checks(table), key=lambda x: cols.index(x[0]) if x[0] in cols else len(cols))
    reasons = [F.when(b, F.lit(f"{kind}:{name}")) for kind, checks in (
        ("required", required_checks(table)), ("enum", enum_checks(table)), ("check", values)) for name, b in checks]

    # Rows sharing an id: the first copy (by content hash) is the original. Only rows of
    # repeated ids are numbered, so the table is not shuffled by id as a whole.
    repeated_ids = broken.where((F.col("key_name") == f"{table}.id") & F.col("repeated")).select(F.col("value").cast("bigint").alias("id"))
    if not repeated_ids.isEmpty():
        copy = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64(*cols)))
        copies = rows.join(repeated_ids, "id", "left_semi").withColumn("_copy", copy)
        rows = rows.join(repeated_ids, "id", "left_anti").withColumn("_copy", F.lit(1)).unionByName(copies)
        reasons.append(F.when(F.col("_copy") > 1, F.lit("unique:id")))

    def with_broken(rows: DataFrame, key_name: str, key_cols: list[str], first: str) -> DataFrame:
        found = broken.where(F.col("key_name") == key_name).select(
            F.col("value").alias("_value"), F.struct("first").alias(first))
        return rows.join(found, _text_key(key_cols) == F.col("_value"), "left").drop("_value")

    for key, key_cols, owner in _unique_keys(table):
        rows = with_broken(rows, f"{table}.{key}", key_cols, f"_{key}")
        reasons.append(F.when(F.col(owner) > F.col(f"_{key}.first"), F.lit(f"unique:{key}")))
    for col, parent, parent_col in _references(table):
        rows = with_broken(rows, f"{parent}.{parent_col}", [col], f"_{col}")
        reasons.append(F.when(F.col(f"_{col}").isNotNull() & F.col(f"_{col}.first").isNull(), F.lit(f"fk:{col}")))
    return rows.select(*cols, F.coalesce(*reasons, F.lit(None)).cast("string").alias("reason"))


def check_constraints(t: ClinicTables, table: str, broken: DataFrame | None = None) -> DataFrame:
    """Every row of ``table`` with the first schema rule it breaks (see
    ``constraint_reasons``) and whether it is accepted."""
    return constraint_reasons(t, table, broken).select("id", "reason", F.col("reason").isNull().alias("accepted"))


def check_new_rows(t: ClinicTables, table: str, new: DataFrame) -> DataFrame:
    """``id, reason, accepted`` for rows about to be appended to ``table``, judged with the
    same rules and order as ``check_constraints``.

    Only the new rows are checked: stored rows are probed with semi joins on the
    new rows' key values, so an append never re-validates the whole table.
    """
    base = t.table(table)
    cols = [f.name for f in SCHEMAS[table].fields]
    value = sorted(value_checks(table), key=lambda x: cols.index(x[0]) if x[0] in cols else len(cols))
    local = ([(f"required:{c}", b) for c, b in required_checks(table)]
             + [(f"enum:{c}", b) for c, b in enum_checks(table)]
             + [(f"check:{n}", b) for n, b in value])
    local_reason = F.coalesce(*[F.when(b, F.lit(r)) for r, b in local]) if local else F.lit(None)
    rows = new.withColumn("_local", local_reason.cast("string"))
    later = []
    # A new row repeats a unique value when a stored row or a lower-id new row holds it.
    keys = [("id", ["id"], "id")] + [(k, c, "user_id" if k == "username" else "id")
                                     for k, c in UNIQUE_KEYS.get(table, {}).items()]
    keys.sort(key=lambda k: cols.index(k[1][0]))
    for rank, (key, kcols, owner) in enumerate(keys):
        keyed = new.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in kcols]))
        stored = base.join(keyed.select(*kcols).distinct(), kcols, "left_semi").select(
            *kcols, F.col(owner).alias("_o"))
        firsts = (stored.unionByName(keyed.select(*kcols, F.col(owner).alias("_o")))
                  .groupBy(*kcols).agg(F.min("_o").alias("_first"), F.count(F.lit(1)).alias("_n")))
        clash = keyed.join(firsts, kcols).filter(
            (F.col(owner) > F.col("_first")) | ((F.col("_n") > 1) & (F.col(owner) == F.col("_first"))
                                               & F.lit(key == "id")))
        later.append(clash.select("id", F.lit(f"unique:{key}").alias("_r"), F.lit(rank).alias("_rank")))
    fks = sorted([(c, p, pc) for ch, c, p, pc in FOREIGN_KEYS if ch == table], key=lambda x: cols.index(x[0]))
    for col, parent, pcol in fks:
        refs = new.select("id", F.col(col).alias("value")).filter(F.col("value").isNotNull())
        parents = (t.table(parent).select(F.col(pcol).alias("_pk"))
                   .join(refs.select(F.col("value").alias("_pk")).distinct(), "_pk", "left_semi"))
        orphans = refs.join(parents, refs.value == parents._pk, "left_anti")
        later.append(orphans.select("id", F.lit(f"fk:{col}").alias("_r"), F.lit(100 + len(later)).alias("_rank")))
    firsts = _union(later).groupBy("id").agg(F.min_by("_r", "_rank").alias("_later"))
    reason = F.coalesce(F.col("_local"), F.col("_later"))
    return rows.join(firsts, "id", "left").select("id", reason.alias("reason"), reason.isNull().alias("accepted"))


# -- booking rules --------------------------------------------------------------------------

def opening_hours_reason(visits: DataFrame, branches: DataFrame) -> DataFrame:
    """Adds ``hours_reason`` to visits (needs ``branch_id``, ``appointment_datetime``, ``type``).

    Emergency and Walk-in pass; a missing branch or weekday entry is
    'closed'; otherwise the time of day must satisfy open <= t < close.
    """
    hours = branches.select(F.col("id").alias("_bid"), F.col("hours").alias("_hours"))
    v = visits.join(hours, visits.branch_id == hours._bid, "left")
    dow = weekday0(F.col("appointment_datetime"))
    secs = seconds_of_day(F.col("appointment_datetime"))
    today = F.filter(F.coalesce(F.col("_hours"), F.array()), lambda h: h["day_of_week"] == dow)
    inside = F.exists(today, lambda h: (h["open_time"] <= secs) & (secs < h["close_time"]))
    reason = (F.when(F.col("type").isin("Emergency", "Walk-in"), F.lit(None))
              .when(F.col("_bid").isNull() | (F.size(today) == 0), F.lit("closed"))
              .when(~F.coalesce(inside, F.lit(False)), F.lit("outside hours")))
    return v.withColumn("hours_reason", reason.cast("string")).drop("_bid", "_hours")


def check_opening_hours(t: ClinicTables) -> DataFrame:
    """Flag visits booked while their branch is closed or outside its hours."""
    v = t.appointments.select("id", "branch_id", "appointment_datetime", "type")
    return (opening_hours_reason(v, t.branches)
            .select("id", "branch_id", "appointment_datetime", F.col("hours_reason").alias("reason")))


def eligibility_reason(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds ``elig_reason`` and ``missing_fields`` to visits (needs ``patient_id``)."""
    p = patients.select(F.col("id").alias("_pid"), F.col("is_active").alias("_active"),
                        F.col("first_name").alias("_first"), F.col("last_name").alias("_last"),
                        F.col("phone").alias("_phone"), F.col("date_of_birth").alias("_dob"),
                        F.col("address").alias("_address"))
    v = visits.join(p, visits.patient_id == p._pid, "left")

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    reason = (F.when(F.col("_pid").isNull(), F.lit("patient not found"))
              .when(F.col("_active") == F.lit(False), F.lit("patient inactive"))
              .when(blank("_first"), F.lit("first name required"))
              .when(blank("_last"), F.lit("last name required"))
              .when(blank("_phone"), F.lit("phone required"))
              .when(F.col("_dob").isNull(), F.lit("date of birth required")))
    missing = F.when(F.col("_pid").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(
            F.when(blank("_first"), F.lit("first_name")), F.when(blank("_last"), F.lit("last_name")),
            F.when(blank("_phone"), F.lit("phone")), F.when(F.col("_dob").isNull(), F.lit("date_of_birth")),
            F.when(F.col("_address").isNull(), F.lit("address")))))
    return (v.withColumn("elig_reason", reason.cast("string")).withColumn("missing_fields", missing)
            .drop("_pid", "_active", "_first", "_last", "_phone", "_dob", "_address"))


def check_patient_eligibility(t: ClinicTables) -> DataFrame:
    """Each visit's patient must exist, be active and have name, phone and birth date."""
    v = t.appointments.select("id", "patient_id")
    return (eligibility_reason(v, t.patients)
            .select("id", "patient_id", F.col("elig_reason").alias("reason"), "missing_fields"))


# -- policies, claims, payments -------------------------------------------------------------

def check_policy_expiry(t: ClinicTables, now) -> DataFrame:
    """Policies that expired before today are flagged and returned inactive."""
    expired = F.col("expiration_date") < date_lit(as_date(now))
    return t.patient_insurance.select(
        "id", "expiration_date", F.coalesce(expired, F.lit(False)).alias("expired"),
        F.when(expired, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(expired, F.lit("policy expired")).alias("reason"))


def claim_terms(claims: DataFrame, invoices: DataFrame, policies: DataFrame) -> DataFrame:
    """Adds the invoice ``total``, coverage ``pct`` and ``cap`` of each claim's policy."""
    inv = invoices.select(F.col("id").alias("_iid"), F.col("total_amount").alias("total"))
    pol = policies.select(F.col("id").alias("_pol"), F.col("coverage_details").alias("_terms"))
    rows = (claims.join(inv, claims.invoice_id == inv._iid, "left")
            .join(pol, claims.patient_insurance_id == pol._pol, "left"))
    pct = F.get_json_object("_terms", "$.coverage_percentage").try_cast("decimal(12,4)")
    cap = F.get_json_object("_terms", "$.max_claim").try_cast("decimal(20,2)")
    return (rows.withColumn("pct", F.coalesce(pct, F.lit(0).cast("decimal(12,4)")))
            .withColumn("cap", F.coalesce(cap, F.col("total").cast("decimal(20,2)")))
            .drop("_iid", "_pol", "_terms"))


def claim_amount_reason(amount: Column) -> Column:
    """Over the invoice total first, then over the policy cap (null total or cap passes)."""
    return (F.when(amount > F.col("total"), F.lit("claim exceeds invoice total"))
            .when(amount > F.col("cap"), F.lit("claim exceeds policy maximum")))


def covered_share(amount: Column) -> Column:
    return F.round(amount * F.col("pct") / F.lit(100), 2).cast("decimal(10,2)")


def check_claim_amounts(t: ClinicTables) -> DataFrame:
    """Check each claim against invoice total and policy cap; Approved claims that pass and have an
    approved amount of 0 get claim x coverage percentage, in cents (half up)."""
    rows = claim_terms(t.insurance_claims, t.invoices, t.patient_insurance)
    reason = claim_amount_reason(F.col("claim_amount"))
    fill = reason.isNull() & (F.col("status") == "Approved") & (F.col("approved_amount") == 0)
    return rows.select(
        "id", reason.alias("reason"),
        F.when(fill, covered_share(F.col("claim_amount"))).otherwise(F.col("approved_amount"))
        .alias("approved_amount"))


def payment_reason(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Adds ``pay_reason`` and the invoice ``total`` and ``inv_status`` to payments."""
    inv = invoices.select(F.col("id").alias("_iid"), F.col("total_amount").alias("total"),
                          F.col("status").alias("inv_status"))
    rows = payments.join(inv, payments.invoice_id == inv._iid, "left")
    ref = F.col("transaction_reference")
    reason = (F.when(F.col("_iid").isNull(), F.lit("invoice not found"))
              .when(F.col("inv_status") == "Cancelled", F.lit("invoice cancelled"))
              .when(F.col("amount") <= 0, F.lit("amount not positive"))
              .when(F.col("payment_method").isin(*REFERENCE_METHODS) & (ref.isNull() | (ref == "")),
                    F.lit("reference required")))
    return rows.withColumn("pay_reason", reason.cast("string")).drop("_iid")


def check_payments(t: ClinicTables) -> DataFrame:
    """Invoice exists and is not cancelled, amount positive, card and transfer payments carry
    a reference."""
    return (payment_reason(t.payments, t.invoices)
            .select("id", "invoice_id", F.col("pay_reason").alias("reason")))


def check_treatment_changes(t: ClinicTables) -> DataFrame:
    """Treatment lines as insert requests by ``recorded_by``: complete, on an open visit,
    by that visit's doctor, and the visit not invoiced yet."""
    r = t.treatment_records.select("id", "appointment_id", "treatment_id", "quantity", "unit_price",
                                   "recorded_by")
    visits = t.appointments.select(F.col("id").alias("_vid"), F.col("status").alias("_status"),
                                   F.col("doctor_id").alias("_doctor"))
    billed = (t.invoices.filter(F.col("appointment_id").isNotNull())
              .select(F.col("appointment_id").alias("_billed")).distinct())
    rows = (r.join(visits, r.appointment_id == visits._vid, "left")
            .join(billed, r.appointment_id == billed._billed, "left"))
    reason = (F.when(F.col("treatment_id").isNull() | F.col("quantity").isNull()
                     | F.col("unit_price").isNull(), F.lit("missing field"))
              .when(F.col("_vid").isNull(), F.lit("visit not found"))
              .when(~F.coalesce(F.col("_status").isin("In Progress", "Completed"), F.lit(False)),
                    F.lit("visit not open"))
              .when(~F.coalesce(F.col("recorded_by") == F.col("_doctor"), F.lit(False)),
                    F.lit("not the visit doctor"))
              .when(F.col("_billed").isNotNull(), F.lit("visit invoiced")))
    return rows.select("id", "appointment_id", reason.alias("reason"))


# Allowed invoice status moves.
INVOICE_TRANSITIONS = [("Draft", "Sent"), ("Draft", "Cancelled"), ("Sent", "Overdue"),
                       ("Sent", "Cancelled"), ("Overdue", "Cancelled")]
TERMINAL_INVOICE = ["Paid", "Cancelled"]


def transition_invoices(t: ClinicTables, requests: DataFrame) -> DataFrame:
    """Judge requested invoice status moves ``(seq, invoice_id, target)``.

    Per invoice only the lowest-seq request is judged; later ones are
    'duplicate'. Unknown invoices are 'not found', Paid and Cancelled are
    'terminal', moves outside the allowed list are 'invalid transition'.
    """
    spark = t.spark
    allowed = spark.createDataFrame(INVOICE_TRANSITIONS, "_from string, _to string").withColumn("_ok", F.lit(True))
    first = requests.groupBy("invoice_id").agg(F.min("seq").alias("_first"))
    inv = t.invoices.select(F.col("id").alias("invoice_id"), F.col("status").alias("current"),
                            F.lit(True).alias("_found"))
    rows = (requests.join(first, "invoice_id").join(inv, "invoice_id", "left")
            .join(F.broadcast(allowed), (F.col("current") == F.col("_from")) & (F.col("target") == F.col("_to")),
                  "left"))
    found = F.col("_found").isNotNull()
    reason = (F.when(F.col("seq") != F.col("_first"), F.lit("duplicate"))
              .when(~found, F.lit("not found"))
              .when(F.col("current").isin(*TERMINAL_INVOICE), F.lit("terminal"))
              .when(F.col("_ok").isNull(), F.lit("invalid transition")))
    return rows.select("seq", "invoice_id", "target", reason.isNull().alias("accepted"),
                       reason.alias("reason"),
                       F.when(reason.isNull(), F.col("target")).otherwise(F.col("current")).alias("new_status"))


def status_change_requests(t: ClinicTables) -> DataFrame:
    """Invoice status moves found in the change feed: UPDATEs whose status changed."""
    ch = (t.row_changes.filter((F.col("table_name") == "invoices") & (F.col("op") == "UPDATE"))
          .dropDuplicates(["seq"]))
    new = F.get_json_object("new_values", "$.status")
    old = F.get_json_object("old_values", "$.status")
    return (ch.filter(~new.eqNullSafe(old))
            .select("seq", F.col("record_id").alias("invoice_id"), new.alias("target")))


# -- phones ---------------------------------------------------------------------------------

LOCAL_PHONE = r"^0[0-9]{9}$"


def clean_phones(t: ClinicTables) -> DataFrame:
    """Digits-only phones and a validity flag ('0' then nine digits); flags only."""
    def digits(c: str) -> Column:
        return F.regexp_replace(F.col(c), r"[^0-9]", "")

    def valid(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), digits(c).rlike(LOCAL_PHONE))

    return t.patients.select("id", digits("phone").alias("phone_digits"), valid("phone").alias("phone_valid"),
                             digits("emergency_contact_phone").alias("contact_digits"),
                             valid("emergency_contact_phone").alias("contact_valid"))
