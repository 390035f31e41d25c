"""Bulk writes expressed as DataFrame transformations: change-feed merge, keyed patches,
soft and hard deletes, appends with defaults and new keys, and document splitting.

Parquet tables are immutable here: every function returns the rows of the next
table state (or per-request outcomes), and ``sources.snapshot`` writes them as
a new snapshot. "Latest per key" is ``max_by`` in an aggregation (partial
aggregation absorbs hot keys), never a sort of a whole key group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.columns import as_datetime, ts_lit
from clinicflow.functions.keys import max_key, with_rank
from clinicflow.operators.validation import check_new_rows
from clinicflow.schema import CHANGE_IMAGES, SCHEMAS
from clinicflow.sources.snapshot import materialize
from clinicflow.sources.tables import ClinicTables


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with redelivered copies removed (copies share their ``seq``)."""
    return changes.dropDuplicates(["seq"])


# -- change feed ----------------------------------------------------------------------------

def apply_change_feed(t: ClinicTables) -> DataFrame:
    """Latest state per changed record: the highest-seq change decides.

    DELETE means absent; INSERT or UPDATE means the record equals that
    change's ``new_values`` image. ``status`` is read from that image.
    """
    ch = distinct_changes(t.row_changes)
    last = ch.groupBy("table_name", "record_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("op", "new_values"), "seq").alias("_last"))
    present = F.col("_last.op") != "DELETE"
    image = F.when(present, F.col("_last.new_values"))
    return last.select("table_name", "record_id", "last_seq", F.col("_last.op").alias("last_op"),
                       present.alias("present"),
                       F.get_json_object(image, "$.status").alias("status"),
                       image.alias("image"))


def merge_change_feed(base: DataFrame, latest: DataFrame, table: str) -> DataFrame:
    """Upsert ``latest`` (from ``apply_change_feed``) into a snapshot of ``table``.

    Records whose last change is a DELETE are removed; others take the
    fields their image carries and keep stored values for the rest, also for values
    that can't be read (see ``unreadable_changes``). Applying the same feed twice gives
    the same snapshot.
    """
    schema = SCHEMAS[table]
    image_schema = image_texts(table)
    mine = (latest.filter(F.col("table_name") == table)
            .select(F.col("record_id").alias("id"), "present",
                    F.from_json("image", image_schema).alias("_img")))
    merged = base.join(mine, "id", "full_outer")
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.col("id"))
        elif f.name in image_schema.fieldNames():
            read = F.col(f"_img.{f.name}").try_cast(f.dataType)
            cols.append(F.when(F.col("_img").isNull() | unreadable(f), F.col(f.name)).otherwise(read).alias(f.name))
        else:
            cols.append(F.col(f.name))
    keep = F.coalesce(F.col("present"), F.lit(True))
    return merged.filter(keep).select(*cols)


def image_texts(table: str) -> T.StructType:
    """The fields of a row image as text, so that a value of another type is seen and not read as null."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in CHANGE_IMAGES[table].fields])


def unreadable(field: T.StructField) -> Column:
    """Whether a parsed row image has a value for the field that isn't of the field's type."""
    value = F.col(f"_img.{field.name}")
    return value.isNotNull() & value.try_cast(field.dataType).isNull()


def unreadable_changes(latest: DataFrame, table: str) -> DataFrame:
    """Records of ``table`` whose last image has unreadable values, with the names of those fields."""
    image = image_texts(table)
    fields = [F.when(unreadable(f), F.lit(f.name)) for f in SCHEMAS[table].fields if f.name in image.fieldNames()]
    return (latest.where((F.col("table_name") == table) & F.col("present"))
            .select("table_name", "record_id", "last_seq", F.from_json("image", image).alias("_img"))
            .select("table_name", "record_id", "last_seq", F.array_compact(F.array(*fields)).alias("fields"))
            .where(F.size("fields") > 0))


def overwrite_fields(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` with the values of ``changes`` (``id``, unique, and some of its columns) in place of stored ones, nulls included."""
    fields = [c for c in changes.columns if c != "id"]
    new = changes.select("id", F.struct(*fields).alias("_new"))
    return base.join(new, "id", "left").select(*(
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
        for c in base.columns))


# -- keyed patches --------------------------------------------------------------------------

PATCHABLE = {"patient_id": "bigint", "appointment_id": "bigint", "invoice_number": "string",
             "total_amount": "decimal(10,2)", "status": "string"}


def invoice_patches(t: ClinicTables) -> DataFrame:
    """Invoice patches from the change feed: ``seq, id`` and the patchable fields (null = keep)."""
    ch = distinct_changes(t.row_changes.filter((F.col("table_name") == "invoices") & (F.col("op") == "UPDATE")))
    img = F.from_json("new_values", CHANGE_IMAGES["invoices"])
    return ch.select("seq", F.col("record_id").alias("id"), img.alias("_img")).select(
        "seq", "id", *[F.col(f"_img.{c}").try_cast(ty).alias(c) for c, ty in PATCHABLE.items()])


def patch_rows(t: ClinicTables, patches: DataFrame, now, table: str = "invoices") -> DataFrame:
    """Keyed partial update of ``table`` from ``patches`` (``seq``, ``id`` and any of the
    table's columns; null keeps the stored value).

    Per column, the highest-seq non-null patch value wins, else the stored
    value; struct columns (a patient's address) are patched field by field.
    Patched rows get ``updated_at = now`` where the table has it; unknown ids
    are ignored; id and created_at never change. Applying the same patches
    twice gives the same table.
    """
    schema = SCHEMAS[table]
    fixed = {"id", "created_at", "updated_at"}
    fields = [f for f in schema.fields if f.name in patches.columns and f.name not in fixed]

    def latest(col: Column, alias: str) -> Column:
        return F.max_by(col, F.when(col.isNotNull(), F.col("seq"))).alias(alias)

    aggs = []
    for f in fields:
        if isinstance(f.dataType, T.StructType):
            aggs += [latest(F.col(f.name)[sub.name], f"_p_{f.name}__{sub.name}") for sub in f.dataType.fields]
        else:
            aggs.append(latest(F.col(f.name), f"_p_{f.name}"))
    changed = patches.groupBy("id").agg(*aggs, F.lit(True).alias("_patched"))
    rows = t.table(table).join(changed, "id", "left")
    out = []
    for f in schema.fields:
        if f in fields and isinstance(f.dataType, T.StructType):
            parts = [F.coalesce(F.col(f"_p_{f.name}__{sub.name}"), F.col(f.name)[sub.name]).alias(sub.name)
                     for sub in f.dataType.fields]
            any_patch = reduce(lambda a, b: a | b, [F.col(f"_p_{f.name}__{sub.name}").isNotNull()
                                                     for sub in f.dataType.fields])
            out.append(F.when(any_patch, F.struct(*parts)).otherwise(F.col(f.name)).alias(f.name))
        elif f in fields:
            out.append(F.coalesce(F.col(f"_p_{f.name}"), F.col(f.name)).cast(f.dataType).alias(f.name))
        elif f.name == "updated_at":
            out.append(F.when(F.col("_patched"), ts_lit(as_datetime(now))).otherwise(F.col("updated_at"))
                       .alias("updated_at"))
        else:
            out.append(F.col(f.name))
    return rows.select(*out)


# -- deletes --------------------------------------------------------------------------------

def delete_requests(t: ClinicTables, table: str | None = None) -> DataFrame:
    ch = t.row_changes.filter(F.col("op") == "DELETE")
    if table is not None:
        ch = ch.filter(F.col("table_name") == table)
    return ch.select("table_name", "record_id").distinct()


SOFT_DELETED = ("patient_insurance", "patients", "medical_staff")


def deactivate_rows(t: ClinicTables, ids: DataFrame, table: str = "patient_insurance", now=None) -> DataFrame:
    """Soft delete of policies, patients or staff: requested ids (``record_id``) become
    inactive instead of being removed; others are unchanged. With ``now``, tables that
    keep ``updated_at`` get it stamped on deactivated rows."""
    if table not in SOFT_DELETED:
        raise ValueError(f"{table!r} has no soft delete")
    req = ids.select(F.col("record_id").alias("id")).distinct().withColumn("deactivated", F.lit(True))
    cols = ["id", "is_active"]
    stamp = now is not None and "updated_at" in SCHEMAS[table].fieldNames()
    if stamp:
        cols.append("updated_at")
    rows = t.table(table).select(*cols).join(req, "id", "left")
    hit = F.coalesce(F.col("deactivated"), F.lit(False))
    out = [F.col("id"), F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
           hit.alias("deactivated")]
    if stamp:
        out.append(F.when(hit, ts_lit(as_datetime(now))).otherwise(F.col("updated_at")).alias("updated_at"))
    return rows.select(*out)


# Restricting children per parent table, in the order they are reported.
RESTRICT = {
    "appointments": [("treatment_records", "appointment_id")],
    "invoices": [("payments", "invoice_id"), ("insurance_claims", "invoice_id")],
    "patient_insurance": [("insurance_claims", "patient_insurance_id")],
    "payments": [],
}


def delete_rows(t: ClinicTables, requests: DataFrame) -> DataFrame:
    """Hard deletes honouring RESTRICT and SET NULL.

    A request is blocked by the first dependent table holding a row that
    references it; deleting a visit sets its invoices' ``appointment_id`` to
    null (counted in ``nulled_invoices``). Dependents are judged on stored
    rows only.
    """
    req = requests.select("table_name", "record_id").distinct()
    # Stored rows are probed only for the requested ids of each table.
    exists = reduce(lambda a, b: a.unionByName(b), [
        t.table(n).select(F.lit(n).alias("table_name"), F.col("id").alias("record_id"))
        .join(req, ["table_name", "record_id"], "left_semi")
        for n in RESTRICT]).distinct().withColumn("found", F.lit(True))
    blockers = []
    for parent, children in RESTRICT.items():
        for rank, (child, col) in enumerate(children):
            blockers.append(t.table(child).select(F.lit(parent).alias("table_name"),
                                                  F.col(col).alias("record_id"),
                                                  F.lit(rank).alias("_rank"), F.lit(child).alias("_by")))
    blocked = (reduce(lambda a, b: a.unionByName(b), blockers)
               .join(req, ["table_name", "record_id"], "left_semi")
               .groupBy("table_name", "record_id").agg(F.min_by("_by", "_rank").alias("blocked_by")))
    asked_visits = req.filter(F.col("table_name") == "appointments").select(
        F.col("record_id").alias("appointment_id"))
    nulled = (t.invoices.join(asked_visits, "appointment_id", "left_semi")
              .groupBy(F.col("appointment_id").alias("record_id")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("table_name", F.lit("appointments")))
    rows = (req.join(exists, ["table_name", "record_id"], "left")
            .join(blocked, ["table_name", "record_id"], "left")
            .join(nulled, ["table_name", "record_id"], "left"))
    found = F.coalesce(F.col("found"), F.lit(False))
    deleted = found & F.col("blocked_by").isNull()
    return rows.select("table_name", "record_id", found.alias("found"), "blocked_by",
                       deleted.alias("deleted"),
                       F.when(deleted, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                       .alias("nulled_invoices"))


def apply_deletes(t: ClinicTables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Next state of the four tables after the accepted deletes of ``delete_rows``."""
    gone = outcomes.filter("deleted").select("table_name", F.col("record_id").alias("id"))
    out = {}
    for n in RESTRICT:
        out[n] = t.table(n).join(gone.filter(F.col("table_name") == n).select("id"), "id", "left_anti")
    gone_visits = gone.filter(F.col("table_name") == "appointments").select(
        F.col("id").alias("appointment_id"), F.lit(True).alias("_gone"))
    out["invoices"] = (out["invoices"].join(gone_visits, "appointment_id", "left")
                       .withColumn("appointment_id", F.when(F.col("_gone").isNull(), F.col("appointment_id")))
                       .select(*SCHEMAS["invoices"].fieldNames()))
    return out


# -- appends --------------------------------------------------------------------------------

def _defaults(table: str, now: Column) -> dict[str, Column]:
    common = {"created_at": now, "updated_at": now}
    per_table = {
        "appointments": {"status": F.lit("Scheduled"), "type": F.lit("Regular")},
        "treatment_records": {"quantity": F.lit(1)},
        "invoices": {"status": F.lit("Draft")},
        "payments": {"payment_date": now},
        "insurance_claims": {"status": F.lit("Submitted"), "approved_amount": F.lit(0),
                             "submission_date": now},
        "notifications": {"status": F.lit("pending")},
        "patients": {"is_active": F.lit(True)},
        "medical_staff": {"is_active": F.lit(True)},
        "branches": {"is_active": F.lit(True)},
        "treatments": {"is_active": F.lit(True)},
        "patient_insurance": {"is_active": F.lit(True)},
    }
    out = {k: v for k, v in common.items() if k in SCHEMAS[table].fieldNames()}
    out.update(per_table.get(table, {}))
    return out


def append_rows(t: ClinicTables, table: str, rows: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Insert caller rows (with a unique ``seq``) into ``table``.

    Missing columns become null, defaults fill null defaulted columns, the
    generated ``total_price`` is quantity x unit price, and rows without an id
    get the largest existing id plus their rank by ``seq``. Returns the new
    table state and one outcome per new row from ``check_constraints``.
    """
    now_c = ts_lit(as_datetime(now))
    schema = SCHEMAS[table]
    base = t.table(table)
    defaults = _defaults(table, now_c)
    filled = rows
    for f in schema.fields:
        if f.name not in filled.columns:
            filled = filled.withColumn(f.name, F.lit(None).cast(f.dataType))
    ranked = with_rank(filled, "seq", "_rank")
    cols = []
    for f in schema.fields:
        col = F.col(f.name)
        if f.name == "id":
            col = F.coalesce(col, max_key(base) + F.col("_rank"))
        elif f.name in defaults:
            col = F.coalesce(col, defaults[f.name])
        if table == "treatment_records" and f.name == "total_price":
            col = F.coalesce(F.col("quantity"), F.lit(1)) * F.col("unit_price")
        cols.append(col.cast(f.dataType).alias(f.name))
    # The new rows feed every check and the next table state: compute them once.
    new = materialize(ranked.select(*cols))
    outcome = materialize(check_new_rows(t, table, new))
    after = base.unionByName(new.join(outcome.where("accepted").select("id"), "id", "left_semi").select(new.columns))
    return after, outcome.select(F.lit(table).alias("table_name"), "id", "accepted", "reason")


# -- documents ------------------------------------------------------------------------------

ADDRESS_DOC = "line1 string, line2 string, city string, state string, postal_code string, postalCode string"
PATIENT_DOC = (
    "first_name string, firstName string, last_name string, lastName string, "
    "date_of_birth string, dateOfBirth string, gender string, phone string, email string, "
    "registered_branch bigint, registeredBranch bigint, "
    f"address struct<{ADDRESS_DOC}>, "
    "emergency_contact struct<name string, phone string, relation string>, "
    "emergencyContact struct<name string, phone string, relation string>, "
    "insurance struct<provider_id bigint, providerId bigint, policy_number string, policyNumber string, "
    "expiration_date string, expirationDate string, coverage_percentage double, coveragePercentage double, "
    "max_claim double, maxClaim double, deductible double>")


def _pick(doc: Column, snake: str, camel: str | None) -> Column:
    """snake_case wins over camelCase; empty text counts as absent."""
    a = F.nullif(doc[snake].cast("string"), F.lit(""))
    if camel is None:
        return a
    return F.coalesce(a, F.nullif(doc[camel].cast("string"), F.lit("")))


def register_patients(t: ClinicTables, docs: DataFrame, now) -> dict[str, DataFrame]:
    """Split nested registration documents (``seq``, JSON ``doc``) into address, patient,
    emergency contact and policy rows, all or none per document.

    A document is refused when a required patient field or the address is
    missing, or when its policy has already expired. A contact row is made
    when any contact field is set; a policy row when provider, number and
    expiry are all set (coverage defaults to 80%).
    """
    now_c = ts_lit(as_datetime(now))
    # Parse each document once: fields come out of a one-row generator, so later
    # filters on derived columns are not rewritten into repeated parses.
    d = docs.select("seq", F.inline(F.array(F.struct(F.from_json("doc", PATIENT_DOC).alias("d")))))
    doc = F.col("d")
    contact = F.coalesce(doc["emergency_contact"], doc["emergencyContact"])
    ins = doc["insurance"]
    rows = d.select(
        "seq",
        _pick(doc, "first_name", "firstName").alias("first_name"),
        _pick(doc, "last_name", "lastName").alias("last_name"),
        _pick(doc, "date_of_birth", "dateOfBirth").try_cast("date").alias("date_of_birth"),
        _pick(doc, "gender", None).alias("gender"), _pick(doc, "phone", None).alias("phone"),
        _pick(doc, "email", None).alias("email"),
        F.coalesce(doc["registered_branch"], doc["registeredBranch"]).alias("registered_branch"),
        F.when(doc["address"].isNotNull(), F.struct(
            doc["address"]["line1"].alias("line1"), doc["address"]["line2"].alias("line2"),
            doc["address"]["city"].alias("city"), doc["address"]["state"].alias("state"),
            F.coalesce(doc["address"]["postal_code"], doc["address"]["postalCode"]).alias("postal_code")))
        .alias("address"),
        contact["name"].alias("c_name"), contact["phone"].alias("c_phone"),
        contact["relation"].alias("c_relation"),
        F.coalesce(ins["provider_id"], ins["providerId"]).alias("provider_id"),
        _pick(ins, "policy_number", "policyNumber").alias("policy_number"),
        _pick(ins, "expiration_date", "expirationDate").try_cast("date").alias("expiration_date"),
        F.coalesce(ins["coverage_percentage"], ins["coveragePercentage"]).alias("coverage_percentage"),
        F.coalesce(ins["max_claim"], ins["maxClaim"]).alias("max_claim"), ins["deductible"].alias("deductible"))
    has_policy = (F.col("provider_id").isNotNull() & F.col("policy_number").isNotNull()
                  & F.col("expiration_date").isNotNull())
    reason = (F.when(F.col("first_name").isNull(), F.lit("first name required"))
              .when(F.col("last_name").isNull(), F.lit("last name required"))
              .when(F.col("date_of_birth").isNull(), F.lit("date of birth required"))
              .when(F.col("gender").isNull(), F.lit("gender required"))
              .when(F.col("address").isNull() | F.col("address.line1").isNull() | F.col("address.city").isNull(),
                    F.lit("address required"))
              .when(F.col("registered_branch").isNull(), F.lit("registered branch required"))
              .when(has_policy & (F.col("expiration_date") < F.to_date(now_c)), F.lit("policy expired")))
    rows = rows.withColumn("reason", reason).withColumn("has_policy", has_policy)
    ok = with_rank(rows.filter(F.col("reason").isNull()), "seq", "_rank")
    patient_id = max_key(t.patients) + F.col("_rank")
    ok = ok.withColumn("patient_id", patient_id)
    patients = ok.select(
        F.col("patient_id").alias("id"), "first_name", "last_name", "date_of_birth", "gender", "address",
        "phone", "email", "registered_branch", F.lit(True).alias("is_active"),
        F.col("c_name").alias("emergency_contact_name"), F.col("c_phone").alias("emergency_contact_phone"),
        F.col("c_relation").alias("emergency_contact_relation"), now_c.alias("created_at"),
        now_c.alias("updated_at"))
    contacts = ok.filter(F.col("c_name").isNotNull() | F.col("c_phone").isNotNull()
                         | F.col("c_relation").isNotNull()).select(
        "patient_id", F.col("c_name").alias("name"), F.col("c_phone").alias("phone"),
        F.col("c_relation").alias("relation"))
    pol = with_rank(ok.filter("has_policy"), "seq", "_prank")
    coverage = F.to_json(F.struct(
        F.coalesce(F.col("coverage_percentage"), F.lit(80.0)).alias("coverage_percentage"),
        F.col("max_claim").alias("max_claim"), F.col("deductible").alias("deductible")),
        {"ignoreNullFields": "false"})
    policies = pol.select(
        (max_key(t.patient_insurance) + F.col("_prank")).alias("id"), "patient_id", "provider_id",
        F.lit(None).cast("string").alias("provider_name"), "policy_number", coverage.alias("coverage_details"),
        "expiration_date", F.lit(True).alias("is_active"), now_c.alias("created_at"))
    outcomes = rows.join(ok.select("seq", "patient_id"), "seq", "left").select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason", "patient_id",
        F.when(F.col("reason").isNull(), F.col("has_policy")).otherwise(F.lit(False)).alias("has_policy"))
    return {"outcomes": outcomes, "patients": patients, "patient_contacts": contacts, "patient_insurance": policies}


def patient_documents(t: ClinicTables) -> DataFrame:
    """Registration documents rebuilt from stored patients and their lowest-id policy, so a
    registration run can be checked by round trip."""
    first_policy = t.patient_insurance.groupBy("patient_id").agg(
        F.min_by(F.struct("provider_id", "policy_number", "expiration_date", "coverage_details"), "id").alias("p"))
    p = t.patients.join(first_policy, t.patients.id == first_policy.patient_id, "left")
    terms = F.col("p.coverage_details")
    ins = F.when(F.col("p").isNotNull(), F.struct(
        F.col("p.provider_id").alias("provider_id"), F.col("p.policy_number").alias("policy_number"),
        F.col("p.expiration_date").cast("string").alias("expiration_date"),
        F.get_json_object(terms, "$.coverage_percentage").try_cast("double").alias("coverage_percentage"),
        F.get_json_object(terms, "$.max_claim").try_cast("double").alias("max_claim"),
        F.get_json_object(terms, "$.deductible").try_cast("double").alias("deductible")))
    doc = F.struct(
        "first_name", "last_name", F.col("date_of_birth").cast("string").alias("date_of_birth"), "gender",
        "phone", "email", "registered_branch", "address",
        F.struct(F.col("emergency_contact_name").alias("name"), F.col("emergency_contact_phone").alias("phone"),
                 F.col("emergency_contact_relation").alias("relation")).alias("emergency_contact"),
        ins.alias("insurance"))
    return p.select(F.col("id").alias("seq"), F.to_json(doc).alias("doc"))


def upsert_policies(t: ClinicTables, requests: DataFrame, now) -> DataFrame:
    """Insert or update policies from requests (``seq, id?, patient_id, provider_id,
    policy_number, expiration_date, coverage_percentage?, max_claim?, deductible?``).

    Coverage JSON is built from the request (80% by default on insert). An update that
    gives any coverage term replaces the whole JSON; one that gives none keeps it. A triple
    (patient, provider, number) held by another policy, stored or accepted earlier in the
    batch, is refused as a duplicate; an expired policy is refused.
    """
    triple = ["patient_id", "provider_id", "policy_number"]
    today = F.to_date(ts_lit(as_datetime(now)))
    stored = t.patient_insurance.select(F.col("id").alias("_sid"), F.col("coverage_details").alias("_terms"),
                                        F.lit(True).alias("_exists"))
    req = requests.join(stored, requests.id == stored._sid, "left")
    owners = t.patient_insurance.select(F.col("id").alias("_owner"), F.col("patient_id").alias("_p"),
                                        F.col("provider_id").alias("_v"), F.col("policy_number").alias("_n"))
    clash = (req.join(owners, (req.patient_id == owners._p) & (req.provider_id == owners._v)
                      & (req.policy_number == owners._n) & ~owners._owner.eqNullSafe(req.id), "left_semi")
             .select("seq").withColumn("_dup", F.lit(True)))
    rows = req.join(clash, "seq", "left")
    is_update = F.coalesce(F.col("_exists"), F.lit(False))
    pct = F.col("coverage_percentage")
    no_terms = pct.isNull() & F.col("max_claim").isNull() & F.col("deductible").isNull()
    coverage = F.when(is_update & no_terms, F.col("_terms")).otherwise(F.to_json(F.struct(
        F.when(is_update, pct).otherwise(F.coalesce(pct, F.lit(80.0))).alias("coverage_percentage"),
        F.col("max_claim").alias("max_claim"), F.col("deductible").alias("deductible")),
        {"ignoreNullFields": "false"}))
    reason = (F.when(F.col("patient_id").isNull() | F.col("provider_id").isNull()
                     | F.col("policy_number").isNull() | F.col("expiration_date").isNull(),
                     F.lit("missing field"))
              .when(F.col("_dup"), F.lit("duplicate policy"))
              .when(F.col("expiration_date") < today, F.lit("policy expired")))
    rows = rows.select("seq", F.col("id").alias("policy_id"),
                       F.when(is_update, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
                       reason.alias("reason"), coverage.alias("coverage_details"), *triple, "expiration_date")
    first = rows.where("reason IS NULL").groupBy(*triple).agg(
        F.min("seq").alias("_first"), F.min_by(F.struct("policy_id"), "seq").alias("_holder"))
    other = F.col("policy_id").isNull() | ~F.col("policy_id").eqNullSafe(F.col("_holder.policy_id"))
    again = F.when((F.col("seq") > F.col("_first")) & other, F.lit("duplicate policy"))
    return (rows.join(first, triple, "left").withColumn("reason", F.coalesce("reason", again))
            .select("seq", "policy_id", "action", F.col("reason").isNull().alias("accepted"), "reason",
                    "coverage_details", *triple, "expiration_date"))


def apply_policies(t: ClinicTables, outcomes: DataFrame, now) -> DataFrame:
    """Next state of the policies: the last accepted write of ``upsert_policies`` per policy
    counts; new policies without an id get the next free ones."""
    given = F.struct("patient_id", "provider_id", "policy_number", "coverage_details", "expiration_date").alias("_new")
    ok = outcomes.where("accepted")
    named = ok.where("policy_id IS NOT NULL").select(F.col("policy_id").alias("id"), "seq", given)
    used = t.patient_insurance.select("id").unionByName(named.select("id"))
    unnamed = with_rank(ok.where("policy_id IS NULL"), "seq", "_rank").select(
        (max_key(used) + F.col("_rank")).alias("id"), given)
    written = named.groupBy("id").agg(F.max_by("_new", "seq").alias("_new")).unionByName(unnamed)
    rows = t.patient_insurance.withColumn("_stored", F.lit(True)).join(written, "id", "full_outer")
    new, changed = F.col("_stored").isNull(), F.col("_new").isNotNull()
    same_provider = F.col("_new.provider_id").eqNullSafe(F.col("provider_id"))
    values = {f: F.when(changed, F.col(f"_new.{f}")).otherwise(F.col(f))
              for f in ("patient_id", "provider_id", "policy_number", "coverage_details", "expiration_date")}
    values |= {"provider_name": F.when(~changed | same_provider, F.col("provider_name")),
               "is_active": F.when(new, F.lit(True)).otherwise(F.col("is_active")),
               "created_at": F.when(new, ts_lit(as_datetime(now))).otherwise(F.col("created_at"))}
    return rows.select(*(values.get(f, F.col(f)).alias(f) for f in SCHEMAS["patient_insurance"].fieldNames()))


def policy_requests(t: ClinicTables) -> DataFrame:
    """Policy writes found in the change feed, latest image per seq."""
    ch = distinct_changes(t.row_changes.filter((F.col("table_name") == "patient_insurance")
                                               & F.col("op").isin("INSERT", "UPDATE")))
    img = F.from_json("new_values", CHANGE_IMAGES["patient_insurance"])
    return ch.select("seq", img.alias("i")).select(
        "seq", F.col("i.id").alias("id"), F.col("i.patient_id").alias("patient_id"),
        F.col("i.provider_id").alias("provider_id"), F.col("i.policy_number").alias("policy_number"),
        F.col("i.expiration_date").try_cast("date").alias("expiration_date"),
        F.lit(None).cast("double").alias("coverage_percentage"),
        F.lit(None).cast("double").alias("max_claim"), F.lit(None).cast("double").alias("deductible"))


def onboard_staff(t: ClinicTables, rows: DataFrame, now, existing: DataFrame | None = None) -> DataFrame:
    """Create login accounts and staff rows for new employees (``seq`` plus staff fields).

    Usernames default to lower-case ``first.last``; a specialty is found by
    exact name or created. Refused: the admin role, a username or licence
    already taken (by ``existing`` staff, the stored directory by default, or an earlier row of the batch).
    """
    now_c = ts_lit(as_datetime(now))
    if "username" not in rows.columns:
        rows = rows.withColumn("username", F.lit(None).cast("string"))
    username = F.coalesce(F.nullif(F.col("username"), F.lit("")),
                          F.lower(F.concat_ws(".", F.trim("first_name"), F.trim("last_name"))))
    r = rows.drop("user_id").withColumn("username", username)
    known = existing if existing is not None else t.medical_staff
    taken_names = known.select(F.col("username").alias("_u")).distinct().withColumn("_tn", F.lit(True))
    taken_lic = (known.filter(F.col("license_number").isNotNull())
                 .select(F.col("license_number").alias("_l")).distinct().withColumn("_tl", F.lit(True)))
    first_name = r.groupBy("username").agg(F.min("seq").alias("_first_u"))
    first_lic = (r.filter(F.col("license_number").isNotNull()).groupBy("license_number")
                 .agg(F.min("seq").alias("_first_l")))
    r = (r.join(taken_names, r.username == taken_names._u, "left")
         .join(taken_lic, r.license_number == taken_lic._l, "left")
         .join(first_name, "username", "left").join(first_lic, "license_number", "left"))
    reason = (F.when(F.lower("role") == "admin", F.lit("admin accounts are not created here"))
              .when(F.col("_tn").isNotNull() | (F.col("seq") != F.col("_first_u")), F.lit("username taken"))
              .when(F.col("_tl").isNotNull() | (F.col("seq") != F.col("_first_l")), F.lit("license taken")))
    r = r.withColumn("reason", reason)
    specialties = (known.select("specialty").unionByName(r.select("specialty"))
                   .filter(F.col("specialty").isNotNull()).distinct())
    # Specialties are a small lookup: number the distinct names in name order.
    spec_ids = specialties.select("specialty", F.dense_rank().over(Window.orderBy("specialty"))
                                  .cast("bigint").alias("specialty_id"))
    ok = with_rank(r.filter(F.col("reason").isNull()), "seq", "_rank")
    ok = ok.withColumn("user_id", max_key(known, "user_id") + F.col("_rank"))
    out = r.join(ok.select("seq", "user_id"), "seq", "left").join(spec_ids, "specialty", "left")
    return out.select("seq", F.col("reason").isNull().alias("accepted"), "reason", "user_id", "username",
                      F.col("role"), F.when(F.col("reason").isNull(), F.col("specialty_id")).alias("specialty_id"),
                      F.when(F.col("reason").isNull(), now_c).alias("created_at"))


def staff_rows(rows: DataFrame, outcomes: DataFrame, known: DataFrame) -> DataFrame:
    """The directory rows of the employees that ``onboard_staff`` accepted, numbered after ``known``."""
    made = with_rank(outcomes.where("accepted").select("seq", "user_id", "username", "created_at"), "seq", "_rank")
    given = rows.drop("id", "user_id", "username", "created_at", "is_active")
    values = {"id": max_key(known) + F.col("_rank"), "is_active": F.lit(True)}
    return made.join(given, "seq").select(
        *(values.get(f, F.col(f)).alias(f) for f in SCHEMAS["medical_staff"].fieldNames()))


def onboard_branches(t: ClinicTables, docs: DataFrame | None = None) -> dict[str, DataFrame]:
    """Split branch documents (branch fields, ``address``, ``hours`` list) into address,
    branch and one opening-hours row per listed weekday (kept as given)."""
    b = docs if docs is not None else t.branches
    addresses = b.select(F.col("id").alias("branch_id"), "address.*")
    branches = b.select("id", "name", F.col("id").alias("address_id"), "phone", "email", "is_active", "created_at")
    hours = b.select(F.col("id").alias("branch_id"), F.inline("hours"))
    return {"addresses": addresses, "branches": branches, "branch_hours": hours}

