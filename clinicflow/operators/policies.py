"""The register of insurance policies, kept current from the change feed.

Writes count in feed order, and each sees the ones before it: an edit may free a policy number that
a later addition takes. Two policies can only get in each other's way if one patient has both under
one number, so writes are replayed in groups of policies linked that way. A group is a handful of
rows even for a patient with very many policies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clinicflow.functions.columns import as_date
from clinicflow.functions.groups import linked_groups
from clinicflow.operators.merge import distinct_changes, image_texts
from clinicflow.schema import SCHEMAS
from clinicflow.sources.snapshot import materialize
from clinicflow.sources.tables import ClinicTables

NEW_COVERAGE = '{"coverage_percentage":80,"max_claim":null,"deductible":null}'
POLICY = ["id", "patient_id", "provider_id", "provider_name", "policy_number", "coverage_details", "expiration_date",
          "is_active", "created_at"]
STEP = ("group long, seq long, op string, reason string, id long, patient_id long, provider_id long, provider_name string, "
        "policy_number string, coverage_details string, expiration_date date, is_active boolean, created_at timestamp_ntz")


def policy_writes(t: ClinicTables) -> DataFrame:
    """The feed's policy writes, one per distinct seq, in the columns of a policy.

    Fields that an image lacks or that can't be read are null.
    """
    changes = distinct_changes(t.row_changes.where("table_name = 'patient_insurance'"))
    image = F.from_json("new_values", image_texts("patient_insurance"))
    return changes.select("seq", "op", F.col("record_id").alias("id"), image.alias("i"), "at").select(
        "seq", "op", "id", F.col("i.patient_id").try_cast("bigint").alias("patient_id"),
        F.col("i.provider_id").try_cast("bigint").alias("provider_id"), F.lit(None).cast("string").alias("provider_name"),
        F.col("i.policy_number").alias("policy_number"), F.lit(NEW_COVERAGE).alias("coverage_details"),
        F.col("i.expiration_date").try_cast("date").alias("expiration_date"), F.lit(True).alias("is_active"),
        F.col("at").alias("created_at"))


def refusal(write: dict, policy: dict | None, holders: dict, today: dt.date) -> str | None:
    """Why a write can't be applied; ``policy`` is what it would leave."""
    if policy is None:
        return "policy exists" if write["op"] == "INSERT" else "policy not found"
    if write["op"] == "DELETE":
        return None
    if write["op"] == "INSERT" and None in (policy["patient_id"], *(policy[f] for f in EDITABLE)):
        return "missing field"
    if policy["expiration_date"] is not None and policy["expiration_date"] < today:
        return "policy expired"
    return "duplicate policy" if holders.get(triple(policy), set()) - {policy["id"]} else None


EDITABLE = ("provider_id", "policy_number", "expiration_date")


def triple(policy: dict) -> tuple:
    return policy["patient_id"], policy["provider_id"], policy["policy_number"]


def replay(rows: Iterator[dict], today: dt.date) -> Iterator[dict]:
    """Apply one group's writes in order: its policies at the end, and each refused write with a reason.

    Stored policies come first, with a null ``op``.
    """
    register: dict[int, dict] = {}
    holders: dict[tuple, set] = {}
    for row in rows:
        held = register.get(row["id"])
        if row["op"] is None:
            after = row
        elif row["op"] == "INSERT":
            after = row if held is None else None
        elif held is None:
            after = None
        elif row["op"] == "DELETE":
            after = held | {"is_active": False}
        else:
            after = held | {f: row[f] for f in EDITABLE if row[f] is not None}
            if after["provider_id"] != held["provider_id"]:
                after["provider_name"] = None
        reason = row["op"] and refusal(row, after, holders, today)
        if reason:
            yield row | {"reason": reason}
            continue
        if held:
            holders[triple(held)].discard(held["id"])
        register[row["id"]] = after
        holders.setdefault(triple(after), set()).add(row["id"])
    yield from (policy | {"op": None, "reason": None} for policy in register.values())


def policy_register(t: ClinicTables, now) -> dict[str, DataFrame]:
    """``register``: every policy after all writes; ``refused``: the writes that changed nothing, with ``reason``.

    The register starts as the stored policies that no INSERT of the feed names. An addition needs
    patient, provider, number and expiry, and starts with standard coverage. An edit replaces
    provider, number and expiry as far as given. A removal makes the policy inactive. Refused are
    additions of a known id, other writes of an unknown one, and any write but a removal that leaves
    the policy expired or with the patient, provider and number of another.
    """
    today = as_date(now)
    writes = materialize(policy_writes(t))
    added = writes.where("op = 'INSERT'").select("id").distinct()
    stored = t.patient_insurance.select(*POLICY).join(added, "id", "left_anti").dropDuplicates(["id"])

    names = writes.select("id", F.expr("if(op = 'INSERT', patient_id, null)").alias("patient_id"), "policy_number").unionByName(
        stored.join(writes.select("id"), "id", "left_semi").select("id", "patient_id", "policy_number"))
    ever = names.groupBy("id").agg(F.collect_set("patient_id").alias("patients"), F.collect_set("policy_number").alias("numbers"))
    held = materialize(ever.select("id", "numbers", F.explode("patients").alias("patient_id"))
                       .select("id", "patient_id", F.explode("numbers").alias("number"))
                       .select("id", F.xxhash64("patient_id", "number").alias("key")))
    groups = materialize(ever.select("id").join(linked_groups(held), "id", "left").select("id", F.coalesce("group", "id").alias("group")))
    of_key = held.join(groups, "id").groupBy("key").agg(F.min("group").alias("group"))

    start = stored.withColumns({"seq": F.lit(None).cast("long"), "op": F.lit(None).cast("string")})
    touched = start.join(groups, "id")
    beside = start.join(groups, "id", "left_anti").withColumn("key", F.xxhash64("patient_id", "policy_number")).join(of_key, "key")
    columns = [field.split()[0] for field in STEP.split(", ")]
    steps = touched.unionByName(beside.drop("key")).unionByName(writes.join(groups, "id")).withColumn(
        "reason", F.lit(None).cast("string")).select(*columns)

    layout = to_arrow_schema(steps.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, key=lambda row: row["group"]):
            yield pa.RecordBatch.from_pylist(list(replay(group, today)), layout)

    done = materialize(steps.repartition("group").sortWithinPartitions("group", F.col("seq").asc_nulls_first(), "id").mapInArrow(run, STEP))
    kept = done.where("reason IS NULL").select(*POLICY)
    untouched = stored.join(kept.select("id"), "id", "left_anti")
    return {"register": untouched.unionByName(kept).select(*SCHEMAS["patient_insurance"].fieldNames()),
            "refused": done.where("reason IS NOT NULL").select("seq", "op", "id", "reason")}
