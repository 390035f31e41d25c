"""Change auditing: a snapshot diff into audit rows, and the audit trail of the change feed.

A diff is one full outer join on the key with a null-safe comparison of every
column; row images are JSON objects with null fields written out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from clinicflow.functions.columns import as_datetime, ts_lit
from clinicflow.operators.billing import apply_invoice_status, settle_invoices
from clinicflow.operators.merge import distinct_changes
from clinicflow.sources.tables import ClinicTables


def json_image(row: str, schema: StructType) -> Column:
    """The row as a JSON object with null fields written out."""
    return F.to_json(row, {"ignoreNullFields": "false"})


def fixed_json_image(row: str, schema: StructType) -> Column:
    """The row as JSON in one form that can be compared as text.

    Timestamps are ISO 8601 without trailing zeros, decimals keep their scale, and in strings only
    quotes, backslashes and control characters are escaped.
    """
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    escapes = [("\\", "\\\\"), ('"', '\\"'), *((chr(c), short.get(c, f"\\u{c:04x}")) for c in range(32))]

    def value(field) -> Column:
        text = F.col(f"{row}.{field.name}").cast("string")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            text = F.concat(F.lit('"'), F.replace(text, F.lit(" "), F.lit("T")), F.lit('"'))
        elif isinstance(field.dataType, StringType):
            text = F.concat(F.lit('"'), reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), escapes, text), F.lit('"'))
        return F.concat(F.lit(f'"{field.name}":'), F.coalesce(text, F.lit("null")))

    return F.concat(F.lit("{"), F.concat_ws(",", *map(value, schema.fields)), F.lit("}"))


def audit_changes(table: str, before: DataFrame, after: DataFrame, now, actor=None, image=json_image) -> DataFrame:
    """One audit row per inserted, updated or deleted row between two snapshots of ``table``.

    Unchanged rows give nothing. A snapshot diff cannot see updates that
    changed nothing; the streaming audit does.
    """
    cols = before.columns
    old = before.select(F.col("id").alias("_id"), F.struct(*cols).alias("_old"))
    new = after.select(F.col("id").alias("_id"), F.struct(*cols).alias("_new"))
    rows = old.join(new, "_id", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in cols])
    action = (F.when(F.col("_old").isNull(), F.lit("INSERT"))
              .when(F.col("_new").isNull(), F.lit("DELETE"))
              .when(~same, F.lit("UPDATE")))
    return (rows.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("action", F.lit(table).alias("table_name"), F.col("_id").cast("string").alias("record_id"),
                    F.when(F.col("_old").isNotNull(), image("_old", before.schema)).alias("old_values"),
                    F.when(F.col("_new").isNotNull(), image("_new", before.schema)).alias("new_values"),
                    F.lit(actor).cast("bigint").alias("user_id"),
                    ts_lit(as_datetime(now)).alias("timestamp")))


def audit_settlement(t: ClinicTables, now, actor=None, image=json_image) -> DataFrame:
    """Audit rows of settling every invoice that received payments (status only)."""
    after = apply_invoice_status(t.invoices, settle_invoices(t))
    return audit_changes("invoices", t.invoices, after, now, actor, image)


def audit_rows(changes: DataFrame) -> DataFrame:
    """Audit rows of a change feed, one per change (row-wise, so streams can use it)."""
    return changes.select(
        F.col("seq").alias("audit_id"), F.col("op").alias("action"), "table_name",
        F.col("record_id").cast("string").alias("record_id"), "old_values", "new_values", "user_id",
        F.col("at").alias("timestamp"))


def audit_trail(t: ClinicTables) -> DataFrame:
    """The audit log of the change feed, newest write first (redelivered copies once)."""
    return (audit_rows(distinct_changes(t.row_changes))
            .orderBy(F.col("timestamp").desc(), F.col("audit_id").desc()))


def record_history(t: ClinicTables) -> DataFrame:
    """Each version of every changed record with the period in which it held.

    Redelivered changes count once. Changes are ordered by time, then arrival, so a late one takes
    its place; a delete ends the version before it and has no row of its own.
    """
    along = Window.partitionBy("table_name", "record_id").orderBy("at", "seq")
    changes = t.row_changes.dropDuplicates(["seq"]).withColumn("valid_to", F.lead("at").over(along))
    return changes.where(F.col("op").isin("INSERT", "UPDATE")).select(
        "seq", "table_name", "record_id", F.col("at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.get_json_object("new_values", "$.status").alias("status"), F.col("new_values").alias("image"))
