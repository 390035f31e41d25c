"""Nightly billing for a row of missed nights.

Every night starts from the tables that the night before published, and publishes its own as a
whole. What is published is also the log of the run: a run that was stopped goes on behind the last
published night, and a night that is there already isn't run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_datetime
from clinicflow.functions.money import paid_per_invoice
from clinicflow.operators.billing import treatment_totals
from clinicflow.plans.billing_run import nightly_billing
from clinicflow.sources.snapshot import MARKER, publish, read_snapshot_table, stored, write_tables
from clinicflow.sources.tables import ClinicTables

CARRIED = ("invoices", "notifications")
ACTIONS = "billing_actions"


def published_nights(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The snapshot of each night that was published under ``root``."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/night-*/*/{MARKER}/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    paths = sorted(f.getPath().getParent().getParent().toString() for f in found)
    return {dt.date.fromisoformat(path.split("/")[-2].removeprefix("night-")): path for path in paths}


def with_sums(t: ClinicTables) -> ClinicTables:
    """``t`` with one treatment line per visit and one payment per invoice, each holding the sum.

    Billing needs only these sums, and no night changes them.
    """
    lines, payments = stored(treatment_totals(t).withColumnRenamed("treatment_total", "total_price"),
                             paid_per_invoice(t.payments, "amount"))
    return t.replace(treatment_records=lines, payments=payments)


def run_night(t: ClinicTables, now: dt.datetime, root: str) -> str:
    """One night's billing on ``t``, published under a folder of its own."""
    out = nightly_billing(t, now)
    path = f"{root.rstrip('/')}/night-{now.date()}/{uuid.uuid4().hex}"
    tables = {name: out[name] for name in CARRIED} | {ACTIONS: out["actions"]}
    # The next night reads these tables whole, so dealing every row by month would gain nothing.
    write_tables(tables, path, partition_by_month=False)
    publish(t.spark, path, sorted(tables))
    return path


def billing_catch_up(t: ClinicTables, first_now, nights: int, root: str) -> DataFrame:
    """Bill ``nights`` nights in a row, the first at ``first_now``: night, kind and row_id of every action.

    Nights already published under ``root`` are kept as they are.
    """
    done, actions = published_nights(t.spark, root), []
    times = [as_datetime(first_now) + dt.timedelta(days=k) for k in range(nights)]
    if any(now.date() not in done for now in times):
        t = with_sums(t)
    for now in times:
        path = done.get(now.date()) or run_night(t, now, root)
        t = t.replace(**{name: read_snapshot_table(t.spark, path, name) for name in CARRIED})
        actions.append(read_snapshot_table(t.spark, path, ACTIONS).select(F.lit(now.date()).alias("night"), "kind", "row_id"))
    return reduce(DataFrame.unionByName, actions)
