"""Physical plans of the batch jobs: no cross products, no Python UDFs, and no window
without a partition key except over small per-bucket summaries (key numbering)."""

import contextlib
import io
import os
import re

import pytest

from clinicflow import jobs
from clinicflow.operators import validation
from clinicflow.schema import VALIDATED_TABLES
from clinicflow.sources.tables import load_tables

WRITERS = {"ingest_clinic_tables", "export_reports", "nightly_billing", "payment_posting",
           "stream_audit", "stream_notices", "stream_ledger", "stream_bookings"}
# Jobs that number new rows: their only unpartitioned window runs over one row per id bucket.
NUMBERING = {"generate_invoices", "complete_appointments", "submit_claims", "resubmit_claims", "append_rows",
             "register_patients", "onboard_staff", "visit_to_cash_cycle"}
BATCH_JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                    and getattr(getattr(jobs, n), "__module__", "") == "clinicflow.jobs" and n not in WRITERS)


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def unpartitioned_windows(plan: str) -> int:
    count = 0
    for m in re.finditer(r"windowspecdefinition\(([^,]*)", plan):
        first = m.group(1)
        if "ASC NULLS" in first or "DESC NULLS" in first or first.startswith("specifiedwindowframe"):
            count += 1
    return count


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in NUMBERING:
        assert unpartitioned_windows(plan) == 0, f"{name} has a window without a partition key"


def test_report_scan_is_pruned_and_filtered(spark, data_root):
    plan = physical_plan(jobs.claim_analytics(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(submission_date), GreaterThanOrEqual(submission_date" in plan
    assert "ReadSchema: struct<patient_insurance_id:bigint,claim_amount:decimal(10,2)," in plan


def test_schema_rules_read_each_table_at_most_twice(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    broken = validation.broken_keys(t)
    for table in VALIDATED_TABLES:
        plan = physical_plan(validation.check_constraints(t, table, broken))
        # The broken keys were found by one read of every table; this is the other.
        assert len(re.findall(rf"FileScan parquet.*?/{table}\.parquet", plan)) == 1
        assert not re.findall(r"FileScan parquet.*?/(?!broken_keys)\w+\.parquet", plan.replace(f"/{table}.parquet", ""))
