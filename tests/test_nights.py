"""Chained nights: stops change nothing, and the audit log is complete."""

import datetime as dt
import os

import pytest
from builders import T0

from clinicflow.operators.audit import audit_changes
from clinicflow.plans.billing_run import nightly_billing
from clinicflow.plans.catch_up import billing_catch_up, published_nights, with_sums
from clinicflow.plans.night import CHANGED, audited_night
from clinicflow.sources.snapshot import load_published
from clinicflow.sources.tables import load_tables


@pytest.fixture()
def clinic(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.001"))


def test_stopped_catch_up_goes_on_and_repeats_nothing(spark, tmp_path, clinic):
    whole = sorted(map(tuple, billing_catch_up(clinic, T0, 3, str(tmp_path / "whole")).collect()))
    for nights in (2, 3, 3):
        steps = billing_catch_up(clinic, T0, nights, str(tmp_path / "steps")).collect()
    assert sorted(map(tuple, steps)) == whole
    assert len({(kind, row) for _, kind, row in whole}) == len(whole)
    assert {T0.date(), T0.date() + dt.timedelta(days=2)} <= {night for night, *_ in whole}
    assert len(published_nights(spark, str(tmp_path / "steps"))) == 3


def test_next_tables_do_not_repeat_the_billing(clinic):
    out = nightly_billing(clinic, T0)
    read = {file.split("/sf0.001/")[-1].split(".")[0] for df in out.values() for file in df.inputFiles() if "/sf0.001/" in file}
    assert read == {"invoices", "notifications"}


def test_sums_bill_like_single_lines_and_payments(clinic):
    single, summed = nightly_billing(clinic, T0), nightly_billing(with_sums(clinic), T0)
    for name in single:
        assert sorted(map(str, summed[name].collect())) == sorted(map(str, single[name].collect()))


def test_night_logs_every_change_once(spark, tmp_path, clinic):
    log = [tuple(r) for r in audited_night(clinic, T0, str(tmp_path)).collect()]
    assert len({row[:3] for row in log}) == len(log)
    assert {row[0] for row in log} >= {"patch_rows", "generate_invoices", "process_claims"}
    after = load_published(spark, clinic.path, str(tmp_path))
    for table in CHANGED:
        differ = {r.record_id for r in audit_changes(table, clinic.table(table), after.table(table), T0).collect()}
        logged = {record for _, name, record, _ in log if name == table}
        undone = {r for r in logged - differ if {a for _, n, i, a in log if (n, i) == (table, r)} == {"INSERT", "DELETE"}}
        assert differ == logged - undone
