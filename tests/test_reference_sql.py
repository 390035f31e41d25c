"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest
from frames import diff, duck

from clinicflow import jobs
from clinicflow.reference_sql import all_reference_sql

SQL = all_reference_sql()


@pytest.fixture(scope="module")
def folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        out.append(os.path.join(data_root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folders, name):
    for folder in folders:
        problems = diff(getattr(jobs, name)(spark, folder), duck(folder), SQL[name])
        assert not problems, f"{name} on {folder}:\n" + "\n".join(problems)
