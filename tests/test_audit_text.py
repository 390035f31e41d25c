"""Row images in the audit log's comparable text form."""

import json
import os

from clinicflow import jobs
from clinicflow.operators.audit import audit_changes, fixed_json_image


def test_image_text(spark):
    # Made up for the test: quotes, a backslash, control characters and an accent.
    before = spark.sql("SELECT 7L AS id, CAST(-5 AS DECIMAL(10,2)) AS total, CAST(NULL AS STRING) AS status, "
                       "TIMESTAMP_NTZ'2026-07-01 09:00:00' AS created_at, TIMESTAMP_NTZ'2026-07-01 09:00:00.120' AS updated_at")
    after = spark.createDataFrame([(7, 'a"b\\c\n\x1fé/')], "id long, s string").join(before, "id").select(
        "id", "total", "s", "created_at", "updated_at").toDF(*before.columns)
    row = audit_changes("invoices", before, after, "2026-07-01T09:00:00", image=fixed_json_image).first()
    times = '"created_at":"2026-07-01T09:00:00","updated_at":"2026-07-01T09:00:00.12"}'
    assert row.old_values == '{"id":7,"total":-5.00,"status":null,' + times
    assert row.new_values == '{"id":7,"total":-5.00,"status":"a\\"b\\\\c\\n\\u001fé/",' + times


def test_settlement_changes_only_the_status(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = jobs.audit_changes_text(spark, path).collect()
    assert rows and {r.record_id for r in rows} == {r.record_id for r in jobs.audit_changes(spark, path).collect()}
    for r in rows:
        old, new = json.loads(r.old_values), json.loads(r.new_values)
        assert [k for k in old if old[k] != new[k]] == ["status"]
