"""Intermediate tables that are too large for checkpoints, which Spark keeps as uncompressed rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clinicflow.sources.snapshot import workspace


def stored(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once as Parquet in the shared checkpoint folder and continue from there."""
    path = workspace(rows.sparkSession, "corpus", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
