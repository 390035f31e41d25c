"""clinicflow: Spark jobs over multi-branch clinic data.

Bookings, treatments, invoices, payments, insurance claims, an outbox of
notifications and a feed of row changes are read as Parquet tables and
processed with the DataFrame API: reports, listings, scheduling checks,
validation, billing and claims workflows, audit and notification jobs, and
Structured Streaming twins of the rules that react to changes.

Every operator is a function from DataFrames to a DataFrame. Nothing reads
the wall clock: callers pass ``now``.
"""

from clinicflow.sources.tables import ClinicTables, load_tables

__all__ = ["ClinicTables", "load_tables"]
