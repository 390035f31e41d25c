"""Report export: a chosen report written to CSV or JSON with a fixed, labelled column list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators import reports
from clinicflow.sources.tables import ClinicTables

# Column order and labels of each exportable report.
EXPORTS: dict[str, list[tuple[str, str]]] = {
    "branch_summary": [("branch", "Branch"), ("total", "Total Appointments"), ("scheduled", "Scheduled"),
                       ("completed", "Completed"), ("cancelled", "Cancelled"),
                       ("completion_rate", "Completion Rate (%)")],
    "doctor_revenue": [("doctor_name", "Doctor"), ("specialty", "Specialty"), ("branch_name", "Branch"),
                       ("total_appointments", "Appointments"), ("completed_appointments", "Completed"),
                       ("total_revenue", "Total Revenue"), ("collected_revenue", "Collected"),
                       ("outstanding_revenue", "Outstanding")],
    "outstanding_balances": [("patient_name", "Patient"), ("phone", "Phone"), ("email", "Email"),
                             ("total_invoices", "Invoices"), ("total_amount", "Total Amount"),
                             ("total_paid", "Paid"), ("outstanding_balance", "Outstanding Balance"),
                             ("oldest_overdue_date", "Oldest Overdue")],
    "treatment_analysis": [("category", "Category"), ("treatment_count", "Treatments"),
                           ("total_quantity", "Quantity"), ("total_revenue", "Revenue"),
                           ("avg_price", "Average Price")],
    "insurance_coverage": [("patient_name", "Patient"), ("branch_name", "Branch"), ("total_amount", "Total Billed"),
                           ("insurance_coverage", "Insurance Paid"), ("out_of_pocket", "Patient Paid"),
                           ("coverage_percentage", "Coverage (%)")],
}


def report_frame(t: ClinicTables, name: str, **filters) -> DataFrame:
    """The report with its export columns, in order, under their labels."""
    if name not in EXPORTS:
        raise ValueError(f"report {name!r} cannot be exported")
    df = getattr(reports, name)(t, **filters)
    return df.select(*[F.col(c).alias(label) for c, label in EXPORTS[name]])


def export_report(t: ClinicTables, name: str, path: str, fmt: str = "csv", **filters) -> str:
    """Write one report to ``path`` as CSV (with a header) or JSON lines; returns the path.

    The report is globally sorted, so its part files, read in name order, keep
    the report's row order without funnelling it through one task.
    """
    df = report_frame(t, name, **filters)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
    return path
