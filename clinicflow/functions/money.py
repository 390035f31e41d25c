"""Per-invoice money totals, aggregated once and joined afterwards.

Reports never join payments or claims to invoices row by row before summing
(that multiplies invoice totals); they join these per-invoice aggregates,
which Spark computes with a partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paid_per_invoice(payments: DataFrame, out: str = "paid") -> DataFrame:
    """``invoice_id, paid``: sum of all payments as stored."""
    return payments.groupBy("invoice_id").agg(F.sum("amount").cast("decimal(20,2)").alias(out))


def payments_by_method(payments: DataFrame) -> DataFrame:
    """``invoice_id`` with cash, card (credit + debit), insurance and non-insurance totals."""
    amt = F.col("amount")
    m = F.col("payment_method")
    return payments.groupBy("invoice_id").agg(
        F.sum(F.when(m == "Cash", amt)).alias("cash"),
        F.sum(F.when(m.isin("Credit Card", "Debit Card"), amt)).alias("card"),
        F.sum(F.when(m == "Insurance", amt)).alias("insurance"),
        F.sum(F.when(m != "Insurance", amt)).alias("own"),
        F.count(F.when(m != "Insurance", F.lit(1))).alias("own_count"),
    )
