"""Split the flat clinic tables into linked ones.

Addresses, contacts, accounts, specialties, insurers and treatment categories get tables of their own.
Each new id is derived from the row that the new one comes from, so nothing has to be numbered and
a later run gives the same ids. Ids that the flat tables hold already (accounts, insurers) stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.tables import ClinicTables

NEW_TABLES = ("addresses", "patient_contacts", "users", "specialties", "treatment_categories", "insurance_providers")
# Each reference: the table and column that hold it, and the table it points into.
REFERENCES = [
    ("branches", "address_id", "addresses"), ("patients", "address_id", "addresses"),
    ("patients", "contact_id", "patient_contacts"), ("medical_staff", "user_id", "users"),
    ("medical_staff", "specialty_id", "specialties"), ("treatments", "category_id", "treatment_categories"),
    ("patient_insurance", "provider_id", "insurance_providers"),
]


def given(name: str) -> Column:
    """A text column with empty values as null."""
    return F.nullif(F.col(name), F.lit(""))


def address_id(owner: str) -> Column:
    """Even ids belong to patients, odd ones to branches; null without a first address line."""
    return F.when(given("address.line1").isNotNull(), F.col("id") * 2 + (1 if owner == "branches" else 0))


def contact_id() -> Column:
    fields = ("emergency_contact_name", "emergency_contact_phone", "emergency_contact_relation")
    return F.when(F.coalesce(*map(given, fields)).isNotNull(), F.col("id"))


def distinct_values(rows: DataFrame, table: str, key: str, name: str) -> DataFrame:
    """One row per distinct ``key``, from the lowest-id row that has it."""
    first = rows.where(F.col(key).isNotNull() & (F.col(key).cast("string") != "")).groupBy(F.col(key).alias("value")).agg(
        F.min(F.struct("id", F.col(name).alias("name"))).alias("r"))
    return first.select("value", F.lit(table).alias("source_table"), F.col("r.id").alias("source_id"), F.col("r.name").alias("name"))


def split_flat_tables(t: ClinicTables) -> dict[str, DataFrame]:
    """The six new tables, with source_table, source_id and name, and the five given ones with references.

    Texts are compared and kept exactly; null and empty ones count as absent. Equal addresses of
    two owners stay two rows.
    """
    def owned(table: str) -> DataFrame:
        return t.table(table).select(address_id(table).alias("id"), F.lit(table).alias("source_table"), F.col("id").alias("source_id"),
                                     F.col("address.line1").alias("name"), "address.*").where("id IS NOT NULL")

    contacts = t.patients.select(
        contact_id().alias("id"), F.lit("patients").alias("source_table"), F.col("id").alias("source_id"),
        F.coalesce("emergency_contact_name", F.lit("")).alias("name"), F.col("emergency_contact_phone").alias("phone"),
        F.col("emergency_contact_relation").alias("relation")).where("id IS NOT NULL")
    users = distinct_values(t.medical_staff, "medical_staff", "user_id", "username").withColumnRenamed("value", "id")
    insurers = distinct_values(t.patient_insurance, "patient_insurance", "provider_id", "provider_name").withColumnRenamed("value", "id")
    specialties = distinct_values(t.medical_staff, "medical_staff", "specialty", "specialty")
    categories = distinct_values(t.treatments, "treatments", "category", "category")

    def referring(rows: DataFrame, column: str, values: DataFrame, reference: str) -> DataFrame:
        ids = values.select(F.col("value").alias(column), F.col("source_id").alias(reference))
        return rows.join(ids, column, "left").drop(column)

    return {
        "addresses": owned("branches").unionByName(owned("patients")), "patient_contacts": contacts, "users": users,
        "specialties": specialties.withColumn("id", F.col("source_id")).drop("value"),
        "treatment_categories": categories.withColumn("id", F.col("source_id")).drop("value"), "insurance_providers": insurers,
        "branches": t.branches.withColumn("address_id", address_id("branches")).drop("address"),
        "patients": t.patients.withColumns({"address_id": address_id("patients"), "contact_id": contact_id()}).drop(
            "address", "emergency_contact_name", "emergency_contact_phone", "emergency_contact_relation"),
        "medical_staff": referring(t.medical_staff, "specialty", specialties, "specialty_id").drop("username"),
        "patient_insurance": t.patient_insurance.drop("provider_name"),
        "treatments": referring(t.treatments, "category", categories, "category_id"),
    }


def lost_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References that find no row: table_name, column_name and how many."""
    found = None
    for table, column, target in REFERENCES:
        lost = tables[table].select(F.col(column).alias("id")).where("id IS NOT NULL").join(tables[target].select("id"), "id", "left_anti")
        counted = lost.groupBy(F.lit(table).alias("table_name"), F.lit(column).alias("column_name")).count()
        found = counted if found is None else found.unionByName(counted)
    return found
