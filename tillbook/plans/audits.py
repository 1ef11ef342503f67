"""Data-quality reports on the feeds and the stored tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from tillbook.operators import audits, intake
from tillbook.sources.schemas import STORED_TABLES
from tillbook.sources.tables import read_table, read_tables

# Roles authorized to submit to each manual-entry feed; None allows any employee.
SUBMITTER_ROLES = {"product_requests": intake.CATALOGUE_ROLES, "sale_requests": None}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required values missing from the bulk-load rows."""
    return audits.find_missing_values(read_table(spark, data_dir, "import_rows"))


def normalize_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each bulk-load sex, type and role value is normalized, defaulted or rejected."""
    return audits.resolve_enum_values(read_table(spark, data_dir, "import_rows"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numbers and dates in the bulk-load rows and report the columns that fail."""
    return audits.parse_typed_values(read_table(spark, data_dir, "import_rows"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line requests with a duplicate (sale, product) key and the line that owns the key."""
    return audits.find_key_collisions(
        *read_tables(spark, data_dir, "item_requests", "sale_items")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations in the stored tables."""
    tables = read_tables(spark, data_dir, *STORED_TABLES)
    return audits.find_foreign_key_violations(dict(zip(STORED_TABLES, tables)))


def lookup_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up who submitted each product and sale request and whether their role is authorized."""

    def lookup_submitters(feed: str) -> DataFrame:
        requests, employees = read_tables(spark, data_dir, feed, "employees")
        return intake.authorize_by_role(
            requests.select("seq", "employee_id").distinct(),
            employees,
            SUBMITTER_ROLES[feed],
        ).select(
            lit(feed).alias("feed"),
            "seq",
            "employee_id",
            "found",
            col("employee_name").alias("name"),
            upper("role").alias("role_upper"),
            "allowed",
        )

    return reduce(DataFrame.unionByName, map(lookup_submitters, SUBMITTER_ROLES))


def customer_age_audit(
    spark: SparkSession, data_dir: str, on: date = date(2025, 3, 31)
) -> DataFrame:
    """Find customers whose stored age does not match their birth date as of the audit date."""
    return audits.find_age_mismatches(read_table(spark, data_dir, "customers"), on)


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales re-entered under another id, which inflate revenue and rewards."""
    return audits.repeated_sales(
        *read_tables(spark, data_dir, "sale_headers", "sale_items")
    )
