"""Shop-wide jobs: rebuild, migration and the end-to-end batch run."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillbook.operators import migration
from tillbook.operators.intake import load_table
from tillbook.operators.lines import compute_sale_amounts
from tillbook.operators.totals import aggregate_by_product
from tillbook.plans import checkout, intake, loyalty, rankings, totals
from tillbook.session import (
    checkpoint,
    computed_once,
    create_empty_df,
    new_scratch_path,
)
from tillbook.sources.schemas import STORED_TABLES
from tillbook.sources.shop import Change, Shop
from tillbook.sources.tables import SALES_TABLES, read_table, read_tables

logger = logging.getLogger(__name__)

# Each step depends only on data committed by earlier steps.
BATCH_STEPS = (
    intake.load_employees,
    intake.load_customers,
    intake.load_products,
    intake.register_products,
    intake.register_sales,
    checkout.sell_requested_items,
    loyalty.purge_zero_cashback,
)
REPORTS_WATERMARK = "reports"
MIGRATED_WATERMARK = "migrated"
MIGRATION_REPORT = "migration_report"


class ReconciliationError(RuntimeError):
    """Raised when migrated row counts or amounts do not match the source export."""


def rebuild_shop_tables(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Rebuild a shop from the bulk-load rows alone and return loaded and rejected row counts.

    Creates all seven stored tables, leaving the sale and reward tables empty, and registers the
    SQL views. An existing shop in the directory stays readable until the new one is committed.
    """
    shop = Shop(spark, shop_dir or new_scratch_path(spark, "shop"))
    import_rows = read_table(spark, data_dir, "import_rows")
    change = Change()
    for name, schema in STORED_TABLES.items():
        empty_df = create_empty_df(spark, schema)
        if name in intake.IMPORT_PIPELINES:
            change |= intake.IMPORT_PIPELINES[name].record(
                load_table(import_rows, name, empty_df), batch=1
            )
        else:
            change |= Change(append={name: empty_df})
    shop.start_over(change)
    totals.register_views(spark, shop.path)

    counts = (
        shop.table(pipeline.receipts).agg(
            lit(name).alias("table_name"),
            count_if(col("reason").isNull()).alias("loaded"),
            count("reason").alias("rejected"),
        )
        for name, pipeline in intake.IMPORT_PIPELINES.items()
    )
    return reduce(DataFrame.unionByName, counts)


def migrate_shop_tables(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Migrate an export into a new shop and return row counts and amounts by status.

    Rows that violate a key constraint, and the lines of any such sales, are written to
    ``<table>_migration_quarantine``. The output is then read back and reconciled against the
    export, and the result is stored in the ``migration_report`` table. Raises ``ValueError`` if
    the target already holds a shop that was not created by a migration.
    """
    shop = Shop(spark, shop_dir or new_scratch_path(spark, "shop"))
    source_tables = dict(
        zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES))
    )
    if not shop.mark(MIGRATED_WATERMARK):
        if shop.version:
            raise ValueError(f"{shop.path} already holds a shop")
        target_tables = dict(source_tables)
        for name, df in migration.with_reasons(source_tables).items():
            target_tables[name] = df.where(isnull("reason")).drop("reason")
            target_tables[_quarantine(name)] = df.dropna(subset="reason")
        shop.commit(Change(replace=target_tables, marks={MIGRATED_WATERMARK: 1}))

    if not shop.has(MIGRATION_REPORT):
        table_pairs = (
            (name, target)
            for name in source_tables
            for target in (name, _quarantine(name))
            if shop.has(target)
        )
        report = checkpoint(
            migration.compute_control_totals(
                (name, shop.table(target)) for name, target in table_pairs
            )
        )
        if differences := migration.diff_control_totals(
            report, migration.compute_control_totals(source_tables.items())
        ).collect():
            raise ReconciliationError(f"written less exported: {differences}")
        shop.commit(Change(replace={MIGRATION_REPORT: report}))
    return shop.table(MIGRATION_REPORT)


def run_shop_batch(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Apply all five feeds to the shop, write its reports and return each table's row count.

    Processes imports first, then new products and sales, then in-stock lines with their rewards,
    and finally balance edits. Lines with insufficient stock count only as lost revenue. Each step
    commits independently and is idempotent, so an interrupted job can safely be
    rerun.
    """
    shop_dir = shop_dir or new_scratch_path(spark, "shop")
    for step in BATCH_STEPS:
        logger.info("running %s on %s", step.__name__, shop_dir)
        step(spark, data_dir, shop_dir)

    shop = Shop(spark, shop_dir)
    if shop.mark(REPORTS_WATERMARK) != shop.version:
        _write_reports(shop)
    return table_sizes(spark, shop_dir)


def table_sizes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return the row count of each table in a shop."""
    shop = Shop(spark, shop_dir)
    row_counts = (
        shop.table(name).agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name in shop.table_names()
    )
    return reduce(DataFrame.unionByName, row_counts)


def _write_reports(shop: Shop) -> None:
    """Write all reports, caching the per-sale and per-product aggregates they share."""
    items, headers = shop.tables(*SALES_TABLES)
    with computed_once(compute_sale_amounts(items, headers)), computed_once(
        aggregate_by_product(items)
    ):
        reports = totals.register_views(shop.spark, shop.path)
        for report_fn in (rankings.sales_statistics, rankings.most_and_least_sold):
            reports[report_fn.__name__] = report_fn(shop.spark, shop.path)
        tables = {f"report_{name}": df for name, df in reports.items()}
        shop.commit(Change(replace=tables, marks={REPORTS_WATERMARK: shop.version + 1}))


def _quarantine(table_name: str) -> str:
    return f"{table_name}_migration_quarantine"
