"""Ingestion jobs for bulk imports, new products, sales and sale lines.

Each job atomically commits the accepted rows to the target table, the raw rejected rows to a
quarantine table with a reason, and a receipt for every request. Requests that already have a
receipt are skipped, so ingestion is idempotent and a feed can be redelivered or appended to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.operators import intake
from tillbook.session import checkpoint, create_empty_df
from tillbook.sources.schemas import MASTER_TABLES, SCHEMAS
from tillbook.sources.shop import Change, Shop
from tillbook.sources.tables import read_table


def unseen(shop: Shop, requests: DataFrame, log_table: str) -> DataFrame | None:
    """Return the requests whose ``seq`` is not in ``log_table``, or None if all are logged."""
    if not shop.has(log_table):
        return requests
    min_seq = requests.agg(F.min("seq")).first()[0]
    # The lower bound lets Parquet statistics skip the log's older files.
    recent_log = shop.table(log_table).where(col("seq") >= lit(min_seq))
    new_requests = checkpoint(requests.join(recent_log, "seq", "left_anti"))
    return None if new_requests.isEmpty() else new_requests


@dataclass(frozen=True)
class IngestionPipeline:
    """Pipeline that ingests ``feed`` into ``table``, using ``decide`` to accept or reject requests.

    ``rival`` names another pipeline on the same feed; requests it has processed are skipped.
    """

    name: str
    feed: str
    table: str
    decide: Callable[[Shop, DataFrame], DataFrame]
    rival: str | None = None

    @property
    def receipts(self) -> str:
        """Name of the decision log table and of the watermark that tracks its latest ``batch``."""
        return f"{self.name}_receipts"

    @property
    def quarantine(self) -> str:
        """Name of the table that stores rejected requests with their raw values and ``reason``."""
        return f"{self.name}_quarantine"

    def change(self, shop: Shop, requests: DataFrame) -> Change:
        """Build the change set that ingests the requests."""
        decisions = self.decisions(shop, requests)
        return (
            Change()
            if decisions is None
            else self.record(decisions, self.next_batch(shop))
        )

    def decisions(self, shop: Shop, requests: DataFrame) -> DataFrame | None:
        """Return the decisions for unprocessed requests, or None if all have been processed."""
        if "target_table" in requests.columns:
            requests = requests.where(col("target_table") == self.table)
        if self.rival:
            remaining_requests = unseen(shop, requests, f"{self.rival}_receipts")
            requests = (
                requests.limit(0) if remaining_requests is None else remaining_requests
            )
        new_requests = unseen(shop, requests, self.receipts)
        return None if new_requests is None else self.decide(shop, new_requests)

    def next_batch(self, shop: Shop) -> int:
        """Return the next batch number."""
        return shop.mark(self.receipts) + 1

    def record(self, decisions: DataFrame, batch: int) -> Change:
        """Build the change set that routes decisions to the target, quarantine and receipts."""
        is_accepted = col("reason").isNull()
        watermarks = {self.receipts: batch}
        if "id" in decisions.columns and (
            last_id := decisions.agg(F.max("id")).first()[0]
        ):
            watermarks[_last_id_watermark_key(self.table)] = last_id
        return Change(
            append={
                self.table: decisions.where(is_accepted).select(
                    SCHEMAS[self.table].names
                ),
                self.quarantine: decisions.where(~is_accepted).select(
                    "raw.*", "reason"
                ),
                self.receipts: decisions.drop("raw").withColumn("batch", lit(batch)),
            },
            marks=watermarks,
        )

    def run(self, shop: Shop, data_dir: str) -> DataFrame:
        """Ingest the feed from ``data_dir`` and return all receipts to date."""
        shop.commit(self.change(shop, read_table(shop.spark, data_dir, self.feed)))
        return shop.table(self.receipts)


def read_max_id_rows(shop: Shop, table: str) -> DataFrame:
    """Read the rows needed to find a table's maximum id: those at or above its id watermark."""
    last_id = shop.mark(_last_id_watermark_key(table))
    return (
        shop.table(table).where(col("id") >= last_id) if last_id else shop.table(table)
    )


def _last_id_watermark_key(table: str) -> str:
    return f"last id of {table}"


def _build_import_pipeline(table: str) -> IngestionPipeline:
    return IngestionPipeline(
        f"{table}_import",
        "import_rows",
        table,
        lambda shop, rows: intake.load_table(
            rows, table, read_max_id_rows(shop, table)
        ),
    )


IMPORT_PIPELINES = {table: _build_import_pipeline(table) for table in MASTER_TABLES}
PRODUCT_PIPELINE = IngestionPipeline(
    "product_request",
    "product_requests",
    "products",
    lambda shop, rows: intake.register_products(
        rows, shop.table("employees"), read_max_id_rows(shop, "products")
    ),
)
SALE_PIPELINE = IngestionPipeline(
    "sale_request",
    "sale_requests",
    "sale_headers",
    lambda shop, rows: intake.register_sales(
        rows,
        *shop.tables("employees", "customers"),
        read_max_id_rows(shop, "sale_headers"),
    ),
    rival="checkout",
)
CHECKOUT_PIPELINE = IngestionPipeline(
    "checkout",
    "sale_requests",
    "sale_headers",
    lambda shop, rows: intake.checkout_sales(
        rows,
        *shop.tables("employees", "customers", "products"),
        read_max_id_rows(shop, "sale_headers"),
    ),
    rival=SALE_PIPELINE.name,
)
ITEM_PIPELINE = IngestionPipeline(
    "item_request",
    "item_requests",
    "sale_items",
    lambda shop, rows: intake.register_sale_items(
        rows, *shop.tables("sale_items", "sale_headers", "products")
    ),
)

# Log of the sale lines created at checkout. It shares its ``batch`` counter with ITEM_PIPELINE.
CHECKOUT_LINES = "checkout_lines"
LINE_SOURCES = (ITEM_PIPELINE.receipts, CHECKOUT_LINES)


def new_lines(
    shop: Shop, consumer: str, sources: Sequence[str] = LINE_SOURCES
) -> DataFrame:
    """Return the registered sale lines that ``consumer`` has not processed yet."""
    lines = create_empty_df(shop.spark, SCHEMAS["sale_items"].toNullable())
    is_new = col("reason").isNull() & (col("batch") > shop.mark(consumer))
    if shop.mark(consumer) < shop.mark(ITEM_PIPELINE.receipts):
        for source in filter(shop.has, sources):
            lines = lines.union(shop.table(source).where(is_new).select(lines.columns))
    return lines


def consume_new_lines(
    shop: Shop,
    consumer: str,
    process_batch: Callable[[DataFrame, int], Change],
    sources: Sequence[str] = LINE_SOURCES,
) -> None:
    """Apply ``process_batch`` to the :func:`new_lines` and commit the resulting change set.

    Rewards, stock and summaries consume the lines independently. The consumer's watermark advances
    in the same commit, so each line is processed exactly once. ``process_batch`` also receives the
    new watermark.
    """
    latest_batch = shop.mark(ITEM_PIPELINE.receipts)
    if shop.mark(consumer) < latest_batch:
        lines = new_lines(shop, consumer, sources)
        shop.commit(
            process_batch(lines, latest_batch) | Change(marks={consumer: latest_batch})
        )


def load_customers(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Bulk-load customers from raw text and return each row's id and values, or its violations."""
    return _run_import("customers", Shop.open(spark, data_dir, shop_dir), data_dir)


def load_employees(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Bulk-load employees from raw text and return each row's id and values, or its violations."""
    return _run_import("employees", Shop.open(spark, data_dir, shop_dir), data_dir)


def load_products(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Bulk-load products from raw text and return each row's id and values, or its violations."""
    return _run_import("products", Shop.open(spark, data_dir, shop_dir), data_dir)


def register_products(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Ingest products submitted by managers or the CEO and return each request's status."""
    return build_outcome_report(
        PRODUCT_PIPELINE.run(Shop.open(spark, data_dir, shop_dir), data_dir)
    )


def register_sales(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Ingest sales entered manually by staff and return each request's status."""
    return build_outcome_report(
        SALE_PIPELINE.run(Shop.open(spark, data_dir, shop_dir), data_dir)
    )


def register_sale_items(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Ingest sale lines, enforcing unique and foreign keys, and return each request's status."""
    receipts = ITEM_PIPELINE.run(Shop.open(spark, data_dir, shop_dir), data_dir)
    status = coalesce("reason", lit("accepted")).alias("status")
    return receipts.select(
        "seq", status, "sale_id", "product_id", "quantity", "unit_price"
    )


def build_outcome_report(
    receipts: DataFrame, column: str = "status", if_accepted: str = "accepted"
) -> DataFrame:
    """Format receipts as a report: stored values if accepted, otherwise only the reason."""
    value_cols = receipts.drop("seq", "reason", "batch").columns
    return receipts.select(
        "seq",
        coalesce("reason", lit(if_accepted)).alias(column),
        *(when(col("reason").isNull(), col(name)).alias(name) for name in value_cols),
    )


def _run_import(table: str, shop: Shop, data_dir: str) -> DataFrame:
    return build_outcome_report(
        IMPORT_PIPELINES[table].run(shop, data_dir), column="violations", if_accepted=""
    )
