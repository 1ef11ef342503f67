"""Catalog report views that stay up to date across sessions as a shop changes.

Sessions within an application share a catalog; separate applications need a shared metastore.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.plans.intake import ITEM_PIPELINE
from tillbook.plans.loyalty import edit_balances
from tillbook.sources.shop import Change, Shop
from tillbook.sources.tables import read_table

VIEWS_BEFORE_SNAPSHOT = "report_views_before"

# Catalog views must be defined in SQL, so these duplicate the three ``operators.totals`` reports.
_PARTY_TOTALS_SQL = """
    SELECT {party} AS id, CAST(sum(amount) AS DECIMAL(18, 2)) AS {total}
    FROM (SELECT sale_id AS id, sum(quantity * unit_price) AS amount FROM $sale_items GROUP BY ALL)
    JOIN $sale_headers USING (id)
    GROUP BY {party}
"""
REPORT_VIEWS = {
    "product_totals": """
        SELECT product_id, name, units, revenue
        FROM (SELECT product_id, sum(quantity) AS units,
                     CAST(sum(quantity * unit_price) AS DECIMAL(18, 2)) AS revenue
              FROM $sale_items GROUP BY product_id)
        JOIN $products ON id = product_id
    """,
    "special_customer_spend": f"""
        SELECT id, name, total_spent
        FROM ({_PARTY_TOTALS_SQL.format(party="customer_id", total="total_spent")})
        JOIN (SELECT DISTINCT customer_id AS id FROM $special_customers) USING (id)
        JOIN $customers USING (id)
    """,
    "employee_sales_totals": f"""
        SELECT id, name, total_sales
        FROM ({_PARTY_TOTALS_SQL.format(party="seller_id", total="total_sales")})
        JOIN $employees USING (id)
    """,
}


def publish_report_views(shop: Shop, database: str | None = None) -> str:
    """Publish the three reports as views in a catalog database and return the database name.

    Once published, the views are refreshed by every job or stream that modifies the shop, in any
    session. The default database name is derived from a hash of the shop's path.
    """
    database = database or f"shop_{hashlib.sha256(shop.path.encode()).hexdigest()[:12]}"
    watermark_key = f"views in {database}"
    if shop.mark(watermark_key):
        shop.refresh_views()
    else:
        views = {f"{database}.{name}": query for name, query in REPORT_VIEWS.items()}
        shop.commit(Change(views=views, marks={watermark_key: 1}))
    return database


def live_report_views(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the report views, apply new lines and balance edits, and return view snapshots.

    Stage ``before`` is the snapshot taken when this job first ran on the shop; stage ``after``
    is the current contents of the views.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    database = publish_report_views(shop, database)
    if not shop.has(VIEWS_BEFORE_SNAPSHOT):
        shop.commit(
            Change(
                replace={
                    VIEWS_BEFORE_SNAPSHOT: _snapshot_views(spark, database, "before")
                }
            )
        )
    ITEM_PIPELINE.run(shop, data_dir)
    shop.commit(edit_balances(shop, read_table(spark, data_dir, "cashback_updates")))
    return shop.table(VIEWS_BEFORE_SNAPSHOT).union(
        _snapshot_views(spark, database, "after")
    )


def _snapshot_views(spark: SparkSession, database: str, stage: str) -> DataFrame:
    """Union all report views, assuming each has its ID column first and its amount column last."""

    def read_view(name: str) -> DataFrame:
        view = spark.table(f"{database}.{name}")
        units_col = "units" if "units" in view.columns else lit(None).cast("bigint")
        id_col, *_, amount_col = view.columns
        return view.select(lit(stage), lit(name), id_col, "name", units_col, amount_col)

    snapshot = reduce(DataFrame.union, map(read_view, REPORT_VIEWS))
    return snapshot.toDF("stage", "view_name", "id", "name", "units", "amount")
