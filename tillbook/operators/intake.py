"""Validate incoming requests before they are written to the stored tables.

The loading and registering functions return one validation result per distinct request: its
``seq``, the target table's columns, ``reason`` (null if accepted) and ``raw``, the original
request. The table's columns are meaningful only on accepted rows. Results are checkpointed, so
they are cheap to split and write to several outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnull,
    left,
    lit,
    nullif,
    split,
    struct,
    when,
)

from tillbook.functions.parsing import parse
from tillbook.functions.text import strip
from tillbook.operators import constraints
from tillbook.operators.constraints import ConstraintType, violates
from tillbook.operators.joins import (
    broadcast_if_small,
    build_id_range_filter,
    get_referenced_ids,
)
from tillbook.operators.ordered import assign_ids, add_running_total
from tillbook.session import checkpoint
from tillbook.sources.schemas import (
    DEFAULT_PRODUCT_TYPE,
    ENUMS,
    ID,
    MAX_LENGTHS,
    SALE_ITEM_KEY,
    SCHEMAS,
)

# Roles authorized to add products to the catalogue.
CATALOGUE_ROLES = ("gerente", "CEO")

OUT_OF_STOCK = "out_of_stock"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Redelivered requests are identical in all columns."""
    return requests.distinct()


def is_omitted(column: str) -> Column:
    """Return whether a bulk-load row omits the column. An explicit null is not an omission."""
    return col(column).isNull() & ~array_contains(split("column_list", ","), column)


def lookup_employees(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Parse the raw ``employee_id`` and add ``found``, ``employee_name`` and ``role``."""
    employee_lookup = employees.select(
        col("id").alias("employee_id"),
        lit(True).alias("found"),
        col("name").alias("employee_name"),
        "role",
    )
    parsed = requests.withColumn("employee_id", parse("employee_id", ID))
    return parsed.join(
        broadcast_if_small(employee_lookup), "employee_id", "left"
    ).fillna({"found": False})


def authorize_by_role(
    requests: DataFrame,
    employees: DataFrame,
    roles: Sequence[str] | None = CATALOGUE_ROLES,
) -> DataFrame:
    """Look up each submitter and add ``allowed``. ``roles=None`` allows any known employee."""
    has_role = lit(True) if roles is None else col("role").isin(*roles)
    return lookup_employees(requests, employees).withColumn(
        "allowed", col("found") & has_role
    )


def load_table(import_rows: DataFrame, table: str, existing: DataFrame) -> DataFrame:
    """Validate the bulk-load rows for a master table; ``reason`` lists the failing columns."""
    fields = [field for field in SCHEMAS[table] if field.name != "id"]
    defaults = {
        name: when(is_omitted(name), enum_values[0]).otherwise(col(name))
        for name, enum_values in ENUMS[table].items()
    }
    checked = (
        _deduplicate_with_raw(import_rows.where(col("target_table") == table))
        .withColumns(defaults)
        .transform(
            constraints.check_not_null, [f.name for f in fields if not f.nullable]
        )
        .transform(constraints.check_lengths, MAX_LENGTHS)
        .transform(constraints.normalize_enums, ENUMS[table])
        .transform(constraints.coerce_types, fields)
    )
    return _assign_accepted_ids(
        checked, nullif(constraints.failing_columns(), lit("")), table, existing
    )


def register_products(
    requests: DataFrame, employees: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate new products. A missing name defaults to the truncated description."""
    schema = SCHEMAS["products"]
    description = strip("description")
    name = coalesce(
        nullif(strip("name"), lit("")), left(description, lit(MAX_LENGTHS["name"]))
    )
    checked = (
        authorize_by_role(_deduplicate_with_raw(requests), employees)
        .withColumns({"name": name, "description": description})
        .withColumn("type", lit(DEFAULT_PRODUCT_TYPE))
        .transform(constraints.check_lengths, MAX_LENGTHS)
        .transform(constraints.coerce_types, [schema["stock"], schema["price"]])
    )
    reason = (
        when(~col("found"), "unknown_employee")
        .when(~col("allowed"), "forbidden")
        .when(col("stock").isNull(), "bad_stock")
        .when(col("price").isNull(), "bad_price")
        .when(col("name").isNull() | violates(ConstraintType.LENGTH), "bad_name")
    )
    return _assign_accepted_ids(checked, reason, "products", products)


def register_sales(
    requests: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
    sale_headers: DataFrame,
) -> DataFrame:
    """Validate new sales. The submitter is the seller; customer and date are optional."""
    schema = SCHEMAS["sale_headers"]
    requested_ids = requests.select(parse("customer_id", ID).alias("customer_id"))
    customer_ids = get_referenced_ids(customers, requested_ids, col("customer_id"))
    checked = (
        lookup_employees(_deduplicate_with_raw(requests), employees)
        .withColumnRenamed("employee_id", "seller_id")
        .transform(
            constraints.coerce_types, [schema["customer_id"], schema["sale_date"]]
        )
        .transform(
            constraints.check_foreign_keys, {"customer_id": customer_ids}, requested_ids
        )
    )
    reason = (
        when(~col("found"), "unknown_employee")
        .when(violates(ConstraintType.TYPE, "customer_id"), "bad_customer")
        .when(violates(ConstraintType.TYPE, "sale_date"), "bad_date")
        .when(violates(ConstraintType.FOREIGN_KEY), "unknown_customer")
    )
    return _assign_accepted_ids(checked, reason, "sale_headers", sale_headers)


def register_sale_items(
    requests: DataFrame,
    sale_items: DataFrame,
    sale_headers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Validate new sale lines, accepting the first valid request per sale and product."""
    id_range_filter = build_id_range_filter(requests, "sale_id")
    sale_items = sale_items.where(id_range_filter("sale_id"))
    sale_ids = get_referenced_ids(
        sale_headers.where(id_range_filter("id")), requests, col("sale_id")
    )
    parents = {"sale_id": sale_ids, "product_id": products}
    # Requests with the same key share both foreign keys, so uniqueness can be checked first.
    checked = (
        deduplicate_requests(requests)
        .transform(constraints.check_not_null, SALE_ITEM_KEY)
        .transform(constraints.check_not_negative, ["quantity", "unit_price"])
        .transform(constraints.check_unique, sale_items, SALE_ITEM_KEY, "seq")
        .transform(constraints.check_foreign_keys, parents, requests)
    )
    reason = (
        when(violates(ConstraintType.REQUIRED), "missing_key")
        .when(violates(ConstraintType.SIGN), "negative")
        .when(violates(ConstraintType.FOREIGN_KEY, "sale_id"), "unknown_sale")
        .when(violates(ConstraintType.FOREIGN_KEY, "product_id"), "unknown_product")
        .when(~col("holder.is_new"), "already_stored")
        .when(violates(ConstraintType.UNIQUE), "duplicate")
    )
    results = checkpoint(checked.select(*requests.columns, reason.alias("reason")))
    return results.withColumn("raw", struct(*requests.columns))


def checkout_sales(
    requests: DataFrame,
    employees: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sale_headers: DataFrame,
) -> DataFrame:
    """Validate single-unit sales, including ``product_id``, ``unit_price`` and ``stock_after``.

    Valid requests for a product are accepted in ``seq`` order until it is out of stock.
    """
    schema = SCHEMAS["sale_headers"]
    typed_fields = [
        schema["customer_id"],
        schema["sale_date"],
        SCHEMAS["sale_items"]["product_id"],
    ]
    customer_ids = get_referenced_ids(customers, requests, parse("customer_id", ID))
    inventory = products.select("id", "price", "stock").toDF(
        "product_id", "unit_price", "stock"
    )
    invalid_reason = (
        when(~col("found"), "unknown_employee")
        .when(violates(ConstraintType.TYPE, "sale_date"), "bad_date")
        .when(
            violates(ConstraintType.TYPE, "customer_id")
            | violates(ConstraintType.FOREIGN_KEY),
            "unknown_customer",
        )
        .when(col("stock").isNull(), "unknown_product")
    )
    checked = checkpoint(
        lookup_employees(_deduplicate_with_raw(requests), employees)
        .withColumnRenamed("employee_id", "seller_id")
        .transform(constraints.coerce_types, typed_fields)
        .transform(constraints.check_foreign_keys, {"customer_id": customer_ids})
        .join(inventory, "product_id", "left")
        .withColumn("invalid", invalid_reason)
        .drop(constraints.VIOLATIONS_COLUMN, "found", "employee_name", "role")
    )
    ranked = add_running_total(
        checked.where(isnull("invalid")), "product_id", lit(1), "turn"
    )
    combined = ranked.unionByName(
        checked.dropna(subset="invalid"), allowMissingColumns=True
    )
    combined = combined.withColumn(
        "stock_after", (col("stock") - col("turn")).try_cast("int")
    )
    reason = coalesce("invalid", when(col("turn") > col("stock"), OUT_OF_STOCK))
    line_columns = ("product_id", "unit_price", "stock_after")
    return _assign_accepted_ids(
        combined, reason, "sale_headers", sale_headers, also=line_columns
    )


def _deduplicate_with_raw(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(requests).withColumn("raw", struct(*requests.columns))


def _assign_accepted_ids(
    checked: DataFrame,
    reason: Column,
    table: str,
    existing: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """Assign ids to accepted rows in ``seq`` order; rejected rows sort last and consume no ids."""
    value_columns = [name for name in (*SCHEMAS[table].names, *also) if name != "id"]
    results = checked.select(
        "seq", *value_columns, reason.alias("reason"), "raw"
    ).withColumn("rejected", col("reason").isNotNull())
    # Checkpoint so the checks run only once: sorting reads its input twice, first to sample it.
    return assign_ids(checkpoint(results), existing, ["rejected", "seq"]).select(
        "seq",
        when(~col("rejected"), col("id")).alias("id"),
        *value_columns,
        "reason",
        "raw",
    )
