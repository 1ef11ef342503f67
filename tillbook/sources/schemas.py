"""Declared schemas of the shop's stored tables and of the feeds that change them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillbook.functions.money import AMOUNT_TYPE, PRICE_TYPE

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()


def _build_schema(required: Collection[str], **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, kind, nullable=name not in required)
            for name, kind in columns.items()
        ]
    )


STORED_TABLES = {
    "customers": _build_schema(
        {"id", "name", "sex", "age"},
        id=ID,
        name=TEXT,
        sex=TEXT,
        age=INT,
        birth_date=DATE,
    ),
    "products": _build_schema(
        {"id", "name", "type", "price", "stock"},
        id=ID,
        name=TEXT,
        type=TEXT,
        price=PRICE_TYPE,
        stock=INT,
        description=TEXT,
    ),
    "employees": _build_schema(
        {"id", "sex", "role", "salary"},
        id=ID,
        name=TEXT,
        age=INT,
        sex=TEXT,
        role=TEXT,
        salary=PRICE_TYPE,
        birth_date=DATE,
    ),
    "sale_headers": _build_schema(
        {"id"},
        id=ID,
        customer_id=ID,
        seller_id=ID,
        sale_date=DATE,
    ),
    "sale_items": _build_schema(
        {"seq", "sale_id", "product_id"},
        seq=ID,
        sale_id=ID,
        product_id=ID,
        quantity=INT,
        unit_price=PRICE_TYPE,
    ),
    "special_customers": _build_schema(
        {"id"},
        id=ID,
        name=TEXT,
        sex=TEXT,
        age=INT,
        customer_id=ID,
        cashback=AMOUNT_TYPE,
    ),
    "special_employees": _build_schema(
        {"employee_id"},
        employee_id=ID,
        name=TEXT,
        role=TEXT,
        bonus=AMOUNT_TYPE,
    ),
}

# ``seq`` numbers a feed's requests in the order they were made. Rows that share one are copies.
FEEDS = {
    "import_rows": _build_schema(
        {"seq", "target_table", "column_list"},
        seq=ID,
        target_table=TEXT,
        column_list=TEXT,
        name=TEXT,
        sex=TEXT,
        age=TEXT,
        birth_date=TEXT,
        role=TEXT,
        salary=TEXT,
        type=TEXT,
        price=TEXT,
        stock=TEXT,
        description=TEXT,
    ),
    "product_requests": _build_schema(
        {"seq"},
        seq=ID,
        employee_id=TEXT,
        name=TEXT,
        description=TEXT,
        stock=TEXT,
        price=TEXT,
    ),
    "sale_requests": _build_schema(
        {"seq"},
        seq=ID,
        employee_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        sale_date=TEXT,
    ),
    "item_requests": _build_schema(
        {"seq"},
        seq=ID,
        sale_id=ID,
        product_id=ID,
        quantity=INT,
        unit_price=PRICE_TYPE,
    ),
    "cashback_updates": _build_schema(
        {"seq"},
        seq=ID,
        customer_id=ID,
        cashback=AMOUNT_TYPE,
    ),
}

SCHEMAS = STORED_TABLES | FEEDS

# The tables that bulk imports may fill.
MASTER_TABLES = ("customers", "products", "employees")

# Allowed values of the enumerated columns. The first one is the default.
ENUMS = {
    "customers": {"sex": ("M", "F")},
    "products": {"type": ("Peixe", "Planta", "Acessorio")},
    "employees": {"sex": ("m", "f", "o"), "role": ("vendedor", "gerente", "CEO")},
}
DEFAULT_PRODUCT_TYPE = ENUMS["products"]["type"][0]

# Longest allowed text per column, in code points.
MAX_LENGTHS = {"name": 100}

# A product appears at most once in a sale.
SALE_ITEM_KEY = ("sale_id", "product_id")

# (child table, column) and the table whose id it refers to.
FOREIGN_KEYS = {
    ("sale_headers", "customer_id"): "customers",
    ("sale_headers", "seller_id"): "employees",
    ("sale_items", "sale_id"): "sale_headers",
    ("sale_items", "product_id"): "products",
    ("special_customers", "customer_id"): "customers",
}
