"""Generate a small shop dataset of edge cases. All names and texts are synthetic.

Only the schema guarantees hold: required columns are non-null, a stored table's first column is
unique, and feed rows that share a ``seq`` are exact duplicates. The data otherwise has duplicate
keys, orphaned foreign keys, extreme values, ties, and skew: one seller, customer and product each
account for a third of the rows.
"""

from __future__ import annotations

import random
import unicodedata

from tillbook.sources.schemas import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
INT_MAX = 2**31 - 1

# Deliberately malformed or borderline raw input values.
INTEGERS = [
    "0",
    "-3",
    "+41",
    "007",
    " 12\t",
    f"{NBSP}5\n",
    "\N{IDEOGRAPHIC SPACE}8",
    "2147483647",
    "2147483648",
    "-2147483648",
    "0" * 30 + "9",
    "1.0",
    "1e3",
    "1 2",
    "",
    " ",
    "+",
    "dez",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "\N{ZERO WIDTH SPACE}4",
    "0x1F",
    "1_000",
    None,
]
PRICES = [
    "12.5",
    "0.005",
    "-0.005",
    "2.674999999999",
    "+007.10",
    " 3 ",
    "99999999.994",
    "99999999.995",
    "100000000",
    "9" * 45,
    "1,50",
    "R$ 4",
    ".5",
    "5.",
    "1e2",
    "NaN",
    "",
    None,
]
DAYS = [
    "2024-02-29",
    "2023-02-29",
    " 2025-01-05\r\n",
    "1000-01-01",
    "0999-12-31",
    "1582-10-10",
    "1500-02-29",
    "9999-12-31",
    "2024-1-05",
    "05/01/2024",
    "2024-13-01",
    "2024-01-05 10:00",
    "2024",
    "",
    None,
]
NAMES = [
    "Iara",
    "  Téo ",
    "",
    " ",
    "x" * 100,
    "x" * 101,
    "\N{FISH}" * 100,
    "\N{FISH}" * 101,
    None,
]
SEXES = ["M", "f", " F ", "o", "O", "x", "", None]
TYPES = ["Peixe", "PLANTA", " acessorio\t", "Acessório", "", None]
ROLES = ["vendedor", "Gerente", "ceo ", "caixa", "", None]

DESCRIPTIONS = [
    "Ração fina",
    "RAÇÃO FINA",
    "Racao fina",
    unicodedata.normalize("NFD", "Ração fina"),
    "Ração fina ",
    'Diz "olá",\r\nem duas\\linhas',
    "",
    "null",
    " \N{FISH}é" * 80,
    None,
]
PEOPLE = [
    "Zia Vemo",
    "ZIA  VEMO",
    "Ziá Vemo",
    "Zia Vemos",
    "Zia Vumos",
    "Zia Vmeo",
    "Xia Vemo",
    "ia Vemo",
    f"Zia{NBSP}Vemo",
    "A",
    "B",
    "Ab",
    "",
    " ",
    "Зиа Вемо",
    "Зиа Вено",
    "\N{FISH}a",
    "\N{BLOWFISH}a",
]
SALE_DAYS = [
    "2023-01-10",
    "2023-12-31",
    "2024-01-01",
    "2024-01-07",
    "2024-01-08",
    "2024-01-28",
    "2024-01-29",
    "2024-02-29",
    "2024-06-30",
    "2024-07-01",
    "2024-09-30",
    "2024-10-01",
    "2024-10-02",
    "2024-10-03",
    "2024-11-30",
    "2024-12-01",
    "2024-12-31",
    "2025-01-01",
    "1200-05-05",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-5, 3 * count), count)

    def pick_fk(parent_ids: list[int], nullable: bool = True) -> int | None:
        unmatched_ids = [10**12, 10**12 + 1] + [None] * nullable
        return rng.choices(
            [parent_ids[0], pick(parent_ids), pick(unmatched_ids)], [33, 60, 7]
        )[0]

    def pick_raw_fk(parent_ids: list[int]) -> str | None:
        formats = ["{}", "{}", "{}", " {:+05d}\n", "{}.0", "9999999999999999999{}"]
        return (
            pick(formats).format(pick_fk(parent_ids, nullable=False))
            if rng.random() < 0.9
            else None
        )

    def pick_value(default: str, edge_cases: list) -> str | None:
        return default if rng.random() < 0.6 else pick(edge_cases)

    def make_feed(count: int, make_row) -> list:
        rows = [(seq, *make_row()) for seq in [*sample_ids(count), -(2**63), 2**63 - 1]]
        rows += rng.choices(rows, k=count // 10) + [rows[0]] * (count // 3)
        return rng.sample(rows, len(rows))

    def make_line_item(nullable: bool) -> tuple:
        return (
            pick_fk(sale_ids, nullable),
            pick_fk(product_ids, nullable),
            pick([1, 1, 1, 2, 2, 5, 0, -1, -4, None]),
            pick([10, 10, 25, 100, 100, 250, "0.25", 0, -10, None]),
        )

    def make_import_row() -> tuple:
        values = {
            "name": pick_value("Iara", NAMES),
            "sex": pick_value("m", SEXES),
            "age": pick_value("30", INTEGERS),
            "birth_date": pick_value("1990-05-17", DAYS),
            "role": pick_value("CEO", ROLES),
            "salary": pick_value("1800", PRICES),
            "type": pick_value("Planta", TYPES),
            "price": pick_value("9.90", PRICES),
            "stock": pick_value("3", INTEGERS),
            "description": pick(DESCRIPTIONS),
        }
        column_names = [
            pick([name, name, name, f" {name}", name.upper()]) for name in values
        ]
        target = pick(
            ["customers", "products", "employees"] * 4 + ["Customers", "sale_headers"]
        )
        return (
            target,
            ",".join(column_names),
            *(values[n] for n in SCHEMAS["import_rows"].names[3:]),
        )

    customer_ids = sample_ids(70)
    product_ids = sample_ids(45)
    employee_ids = sample_ids(12)
    sale_ids = sample_ids(160)
    sale_headers = [
        (sale_id, pick_fk(customer_ids), pick_fk(employee_ids), pick(SALE_DAYS))
        for sale_id in sale_ids
    ]
    line_items = [make_line_item(nullable=False) for _ in range(700)]
    for duplicate_id, header in enumerate(
        rng.choices(sale_headers[1:], k=25), start=1000
    ):
        sale_headers.append((duplicate_id, *header[1:]))
        original_items = [rest for sale_id, *rest in line_items if sale_id == header[0]]
        line_items += [
            (duplicate_id, *rest) for rest in original_items if rng.random() < 0.9
        ]
    balances = [5, 5, "7.50", 20, -1, None, None]
    return {
        "customers": [
            (
                customer_id,
                pick(PEOPLE),
                pick("MF"),
                pick([34, 35, 35, -1, -10, INT_MAX, -INT_MAX]),
                pick(
                    [
                        "1990-03-31",
                        "1990-04-01",
                        "1900-01-01",
                        "1900-01-01",
                        "2030-01-01",
                        None,
                    ]
                ),
            )
            for customer_id in customer_ids
        ],
        "products": [
            (
                product_id,
                pick(["Neon", "Musgo", ""]),
                pick(["Peixe", "peixe", "Planta", "Acessorio"]),
                pick([10, 25, 0, -1]),
                pick([0, 3, 10, 10, 40, -2, INT_MAX]),
                pick(DESCRIPTIONS),
            )
            for product_id in product_ids
        ],
        "employees": [
            (
                employee_id,
                pick(["Rui", "Rui", None]),
                pick([40, None]),
                pick("mfo"),
                pick(
                    [
                        "vendedor",
                        "Vendedor",
                        "vendedor ",
                        "gerente",
                        "gerente",
                        "CEO",
                        "ceo",
                    ]
                ),
                pick(["1850.50", "1850.50", "-1850.50", "0.10", 3000, 96_000_000]),
                None,
            )
            for employee_id in employee_ids
        ],
        "sale_headers": sale_headers,
        "sale_items": [
            (seq * 10**15, *row)
            for seq, row in zip(sample_ids(len(line_items)), line_items)
        ],
        "special_customers": [
            (
                member_id,
                pick(["Eva", None]),
                None,
                None,
                pick_fk(customer_ids),
                pick([0, *balances]),
            )
            for member_id in sample_ids(40)
        ],
        "special_employees": [
            (employee_id, None, "caixa", pick([51, None]))
            for employee_id in [*employee_ids[-3:], 10**12]
        ],
        "import_rows": make_feed(600, make_import_row),
        "product_requests": make_feed(
            400,
            lambda: (
                pick_raw_fk(employee_ids),
                pick(NAMES),
                pick(DESCRIPTIONS),
                pick_value("3", INTEGERS),
                pick_value("9.90", PRICES),
            ),
        ),
        "sale_requests": make_feed(
            300,
            lambda: (
                pick_raw_fk(employee_ids),
                pick_raw_fk(customer_ids),
                "?",
                pick_value("2025-02-03", DAYS),
            ),
        ),
        "item_requests": make_feed(500, lambda: make_line_item(nullable=True)),
        "cashback_updates": make_feed(
            200, lambda: (pick_fk(customer_ids), pick([0, *balances * 3]))
        ),
    }
