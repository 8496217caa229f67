"""Small synthetic source tables in which nearly every row is an edge case.

They cover nulls throughout, keys that differ only in case or whitespace, ties, duplicates, values on
every window boundary, and skew: one product-retailer pair accounts for a large share of the lines.
"""

import math
import random
from datetime import date, timedelta

SKUS = ["A", "A", "A", "A", "A", "a", "A ", "B", "C", "D", "E", "", "ｚ", "𝒜", None]
RETAILERS = ["RET-BRINDLEMART"] * 8 + [
    "RET-X",
    "RET_X",
    "ret-x",
    "id",
    "UNKNOWN",
    "unknown",
    "",
    "É𝒜",
    None,
]
REASONS = [
    *(
        "label_fine",
        "receiving_discrepancy",
        "damaged",
        "short_ship",
        "late_delivery",
        "pricing_error",
    )
    * 3,
    *(
        "Damaged",
        "damaged ",
        "",
        None,
        "spoilage",
        "Pallet short, ASN late",
        "overweight",
        "éUPCé",
        "aſn",
    ),
]
AMOUNTS = ["100.00", "100.00", "0.01", "0.00", "-35.55", "1250.05", "987654.32", None]
FIELDS = ["gtin14", "gtin14", "gtin14", "upc", "GTIN14", None]
ERROR_CODES = [
    "VALUE_MISSING",
    "VALUE_MISSING",
    "VALUE_MISMATCH",
    "ASN_REJECTED",
    "value_missing",
    "",
    None,
]
START_DATE = date(2023, 12, 1)

# Deliberately corrupted remittance lines, and some valid ones.
RAW_CSV_LINES = [
    "chargeback_id,retailer_id,sku,chargeback_date,amount,reason",
    '"chargeback_id",,,,,',
    "CB-1,RET-X,A,2024-03-01,12.5,damaged",
    "CB-1,RET-BRINDLEMART,A,2024-04-01,-7,label_fine",
    'CB-2,RET-X,B,2024-02-29,1.25,"crushed, ""badly"""',
    'CB-3,"","",,"",',
    "CB-4,RET-BRINDLEMART,A,2024-01-20,3.00,short_ship",
    "NEW-1,RET-BRINDLEMART,B,2024-05-01,99999999.99,pricing_error",
    "NEW-2, RET-X ,A,,0,late\n",
    'NEW-3,RET-X,A,2024-03-01,1,"' + 'long ""text"", ' * 2_000 + '"',
    ",RET-X,A,2024-03-01,1,damaged",
    *(
        f"CB-5,RET-X,A,{day},1,damaged"
        for day in ("2023-02-29", "2024-3-1", " 2024-03-01", "0000-01-01", "2024")
    ),
    *(
        f"CB-6,RET-X,A,2024-03-01,{amount},x"
        for amount in ("1.234", "1.", ".5", "+1", "1e3", "١٢", "1\n", "1" * 17)
    ),
    "CB-7,RET-X,A,2024-03-01,1",
    "CB-7,RET-X,A,2024-03-01,1,damaged,",
    'CB-7,RET-X,A,2024-03-01,1,"unclosed',
    'CB-7,RET-X,A"B,2024-03-01,1,damaged',
    'CB-7,"RET"-X,A,2024-03-01,1,damaged',
    "",
    None,
]

DOCUMENTS = [
    (
        1,
        "one\r\nMIT License, MIT License and Apache License\r\rAll rights reserved\n",
        "docs",
    ),
    (2, "MIT License\nApache License", "src12"),
    (3, "Apache License", "src5"),
    (4, "Apache License", "src55"),
    (5, "Apache License", "web/node_modules"),
    (6, "\N{NO-BREAK SPACE}\t CC BY-NC 4.0 " + "𝒜" * 200, None),
    (7, "mit license\nCC BY-NC 4x0\nMIT\nLicense", "docs"),
    (8, None, "docs"),
    (9, "MIT License " + "é" * 1_000_000, "docs"),
    (10, "a\N{LINE SEPARATOR}MIT License\N{IDEOGRAPHIC SPACE}", ".github"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(nullable: bool = True) -> date | None:
        offset = 15 * rng.randrange(16) + choice([0, 0, 0, 1])
        return (
            None if nullable and rng.random() < 0.07 else START_DATE + timedelta(offset)
        )

    def random_timestamp() -> str | None:
        return (
            day := random_date()
        ) and f"{day}T{choice(['00:00', '12:00', '23:59:59.999999'])}"

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rows[::7]

    def random_flag() -> bool | None:
        return choice([True, True, True, False, False, None])

    def random_size() -> float | None:
        return choice([1.5, 1.5, 1.5, 1.5, 1.5, 0.0, math.nan, None])

    def random_order_id(n_orders: int) -> str | None:
        return choice(
            [f"PO-{rng.randrange(n_orders)}"] * 17 + ["PO-1", "PO-none", None]
        )

    snapshots = {
        (choice("AABCa"), random_date(nullable=False)): (
            random_flag(),
            random_flag(),
            random_flag(),
            random_flag(),
            choice([0, 1, 2, 3, 4, None]),
        )
        for _ in range(40)
    }
    snapshots |= {
        (sku, date(2025, 8, 1)): (True, True, True, True, 4) for sku in ("A", "retired")
    }
    history = [(*key, *state) for key, state in snapshots.items()]
    remittances = [
        (i, "made-up.csv", f"2025-07-0{choice([1, 2, 3])}T08:00:00", line)
        for i, line in enumerate(RAW_CSV_LINES * 2)
    ]
    deductions = [
        (
            f"D-{rng.randrange(30)}",
            choice(RETAILERS),
            random_order_id(60),
            choice([*"012345678x", None]),
            random_date(),
            choice(AMOUNTS),
        )
        for _ in range(60)
    ]
    periods = [
        (
            choice(SKUS),
            choice(["S1", "S2", "S3", None]),
            random_date(),
            choice([None, random_date()]),
        )
        for _ in range(50)
    ]
    code_types = [
        "slotting",
        "promo_billback",
        "spoilage",
        "pallet_fine",
        "label_fine",
        "pricing_error",
    ]
    return {
        "retailer_orders": [
            (f"PO-{i}", choice(RETAILERS), random_date(), random_date())
            for i in range(60)
        ],
        "retailer_order_lines": [
            (
                line_id,
                random_order_id(60),
                choice(SKUS),
                choice([6.0, 12.0, -1.0, math.nan, None]),
                choice(AMOUNTS),
            )
            for line_id in rng.sample(range(-50, 1_000), 320)
        ],
        "retailer_shipments": [
            (
                f"{choice('Ssｚ𝒜')}-{i}",
                random_order_id(36),
                random_date(),
                random_date(),
                random_flag(),
                random_flag(),
                random_flag(),
            )
            for i in range(64)
        ],
        "retailer_chargebacks": [
            (
                f"CB-{i}",
                choice(RETAILERS),
                choice(SKUS),
                random_date(),
                choice(AMOUNTS),
                choice(REASONS),
            )
            for i in range(200)
        ]
        + [
            (f"CB-spike-{i}", "RET-X", "B", "2024-07-09", "5.00", "damaged")
            for i in range(4)
        ]
        + [
            (
                "CB-nines",
                "RET-NINES",
                "A",
                "9999-12-31",
                "9999999999999999.99",
                "damaged",
            )
        ]
        + [("CB-typo", "RET-X", "A", "0224-03-01", None, None)],
        "remittance_lines": remittances + remittances[::3],
        "retailer_deductions": deductions + deductions[::4],
        "retailer_deduction_codes": [
            (str(i), code_type, choice(["text", None]))
            for i, code_type in enumerate([*code_types, "Slotting", "", None])
        ],
        "retailers": [
            ("RET-BRINDLEMART", "Big"),
            ("RET-X", None),
            ("RET-IDLE", "Never orders"),
        ],
        "product_master": [
            (
                sku,
                None,
                choice(["1", None]),
                choice(["1", "", None]),
                None,
                *(random_size() for _ in range(5)),
                None,
            )
            for sku in ("A", "a", "B", "C", "D", "", "𝒜", "unsold")
        ],
        "product_master_history": history + history[::5],
        "distribution_log": periods + periods[::6],
        "product_change_log": add_duplicates(
            [
                (
                    i,
                    choice(SKUS),
                    random_timestamp(),
                    choice(FIELDS),
                    None,
                    choice(["1", "", None]),
                )
                for i in range(80)
            ]
        ),
        "edi_exceptions": add_duplicates(
            [
                (
                    i,
                    choice(RETAILERS),
                    choice(SKUS),
                    random_timestamp(),
                    choice(ERROR_CODES),
                    choice(FIELDS),
                )
                for i in range(300)
            ]
        ),
        "documents": DOCUMENTS,
    }
