"""A small synthetic test export with edge-case rows and deliberately corrupted files."""

import json
from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import SALES_HEADER, make_landed_file, product, sale, store
from tillhouse.schemas import SALE_SCHEMA

NAN, INFINITY = float("nan"), float("inf")

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
PRODUCTS = [*(f"P{number}" for number in range(1, 19)), "PＡ", "P\U0001f381"]
BUNDLES = [PRODUCTS[:5], PRODUCTS[4:7], PRODUCTS[-3:]]
STORES = ["S1", "S1", "S1", "S2", "S3", "S4", "S-TOO-LONG-1"]
CUSTOMERS = [*["C0"] * 30, *(f"C{number}" for number in range(1, 60))]
DAYS = [
    *(date(2025, 4, 26) + timedelta(weeks=week) for week in range(14)),
    *(
        date(2025, 11, 29) + timedelta(day)
        for day in (0, 1, 2, 3, 8, 9, 27, 28, 30, 32)
    ),
]
EDGE_CASE_VALUES = {
    "transaction_id": [None, "T0", "T0", ""],
    "store_id": [None, "s1", "S1 ", "S9"],
    "product_id": [None, "p1", "P404"],
    "quantity": [None, 0, -1],
    "unit_price": [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -2.675,
        1.005,
        0.123456,
        11.0,
        9.0,
        11.000001,
    ],
    "discount_pct": [None, -5, 100, 150],
    "payment_method": [
        None,
        "",
        " ",
        " cash ",
        "chèque",
        "CARD, then cash",
        "x" * 5000,
    ],
    "customer_id": [None, "GUEST", "guest", "", "app-" + "7" * 40],
    "transaction_ts": [
        None,
        "clock not set",
        "2025-02-30T10:00:00",
        "0000-00-00T10:00:00",
        "2025-06-07T24:00:00",
        "2025-06-07",
        " 2025-06-07T10:00:00",
        "07/06/2025 10:00:00",
        "2025-06-07 23:59:59.999999",
        "2025-06-07T23:45:00Z",
        "2025-06-08T05:45:00+05:30",
        "2025-06-07T16:45:00.5-08:00",
        "1969-12-31T23:59:30",
        "2037-06-01T10:00:00",
        "0001-01-02T00:00:00",
        "1582-10-10T10:00:00",
        "9999-10-30T10:00:00",
    ],
}


def build_edge_case_tables():
    rng = Random(7)
    sales = _generate_sales(rng)
    return {
        "pos_transactions": sales,
        "products": _generate_products(rng),
        "stores": _generate_stores(),
        "pos_files": _generate_sales_files(rng, sales),
        "product_files": _generate_product_files(),
        "store_files": _generate_store_files(),
    }


def _generate_stores():
    return [
        store("S1"),
        store("S1"),
        store("S1", "South", loaded="2025-06-07T10:30:00"),
        store("S2", None, "2025-05-10"),
        store("S2", "North", "2025-05-10", loaded="2025-06-20"),
        store("S2", None, "2025-05-10", loaded="2025-12-01"),
        store(
            "S3", "A region with too long a name", "spring 2019", loaded="2025-06-01"
        ),
        store("S4", "north", None),
        store("S4", "North ", "2025-13-01"),
        store("S-TOO-LONG-1"),
        store("S-IDLE", opened_date="2025-12-31"),
        store("S-PLANNED", opened_date="2026-03-01"),
        store(None),
    ]


def _generate_products(rng):
    categories = [
        "Toys",
        "Toys",
        "TOYS",
        "Décor",
        "Pantry",
        "Pantry ",
        "",
        None,
        "Gifts and " * 6,
    ]
    prices = [10.0, 10.0, 10.0, 2.675, 0.0, -1.0, None, NAN, INFINITY]
    load_times = [
        "2025-01-01",
        "2025-05-03T10:00:00",
        "2025-05-04",
        "2025-06-30",
        "2025-12-01",
    ]
    return [
        product(
            product_id,
            rng.choice(categories),
            rng.choice(prices),
            rng.choice(load_times),
        )
        for product_id in [*PRODUCTS, "P-UNSOLD", None]
        for _ in range(4)
    ]


def _generate_sales(rng):
    rows = []
    for _ in range(900):
        day = rng.choice(DAYS)
        timestamp = datetime.combine(day, time(10)) + timedelta(
            seconds=rng.choice([0, 60, 121, 1800, 3600, 5401])
        )
        checkout = {
            "store_id": rng.choice(STORES),
            "customer_id": rng.choice(CUSTOMERS),
            "transaction_ts": timestamp.isoformat(),
            "loaded": f"{day + timedelta(rng.choice([1, 1, 1, 2, 40]))}T02:00:00",
        }
        for product_id in (
            rng.choice(BUNDLES) if rng.random() < 0.1 else rng.sample(PRODUCTS, 1)
        ):
            amounts = {
                "quantity": rng.choice([1, 1, 1, 2, 3, 70]),
                "discount_pct": rng.choice([0, 0, 15, 50]),
            }
            rows.append(
                _inject_edge_cases(
                    rng,
                    sale(f"T{len(rows)}", product_id=product_id, **checkout, **amounts),
                )
            )
    for original in rng.sample(rows, 300):
        donor = rng.choice([original, rng.choice(rows)])
        duplicate = {
            **original,
            "ingestion_ts": donor["ingestion_ts"],
            "ingestion_date": donor["ingestion_date"],
        }
        rows.append(
            _inject_edge_cases(
                rng,
                {**duplicate, "source_file": rng.choice(["till.csv", "resent.csv"])},
            )
        )
    rows += [
        sale(
            f"T-BARCODE-{price}",
            quantity=2**31 - 1,
            unit_price=price,
            customer_id="C-BARCODE",
        )
        for price in (999.99, 0.005)
    ]
    rows.append(sale("T-NEWER-THAN-THE-FILES", loaded="2026-03-01"))
    rng.shuffle(rows)
    return rows


def _inject_edge_cases(rng, row):
    return {
        **row,
        **{
            name: rng.choice(choices)
            for name, choices in EDGE_CASE_VALUES.items()
            if rng.random() < 0.04
        },
    }


def _generate_sales_files(rng, sales):
    def sample_lines(count, columns=SALE_SCHEMA.names, quote_all=False):
        eligible_sales = [row for row in sales if row["quantity"] != 2**31 - 1]
        rows = [
            {"till_id": "T1", **_inject_edge_cases(rng, row)}
            for row in rng.sample(eligible_sales, count)
        ]
        for row in rows[::2]:
            row.update(
                transaction_id=f"N{rng.randrange(80)}",
                transaction_ts="2026-01-04T09:00:00",
            )
        return [
            ",".join(_format_csv_cell(row[column], quote_all) for column in columns)
            for row in rows
        ]

    edge_case_lines = [
        "",
        ",,,,,,,,",
        "END OF BATCH",
        SALES_HEADER,
        "N-SHORT,S1,P1,2",
        'N-LONG,S1,P1,1,2.5,0,2026-01-04T09:00:00,CARD,C1,reprint,"see slip, top drawer"',
        'N-QUOTES,S1,P1,+1,1e1,-0,2026-01-04T09:00:00,"the ""blue"" card",C\\1',
        'N-WORDS,S1,P1,two,"12,50",10%,2026-01-04T09:00:00, CASH ,""',
        "N-DIGITS,S1,P1,2147483648,1.2.3,1.0,2026-01-04T09:00:00,CASH,C1",
        "N-SUFFIX,S1,P1,1,1d,0,2026-01-04T09:00:00,#CASH,C1",
        "T-NEWER-THAN-THE-FILES,S1,P1,0,1.0,0,2026-01-04T09:00:00,CASH,C1",
    ]
    swapped_columns = [
        "transaction_id",
        "product_id",
        "store_id",
        *SALE_SCHEMA.names[3:],
    ]
    wide_header = f"{SALES_HEADER},Till_ID,quantity,shift.no,source_file"
    contents = {
        "plain": "\n".join(
            [SALES_HEADER, *sample_lines(60), *edge_case_lines, *edge_case_lines]
        )
        + "\n",
        "crlf 100%+é": "\r\n".join(
            ["\ufeff" + SALES_HEADER, *sample_lines(20), *edge_case_lines]
        ),
        "late-header": "\n".join(
            [
                "",
                "",
                SALES_HEADER.upper().replace(",", ", "),
                *sample_lines(10, quote_all=True),
            ]
        ),
        "swapped": "\n".join(
            [",".join(swapped_columns), *sample_lines(10, swapped_columns)]
        ),
        "narrow": "\n".join([",".join(SALE_SCHEMA.names[:-1]), *sample_lines(10)]),
        "wide": "\n".join(
            [wide_header, *sample_lines(10, [*SALE_SCHEMA.names, "till_id"])]
        ),
        "header-only": SALES_HEADER,
        "blank": "\n\r\n",
        "empty": "",
    }
    arrival_times = [
        "2026-01-11T02:00:00",
        "2026-01-11T02:00:01",
        "2026-01-30",
        "2026-02-02",
    ]
    return [
        make_landed_file(
            f"transactions/date=2026-01-0{i % 3 + 1}/{name}.csv",
            text,
            arrival_times[i % 4],
        )
        for i, (name, text) in enumerate(contents.items())
    ]


def _format_csv_cell(value, quote_all):
    text = "" if value is None else str(value)
    return f'"{text}"' if quote_all or "," in text else text


def _generate_product_files():
    entries = [
        *(
            {"product_id": product_id, "category": "Toys", "unit_price": 10}
            for product_id in PRODUCTS[4:]
        ),
        {"product_id": "P1", "category": "Décor", "unit_price": "2.50"},
        {"product_id": "P1", "category": "Décor", "unit_price": "on request"},
        {
            "product_id": "P2",
            "Category": "ignored",
            "unit_price": None,
            "packaging": {"unit_price": 1, "marks": ["]"]},
        },
        {"product_id": "P-NEW", "category": " Toys", "unit_price": True},
        {"category": "Toys", "unit_price": 1.5e3},
        {},
        None,
        7,
    ]
    text = json.dumps(entries, indent=2)
    contents = [
        text,
        text[:-40],
        "[]",
        "",
        '{"product_id": "P-OBJECT"}',
        '[{"product_id": "P-TRAILED"}] and more',
    ]
    return [
        make_landed_file(f"products/products-{i}.json", text)
        for i, text in enumerate(contents)
    ]


def _generate_store_files():
    lines = [
        "store_id,store_name,region,opened_date",
        'S1,"Mall, Level 2",West,2020-01-01',
        "S1,Mall,East,2020-01-01",
        "",
        'S2,市場, North,""',
        "S9,New",
        ",Nameless,North,never,surplus",
    ]
    return [
        make_landed_file("stores/stores-0.csv", "\r\n".join(lines)),
        make_landed_file("stores/stores-1.csv", ""),
    ]
