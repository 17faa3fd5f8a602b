"""Generate a small edge-case dataset. All data is synthetic, including the corrupted text.

The data is skewed: one store, product, customer, batch and file each hold about a third of the rows.
"""

import csv
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import (
    BEFORE,
    HEADERS,
    csv_text,
    make_fact,
    make_product,
    make_record,
    staged,
    make_store,
)
from tillhouse.tables import (
    CSV_FILES,
    FACTS,
    REQUIRED_FACT_COLUMNS,
    PRODUCTS,
    RAW_RECORDS,
    STAGING,
    STORES,
    Table,
)

KNOWN_STORE_LOCATIONS = [
    "Web shop",
    "1 Main St, Springfield, IL 62701",
    "1 MAIN St., Springfield, IL 62701",
    "1 Maïn Str., Springfield, IL 62701",
    "2 Oak Rd\nPortland, OR 97201",
    'The "Old" Mill \\ Rear, OR 97201',
    "3 Elm St, Austin, TX 73301\n",
    "4 Elm St, Austin, tx 73301",
    "Long " * 400 + "Lane, TX 73301",
    "",
]
# The last two values sort differently in UTF-8 and UTF-16.
LOCATIONS = [
    *KNOWN_STORE_LOCATIONS,
    "5 New St\r\nReno, NV 89501",
    "web shop",
    "Ａ",
    "\U0001f3ec",
]
KNOWN_PRODUCT_PAIRS = [
    *(
        (letter, category)
        for letter in "ABCD"
        for category in ("Books", "Toys", "Café")
    ),
    ("A-B", "C"),
]
PRODUCT_PAIRS = [
    *KNOWN_PRODUCT_PAIRS,
    ("A", "B-C"),
    ("X-Y", "Z"),
    ("X", "Y-Z"),
    ("A", "books"),
    ("", ""),
]

# Includes a leap day, year boundaries, and hours skipped or repeated by DST transitions.
TIMES = [
    "2022-03-01 12:00",
    "2022-12-31 23:45",
    *(
        f"{year}-{month:02}-05 09:00"
        for year in (2023, 2024)
        for month in (1, 2, 3, 4, 7, 10)
    ),
    "2023-03-12 02:00",
    "2023-11-05 01:00",
    "2023-12-31 23:45",
    "2024-02-29 23:30",
    "2024-03-10 02:00",
    "2024-11-03 01:00",
]
LOAD_TIMES = [None, datetime(2000, 1, 1), datetime(2023, 12, 15), datetime(2024, 7, 1)]

VALID_FIELD_VALUES = {
    "customer_id": ["007", "+3", " 12\t", "9223372036854775807"],
    "quantity": ["-1", "0", " 3", "2147483647"],
    "price": ["10.5", "1.00005", "-.5", "5.", "1e2", "99999999.99994"],
    "transaction_date": [
        "03/05/2024 09:7",
        "3/10/2024 2:30",
        "2/29/2024 0:0",
        "1/1/2001 0:00",
    ],
    "payment_method": ["", " ", "cash", "\x1fDebit Card　"],
    "discount_applied_pct": ["0", "12.50000", "150", "-2"],
    "total_amount": ["-19.95", "-19.9499", "0", "9999999999.9999"],
}
INVALID_FIELD_VALUES = {
    "customer_id": [None, "", "7.0", "9223372036854775808", "٣"],
    "product_id": [None],
    "quantity": ["2147483648", "1_000", "1 2"],
    "price": ["NaN", ".", "1,5", "99999999.99995", "1e9"],
    "transaction_date": [
        "2/29/2023 9:07",
        "3/5/2024 24:00",
        "2024-03-05 09:07",
        "3/5/24 9:07",
    ],
    "store_location": [None],
    "discount_applied_pct": ["10000", "5%", None],
    "total_amount": ["$5", "1e10"],
}


def generate_edge_case_tables() -> dict[Table, list[dict]]:
    rng = Random(7)
    facts = _generate_facts(rng)
    return {
        CSV_FILES: _generate_csv_files(rng),
        RAW_RECORDS: _generate_raw_records(rng),
        STAGING: _generate_staged_sales(rng, facts),
        STORES: [
            make_store(3 * index + 1, location)
            for index, location in enumerate(KNOWN_STORE_LOCATIONS)
        ],
        PRODUCTS: [
            make_product(
                2 * index + 1,
                *pair,
                abc_amount="C",
                abc_quantity=[None, "C", "AB"][index % 3],
            )
            for index, pair in enumerate(KNOWN_PRODUCT_PAIRS)
        ],
        FACTS: facts,
    }


def _skewed_choice(rng: Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_facts(rng: Random) -> list[dict]:
    facts = []
    for _ in range(900):
        offset = timedelta(minutes=rng.choice([0, 0, 30, 61, 90]))
        event_time = datetime.fromisoformat(rng.choice(TIMES)) + offset
        load_lag = timedelta(days=rng.choice([-1, 1, 1, 2, 3, 30]))
        quantity = rng.choice([1, 1, 1, 2, 5, 0, -1])
        price = Decimal(
            rng.choices(["10", "10.25", "0", "900", "99999"], [60, 40, 1, 2, 1])[0]
        )
        facts.append(
            make_fact(
                event_time,
                customer_id=_skewed_choice(rng, range(-1, 25)),
                # The last store and product keys are orphans, and one known product has no sales.
                store_key=_skewed_choice(rng, range(1, 33, 3)),
                product_key=_skewed_choice(rng, [*range(1, 25, 2), 2]),
                payment_method=rng.choice(["Cash", "cash", "", None]),
                quantity=quantity,
                price=price,
                discount_applied_pct=rng.choice(
                    [None, 0, 10, "10.0001", 20, 100, 101, -1]
                ),
                total_amount=quantity * min(price, 20),
                batch_id=f"batch_{_skewed_choice(rng, range(6))}",
                loaded_at=rng.choice(
                    [
                        *LOAD_TIMES,
                        *[event_time.replace(hour=0, minute=0) + load_lag] * 8,
                    ]
                ),
            )
        )
    duplicates = [
        original | {name: make_fact()[name] for name in ("sales_key", "row_hash")}
        for original in facts[:20] + facts[:1] * 30
    ]
    net_amount_edge_cases = [
        make_fact(store_key=2, total_amount=5000, discount_applied_pct=50),
        make_fact(store_key=2, total_amount="-4999.9999"),
        make_fact(store_key=3, customer_id=98, total_amount=0),
        make_fact(store_key=5, customer_id=99, total_amount=-7, quantity=-1),
    ]
    return facts + duplicates + net_amount_edge_cases


def _generate_staged_sales(rng: Random, facts: list[dict]) -> list[dict]:
    sales = []
    for index in range(200):
        source_id, category = _skewed_choice(rng, PRODUCT_PAIRS)
        sale = staged(
            rng.choice(TIMES),
            source_product_id=source_id,
            product_category=category,
            store_location=_skewed_choice(rng, LOCATIONS),
            total_amount=rng.choice([10, 10, "10.01", "10.0101", -10]),
            batch_id=f"batch_{_skewed_choice(rng, range(4, 8))}",
            loaded_at=rng.choice([*LOAD_TIMES, *[BEFORE] * 6]),
        )
        if index % 5 == 0:
            sale["row_hash"] = facts[index]["row_hash"]
        if index % 7 == 0:
            sale[REQUIRED_FACT_COLUMNS[index % len(REQUIRED_FACT_COLUMNS)]] = None
        sales.append(sale)
    # This is the row hash of a default `make_record()`, which also appears in the deliveries.
    return [*sales, staged(row_hash="16c0cef5500d9fc2e408b2d806d376f8")]


def _generate_sale_record(rng: Random, **overrides) -> dict:
    source_id, category = _skewed_choice(rng, PRODUCT_PAIRS)
    field = rng.choice(list(VALID_FIELD_VALUES))
    base_record = make_record(
        product_id=source_id,
        product_category=category,
        store_location=_skewed_choice(rng, LOCATIONS),
    )
    return (
        base_record
        | _skewed_choice(
            rng, [{}, *({field: text} for text in VALID_FIELD_VALUES[field])]
        )
        | overrides
    )


def _generate_raw_records(rng: Random) -> list[dict]:
    invalid_overrides = [
        {field: text} for field, texts in INVALID_FIELD_VALUES.items() for text in texts
    ]
    records = []
    for overrides in [
        *invalid_overrides,
        {"price": "x", "quantity": None},
        *[{}] * 200,
    ]:
        file_index = _skewed_choice(rng, range(5))
        received_at = BEFORE + timedelta(hours=9 * file_index)
        records.append(
            _generate_sale_record(
                rng,
                source_file_name=f"{file_index}.csv",
                received_at=received_at,
                **overrides,
            )
        )
    return records + records[::9]


def _generate_csv_files(rng: Random) -> list[dict]:
    def generate_sales(count: int) -> list[dict]:
        return [_generate_sale_record(rng) for _ in range(count)]

    large_csv = csv_text(generate_sales(60))
    file_contents = {
        "large.csv": large_csv,
        "large (sent again) é+%20.csv": large_csv,
        "_reordered.csv": csv_text(
            generate_sales(20), ["Note", *HEADERS[::-1]], lineterminator="\n"
        ),
        ".quoted.csv.gz": csv_text(generate_sales(20), quoting=csv.QUOTE_ALL).rstrip(),
        "blank lines/surplus.csv": csv_text(generate_sales(9)).rstrip()
        + ",surplus\r\n\r\n\n",
        "header only.csv": csv_text([]),
        "empty.csv": "",
        "lacks a column.csv": csv_text(generate_sales(3), HEADERS[1:]),
        "short record.csv": csv_text(generate_sales(5)) + "1,A,\n",
        "bad price.csv": csv_text([*generate_sales(5), make_record(price="free")]),
    }
    return [
        {
            "file_name": name,
            "received_at": BEFORE + timedelta(len(name) % 3),
            "csv_text": text,
        }
        for name, text in file_contents.items()
    ]
