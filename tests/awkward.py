"""Generators for small edge-case tables with many nulls, duplicates, ties and boundary values.

All names, records and malformed CSV text are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import day, make_sale

COMPANIES = [
    "North",
    "North",
    "North",
    "NORTH",
    "North ",
    "Śląsk/Zachód",
    "",
    "\N{GRINNING FACE}",
    "～",
    None,
]
FORMATS = ["Mini", "Mini", "Market", "", None]
NAMES = ['Shop "A", Ltd', "two\nlines", " spaced ", "", None, "x" * 1200]
BARCODES = [
    "17",
    "17",
    "17",
    "0017",
    " 17 ",
    "5901234123457",
    "5901234123458",
    "96385074",
    "0",
    "9" * 18,
]
INVALID_BARCODES = ["9" * 19, "+17", "17\n", "1 7", "１７", "17.0", "abc", "", None]
QUANTITIES = [1.0, 1.0, 1.0, 2.0, 3.0, 0.125, 0.545, 0.0, -1.0, -0.0001, 100.0, None]
PRICES = [
    6.15,
    6.15,
    6.15,
    6.15,
    6.154,
    6.155,
    5.99,
    1.015,
    18.45,
    61.5,
    100.0,
    9999.99,
    9999.995,
    0.0,
    None,
]
MEMBERSHIP_DAYS = [
    date(2019, 3, 1),
    date(2020, 2, 29),
    date(2023, 12, 31),
    day(1),
    day(20),
    day(29, 2),
    day(31, 3),
]

HEADER = "Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"
INTEGER_TEXTS = [
    "3.0",
    " 2 ",
    "+1",
    "2.5",
    "1e1",
    "99999999999",
    "9" * 20,
    "S-1",
    "",
    "NA",
    " NA",
]
NUMBER_TEXTS = [
    " 2.5 ",
    "-1",
    ".5",
    "5.",
    "1e2",
    "1e999",
    "Infinity",
    "nan",
    "5d",
    '"1,5"',
    '"4"',
    " ",
    "N/A",
    "NULL",
]
DATE_TEXTS = [
    " 2024-04-03 ",
    "2024-02-30",
    "2024-4-3",
    "0000-01-01",
    "03.04.2024",
    "2024-04-03T10:00",
    "null",
    "",
]
FREE_TEXTS = [
    '"a, ""b"""',
    '""',
    '"NA"',
    '5" tray',
    '"open',
    '"open""',
    '"a"b',
    " padded ",
    "Żółć",
    "NaN",
    "na",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "shops": _add_duplicates(
            rng,
            [
                _random_shop(rng, shop_id)
                for shop_id in [*range(1, 31), 2, 3, 3, None, None]
            ],
        ),
        "shop_updates": _add_duplicates(
            rng, [_random_shop_update(rng, change_id) for change_id in range(150)]
        ),
        "shop_sales": _add_duplicate_files(
            _add_duplicates(rng, [_random_sale(rng, 75) for _ in range(4000)])
        )
        + _extreme_sales(),
        "resent_sales": _add_duplicates(
            rng, [_random_sale(rng, 8) for _ in range(400)]
        ),
        "promotions": _add_duplicates(rng, [_random_promotion(rng) for _ in range(80)]),
        "sales_files": _random_sales_files(rng),
        "registry_csv": _random_export(rng, "itcfnniddiitt"),
        "promotion_csv": _random_export(rng, "ttddcent"),
    }


def _extreme_sales():
    """Return sales with dates from reset or faulty till clocks, extreme shop ids, or a barcode as the quantity."""
    return [
        make_sale(1, sale_date=date(1899, 12, 30), received_at=datetime(1970, 1, 1)),
        make_sale(-(2**63), sale_date=date(9999, 12, 31), quantity=1e-300),
        make_sale(
            2**63 - 1,
            unit_gross=-5.0,
            unit_cost=-0.0,
            received_at=datetime(2024, 3, 31, 2, 30),
        ),
        make_sale(
            4,
            sale_date=date(2030, 1, 1),
            quantity=5901234123457.0,
            unit_gross=99999.99,
            unit_net=81300.0,
        ),
    ]


def _add_duplicates(rng, rows):
    return rng.sample(
        rows + rng.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
    )


def _random_shop(rng, shop_id):
    return {
        "shop_id": shop_id,
        "shop_name": rng.choice(NAMES),
        "company": rng.choice(["North", rng.choice(COMPANIES)]),
        "shop_format": rng.choice(FORMATS),
        "sales_area": rng.choice([0.0, 50.5, 120.0, -1.0, None]),
        "total_area": rng.choice([0.0, 80.0, None]),
        "tills": rng.choice([0, 1, 3, None]),
        "joined_on": rng.choice([*MEMBERSHIP_DAYS, date(2030, 1, 1), None]),
        "left_on": rng.choice([None, rng.choice([*MEMBERSHIP_DAYS, date(2031, 5, 1)])]),
        "employees": rng.choice([0, 4, -2, None]),
        "promo_standard": rng.choice(["full", None]),
    }


def _random_shop_update(rng, change_id):
    shop_id = rng.choice([1, 1, 1, rng.randint(1, 36)])
    removed = rng.random() < 0.2
    changed_at = datetime(2024, 1, 1) + timedelta(
        hours=rng.choice([0, 12, 24]) + 96 * rng.randrange(15)
    )
    row = {"shop_id": shop_id} if removed else _random_shop(rng, shop_id)
    return row | {"change_id": change_id, "changed_at": changed_at, "removed": removed}


def _random_sale(rng, n_days):
    shop_id = rng.choice([1, rng.randint(1, 8), rng.randint(1, 34)])
    sold_at = datetime(2024, 1, 1) + timedelta(
        days=rng.choice([n for n in range(n_days) if n != 5])
    )
    week_start = sold_at - timedelta(days=sold_at.weekday())
    delay = rng.choice([-8, 7, 10, 10, 20, 30])
    received_at = week_start + timedelta(
        days=delay, microseconds=rng.choice([0, 0, -1, 1]) if delay == 10 else 0
    )
    return {
        "shop_id": shop_id,
        "ean": rng.choice(
            [*BARCODES, rng.choice(INVALID_BARCODES), str(rng.randint(100, 130))]
        ),
        "quantity": rng.choice(QUANTITIES),
        "vat_rate": rng.choice([23.0, 8.0, 0.0, None]),
        "unit_cost": rng.choice([3.0, 5.0, 7.005, None]),
        "unit_gross": rng.choice(PRICES),
        "unit_net": rng.choice([5.0, 5.0, 0.0, None]),
        "sale_date": rng.choice([sold_at.date()] * 40 + [None, date(2000, 1, 1)]),
        "source_file": f"{shop_id}_{received_at:%m%d}{rng.choice('aŻ')}.csv",
        "received_at": received_at,
    }


def _add_duplicate_files(sales):
    """Add exact duplicates of some files, and near-duplicates with a repeated row or a null in a different column."""
    originals = [row for row in sales if row["shop_id"] == 2]
    duplicates = [
        row | {"source_file": prefix + row["source_file"]}
        for row in originals
        for prefix in ("0", "copy ")
    ]
    base_row = originals[0] | {"shop_id": 40}
    near_duplicates = [
        base_row | {"source_file": "once"},
        *[base_row | {"source_file": "thrice"}] * 3,
        base_row | {"source_file": "no cost", "unit_cost": None, "unit_gross": 2.0},
        base_row | {"source_file": "no price", "unit_cost": 2.0, "unit_gross": None},
    ]
    return sales + duplicates + near_duplicates


def _random_promotion(rng):
    start_date = day(1) + timedelta(days=7 * rng.randrange(9))
    return {
        "promo_type": rng.choice(["leaflet", None]),
        "promo_name": rng.choice(NAMES),
        "valid_from": rng.choice([start_date] * 9 + [None]),
        "valid_to": rng.choice(
            [start_date + timedelta(days=rng.choice([-1, 0, 6, 7, 20]))] * 9 + [None]
        ),
        "company": rng.choice(["North", rng.choice([*COMPANIES, "Nobody"])]),
        "promo_ean": rng.choice([17, 17, 5901234123457, 0, 105, 404, -17, None]),
        "shelf_gross": rng.choice([6.15, 6.15, 6.149, 5.99, 1.015, -0.001, None]),
    }


def _random_csv_field(rng, field_type):
    """Return a CSV integer, number, date, text, company, format or barcode field, occasionally an edge case."""
    typical_value, edge_cases = {
        "i": (str(rng.randint(1, 25)), INTEGER_TEXTS),
        "n": (rng.choice(["1", "6.15", "100"]), NUMBER_TEXTS),
        "d": (rng.choice([f"2024-04-0{rng.randint(1, 5)}"] * 2 + [""]), DATE_TEXTS),
        "t": ("text", FREE_TEXTS),
        "c": (rng.choice(["North", "Śląsk/Zachód"]), FREE_TEXTS),
        "f": (rng.choice(["Mini", "Market"]), FREE_TEXTS),
        "e": (rng.choice(["17", "0017", "22"]), INTEGER_TEXTS + FREE_TEXTS),
    }[field_type]
    return rng.choice(edge_cases) if rng.random() < 0.08 else typical_value


def _random_csv_line(rng, field_types):
    line = ",".join(_random_csv_field(rng, field_type) for field_type in field_types)
    return rng.choice([line] * 20 + [line + ",", line[: len(line) // 2], "", "  "])


def _random_export(rng, field_types):
    line_counts = {"export.csv": 60, "sub/second part.txt": 20, "only header.csv": 1}
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": _random_csv_line(rng, field_types),
        }
        for name, n_lines in line_counts.items()
        for line_no in rng.sample(range(1, n_lines + 1), n_lines)
    ]


def _random_sales_files(rng):
    def make_csv(header, field_types, line_end="\n"):
        return line_end.join(
            [header, *(_random_csv_line(rng, field_types) for _ in range(80))]
        )

    default_types = "iennnnnd"
    contents = {
        "plain.csv": make_csv(HEADER, default_types) + "\n",
        "label (1) [2] {3}.csv": make_csv("," + HEADER, "t" + default_types),
        "marked+crlf 100%20.csv": make_csv("﻿" + HEADER, default_types, "\r\n")
        + "\r\n",
        "_reordered 10:30.csv": make_csv(
            'data,"Kod",note,shop_sn,shop_sb,shop_zn,StawkaVAT,Ilosc,Shop_ID',
            "detnnnnni",
        ),
        ".late header.csv": make_csv("\r\n \n" + HEADER, default_types) + "\n" + HEADER,
        "Łódź#1?.csv": make_csv(HEADER, default_types),
        "header only.csv": HEADER,
        "lost column.csv": make_csv(HEADER.replace("shop_zn,", ""), "iennnnd"),
        "semicolons.csv": make_csv(HEADER, default_types).replace(",", ";"),
        "no header.csv": make_csv("1,17,1,23,3,6.15,5,2024-04-01", default_types)
        + "\n"
        + HEADER,
        "open quote.csv": make_csv(HEADER + ',"note', default_types + "t"),
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "plain.csv.bak": make_csv(HEADER, default_types),
        "upper.CSV": make_csv(HEADER, default_types),
        "old/plain.csv": make_csv(HEADER, default_types),
        "year=2023/plain.csv": make_csv(HEADER, default_types),
        "../outside.csv": make_csv(HEADER, default_types),
    }
    received_at = datetime(2024, 5, 1)
    return [
        {"file_name": name, "received_at": received_at, "content": text}
        for name, text in contents.items()
    ]
