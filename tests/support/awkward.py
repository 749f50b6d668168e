"""Small synthetic tables of edge cases: nulls, ties, boundary values, duplicates and skewed keys.

All names, addresses and malformed records are synthetic. Only primary key and NOT NULL
constraints are satisfied. Value pools are kept small so that values occur in all combinations.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.frames import make_arrow_table
from trastienda.tables import feeds, star
from trastienda.tables.declaration import Table

INT_MAX = 2**31 - 1
SKUS = [*(f"S{number}" for number in range(9)), "s1", "Ñ|1", "", "😀", "￠", "S" * 51]
CODES = [*(f"C{number}" for number in range(12)), "c1", " C2 ", "", "None", "C" * 101]
STORES = [1, 2, 5, -3]
CUSTOMERS = [*range(1, 30), -5, 0, 2**62]
SEGMENTS = [*star.SEGMENTS, "VIP", "", " vip", "x" * 21, None]
LOCATIONS = [
    "TIENDA_1",
    "TIENDA_01",
    "TIENDA_2",
    "TIENDA_2\n",
    "TIENDA_",
    "TIENDA_" + "9" * 19,
    "B",
]
PRICES = [
    *map(
        Decimal,
        ["10.00", "10.00", "2.50", "7.25", "0.00", "0.01", "-4.50", "99999999.99"],
    )
]
QUANTITIES = [1, 1, 2, 3, 4, 0, -1, 10**7, INT_MAX, -INT_MAX - 1]
STOCKS = [0, 0, -2, 5, 29, 30, 31, 100, INT_MAX]
DAYS = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 10, 31),
    *(
        date(2024, 12, 17) + timedelta(days)
        for days in (0, 1, 2, 3, 13, 14, 15, 20, 27, 28, 29)
    ),
]
INSTANTS = [
    start + timedelta(minutes=minutes, microseconds=micros)
    for start in map(
        datetime.fromisoformat,
        [
            "2025-01-14",
            "2025-01-15",
            "2025-01-31T23:45",
            "2025-02-07T23:45",
            "2025-03-09T02:00",
        ],
    )
    for minutes, micros in [
        (0, 0),
        (0, 1),
        (15, 0),
        (15, 1),
        (30, 0),
        (60, 1),
        (75, 0),
        (135, 0),
    ]
]
POS_TIMESTAMPS = [
    *(f"{instant:%Y-%m-%d %H:%M:%S}" for instant in INSTANTS[8:]),
    *(f"2025-01-{day} 10:00:0{second}" for day in (12, 15) for second in (0, 1)),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-1-20 10:00:00",
    "2025-01-20T10:00:00",
    "2025-01-20 24:00:00",
    "2025-01-20 23:59:60",
    "2025-01-20 10:00:00\n",
    " 2025-01-20 10:00:00",
    "2025-01-20 10:00:00.5",
    "0000-01-01 00:00:00",
]
NAMES = [
    "Lámpara de mesa azul",
    " LÁMPARA  de mesa azul ",
    "Lámpara de mesa azul.",
    "Lampara de mesa azul",
    "ab",
    "abc",
    "aaaaaa",
    "aaa",
    "😀😀😀x",
    "e\N{COMBINING ACUTE ACCENT}" * 101,
]
EMAILS = [
    *(f"{number}@shop.example" for number in range(90)),
    " 1@SHOP.example ",
    "no",
    "",
    None,
]
REFERRERS = [
    "https://a.example/x",
    "HTTP://B.example?q=1",
    "https://c.example#top",
    "https://",
    "direct",
    "ftp://d.example",
    None,
]
POS_CSV_LINES = [
    ",,,,,,",
    "+7,2025-01-20 10:00:00,1,,C1,007,2.675",
    "8,2025-01-20 10:00:00,1,3,C1,1,-2.675",
    "9,bad time,1,3, C1 ,1,99999999.994",
    "9,2025-01-20 10:00:00,1,3,C1,1,99999999.995",
    "9,2025-01-20 10:00:00,1,3,C1,2147483648,1",
    "9223372036854775808,2025-01-20 10:00:00,1,3,C1,1,1",
    '10,2025-01-20 10:00:00,1,3,"C,1",1,1',
    "11,2025-01-20 10:00:00,1,3,C1,1,1e3",
    "12,2025-01-20 10:00:00, 1,3,C1,1,1",
    "13,2025-01-20 10:00:00,1,3,C1,1.0,1",
    "14,2025-01-20 10:00:00,1,3,C\r1,1,1",
    ",".join(feeds.POS_RECORD.columns),
    " ",
    "",
]
CRM_CSV_LINES = [
    ",,,,",
    '1,"Pérez, Ana","""a""@shop.example", vip ,2025-01-10',
    '"2","",",",vip,"2024-02-29"',
    '3,Ana "la" Pérez,a@shop.example,vip,2025-01-10',
    '4,"Ana,a@shop.example,vip,2025-01-10',
    "5,Ana,a@shop.example,vip,2025-02-30",
    "6,Ana,a@shop.example,vip,2025-1-10",
    "7.0,Ana,a@shop.example,vip,2025-01-10",
    "8,Ana,a@shop.example,vip",
    "9,Ana,a@shop.example,vip,2025-01-10,",
    ",".join(feeds.CRM_RECORD.columns),
    "",
]
JSON_TIMESTAMPS = [
    "2025-03-09T02:30:00.123Z",
    "2025-01-15T23:00:00-03:00",
    "yesterday",
    None,
]
INVALID_JSON_OBJECTS = [
    "null",
    "7",
    '"a"',
    '""',
    "{'a': 1}",
    "{} x",
    "{}{}",
    "{},{}",
    '{"a":',
    "[{}]",
    " ",
]


class RandomSampler(Random):
    def hot(self, pool: list):
        """Return the first value a third of the time to simulate a hot key, else a random one."""
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def flag(self) -> bool | None:
        return self.mostly(True, False, None)


def write(folder: Path, rows_by_table: dict[Table, list]) -> str:
    """Write each table as three Parquet files so that it is read as multiple partitions."""
    for table, rows in rows_by_table.items():
        (folder / f"{table.name}.parquet").mkdir()
        for part in range(3):
            path = folder / f"{table.name}.parquet" / f"{part}.parquet"
            pq.write_table(make_arrow_table(table, rows[part::3]), path)
    return str(folder)


def tables(seed: int) -> dict[Table, list]:
    draw = RandomSampler(seed)

    def generate_rows_with_ids(row_factory, count: int) -> list[tuple]:
        return [(3 * number, *row_factory(draw)) for number in range(1, count + 1)]

    pos_rows = [(seq * 2, seq // 90, *_random_pos_record(draw)) for seq in range(600)]
    events = [_random_web_event(draw) for _ in range(400)]
    return _random_dimensions(draw) | {
        feeds.POS_FEED: pos_rows,
        feeds.CRM_FEED: generate_rows_with_ids(_random_crm_record, 90),
        feeds.WEB_FEED: events + [draw.hot(events) for _ in range(100)],
        feeds.INVENTORY_FEED: generate_rows_with_ids(_random_api_response, 150),
        feeds.LANDED_FILES: generate_rows_with_ids(_random_landing_file, 90),
        star.SALES: generate_rows_with_ids(_random_sale_row, 150),
        star.ERRORS: generate_rows_with_ids(_random_error_row, 150),
    }


def _random_dimensions(draw: RandomSampler) -> dict[Table, list]:
    choice = draw.choice
    codes = draw.sample(list(product(["pos", "inventario", "legado"], CODES[:-3])), 34)
    codes += [("unificado", sku) for sku in SKUS[:2]]
    inventory_keys = draw.sample(
        list(product(SKUS[:3] + SKUS[-1:], LOCATIONS, DAYS[2:])), 200
    )
    return {
        star.STORES: [
            (
                store,
                choice(NAMES[:2]),
                choice(["N", None]),
                choice(["A", None]),
                choice(["outlet", "", None]),
            )
            for store in [*STORES, 99]
        ],
        star.PRODUCTS: [
            (
                sku,
                draw.hot(NAMES),
                *(choice(["A", "B", None]) for _ in range(3)),
                choice([*PRICES, None]),
            )
            for sku in SKUS[:-1]
        ],
        star.CUSTOMERS: [
            (
                customer_id,
                choice(NAMES),
                choice(EMAILS),
                choice(SEGMENTS),
                choice([*DAYS, None]),
                draw.flag(),
            )
            for customer_id in draw.sample(CUSTOMERS, 24)
        ],
        star.CROSSWALK: [
            (5 * n, *code, choice(SKUS), draw.flag()) for n, code in enumerate(codes)
        ],
        star.INVENTORY: [
            (
                2 * number,
                sku,
                location,
                choice(STOCKS),
                choice([20, 20, 0, -INT_MAX, INT_MAX, None]),
                day,
            )
            for number, (sku, location, day) in enumerate(inventory_keys)
        ],
    }


def _random_sale_id(draw: RandomSampler) -> int | None:
    return draw.mostly(draw.hot([*range(400, 500), *range(1, 40)]), None)


def _random_pos_record(draw: RandomSampler) -> tuple:
    return (
        _random_sale_id(draw),
        draw.mostly(draw.choice(POS_TIMESTAMPS), *INVALID_TIMESTAMPS),
        draw.mostly(draw.hot(STORES), 77, None),
        draw.mostly(draw.hot(CUSTOMERS), None),
        draw.mostly(draw.choice(CODES[:12]), *CODES, None),
        draw.mostly(draw.choice(QUANTITIES[:6]), *QUANTITIES[6:], None),
        draw.mostly(draw.choice(PRICES[:6]), *PRICES[6:], None),
    )


def _random_sale_row(draw: RandomSampler) -> tuple:
    quantity = draw.hot(QUANTITIES)
    price = draw.hot(PRICES)
    total = quantity * price if abs(quantity * price) < 10**8 else draw.choice(PRICES)
    return (
        draw.choice(DAYS),
        draw.hot([*STORES, 77]),
        draw.mostly(draw.hot(CUSTOMERS), None),
        draw.hot(SKUS),
        quantity,
        price,
        draw.mostly(total, *PRICES),
        draw.hot([*star.CHANNELS, "Online"]),
        draw.choice(SEGMENTS),
        draw.choice(INSTANTS[:2]),
        draw.hot([*star.ORIGINS, ""]),
        draw.hot(["a" * 32, "b", "c" * 33, None]),
    )


def _random_crm_record(draw: RandomSampler) -> tuple:
    day = draw.choice([*DAYS, date(2025, 1, 8), date(2025, 1, 9), None])
    name = draw.choice([*NAMES, None])
    email = draw.mostly(draw.choice(EMAILS), "@" * 151)
    return (
        draw.mostly(draw.hot(CUSTOMERS), None),
        name,
        email,
        draw.choice(SEGMENTS),
        day,
    )


def _random_web_event(draw: RandomSampler) -> tuple:
    def random_item() -> tuple | None:
        return draw.mostly(
            (draw.choice([*CODES, None]), 1, draw.choice([*PRICES, None])), None
        )

    event_type = draw.choice([feeds.PAGE_VIEW, feeds.ADD_TO_CART, feeds.PURCHASE])
    return (
        draw.mostly(event_type, "PURCHASE", "search", None),
        draw.mostly(draw.choice(INSTANTS), None),
        draw.mostly(draw.hot([f"s{number}" for number in range(50)]), "", "1", None),
        draw.choice([draw.hot(CUSTOMERS), None]),
        draw.choice(["móvil", "Móvil", "😀", "￠", None]),
        draw.choice(["/", "/a/b", None]),
        draw.choice(REFERRERS),
        draw.choice([*CODES[:4], None]),
        draw.choice([*QUANTITIES, None]),
        _random_sale_id(draw),
        draw.choice([*PRICES, None]),
        draw.choice(["tarjeta", None]),
        draw.mostly(draw.some(random_item, 3), None),
    )


def _random_inventory_entry(draw: RandomSampler) -> tuple:
    return (
        draw.mostly(draw.hot(CODES[:6]), *CODES, None),
        draw.choice([*CODES, *[None] * 40]),
        draw.mostly(draw.hot(LOCATIONS[:3]), "L" * 50, "L" * 51, None),
        draw.choice([*STOCKS, None]),
        draw.mostly(20, INT_MAX, None),
        None,
    )


def _random_api_response(draw: RandomSampler) -> tuple:
    entries = draw.some(lambda: draw.mostly(_random_inventory_entry(draw), None), 6)
    status = draw.mostly("success", "SUCCESS", "error", None)
    return draw.mostly(draw.choice(INSTANTS), None), status, draw.mostly(entries, None)


def _random_error_row(draw: RandomSampler) -> tuple:
    record = _to_json(dict(zip(feeds.POS_RECORD.columns, _random_pos_record(draw))))
    reasons = [
        "Producto X no encontrado en mapeo",
        "Producto no encontrado en mapeo",
        "otro",
        "",
    ]
    return (
        draw.mostly("pos_ventas", "crm"),
        draw.mostly(
            record,
            record[:-1],
            record.replace("7.25", "7.255"),
            "{}",
            *INVALID_JSON_OBJECTS,
        ),
        draw.choice(reasons),
        draw.mostly(draw.choice(INSTANTS), None),
        draw.choice([False, False, True, None]),
    )


def _random_landing_file(draw: RandomSampler) -> tuple:
    def random_pos_line() -> str:
        well_formed_line = ",".join(
            "" if value is None else str(value) for value in _random_pos_record(draw)
        )
        return draw.choice([well_formed_line, draw.choice(POS_CSV_LINES)])

    def random_event() -> dict:
        fields = dict(zip(feeds.WEB_FEED.columns, _random_web_event(draw)))
        items = fields["items"] and [
            item and {"product_id": item[0]} for item in fields["items"]
        ]
        return fields | {
            "ts": 1,
            "timestamp": draw.choice(JSON_TIMESTAMPS),
            "items": items,
        }

    def random_entry() -> dict | None:
        return draw.mostly(
            dict(zip(feeds.STOCK_ENTRY.columns, _random_inventory_entry(draw))),
            {},
            None,
        )

    status = draw.mostly("success", "error", None)
    response = {
        "timestamp": draw.choice(JSON_TIMESTAMPS),
        "status": status,
        "data": draw.some(random_entry, 3),
    }
    bom = draw.mostly("", "\N{ZERO WIDTH NO-BREAK SPACE}")
    source, lines = draw.choice(
        [
            ("pos_ventas", [bom + "id_venta,...", *draw.some(random_pos_line, 25)]),
            ("crm", [bom + "id_cliente,...", *draw.choices(CRM_CSV_LINES, k=5)]),
            (
                "web_logs",
                draw.some(
                    lambda: draw.mostly(
                        _to_json(random_event()), *INVALID_JSON_OBJECTS
                    ),
                    20,
                ),
            ),
            (
                "web_logs",
                ["", *_to_json(draw.some(random_event, 3), indent=2).split("\n")],
            ),
            (
                "inventario",
                _to_json(draw.mostly(response, [random_event()]), indent=2).split("\n"),
            ),
        ]
    )
    text = draw.choice(["\n", "\r\n"]).join(lines)
    content = draw.mostly(text, "", text + "\n", text + "]", text[: len(text) * 2 // 3])
    return source, "file", INSTANTS[0], content


def _to_json(value, indent: int | None = None) -> str:
    return json.dumps(value, default=float, ensure_ascii=False, indent=indent)
