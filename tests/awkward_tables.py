"""A small synthetic dataset covering the edge cases that the table contracts allow.

All names, emails, phone numbers and corrupted files here are invented for the tests. One hot key
covers about a third of every table, timestamps are tied or out of order, and rows are duplicated.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [
    "7",
    " 7",
    "007",
    "7.0",
    "",
    "é",
    "😀",
    "\uffee",
    *map(str, range(2, 7)),
    "10",
    "11",
    "12",
]
NEW_IDS = ["20", "21", "22", "o'x"]
NAMES = [
    "Ann Lee",
    " Ann Lee\u3000",
    "ann lea",
    "Anne Lée",
    "An",
    "",
    " ",
    'Bo "B", Jr\nline',
    "😀",
]
EMAILS = [
    None,
    "",
    "a@x.test",
    " A@X.TEST\xa0",
    "É@x.test",
    "none",
    "b@c@x.test",
    "c@x.test",
]
PHONES = [None, "", "555-0100 1", "(555) 01001", "123456", "5550100 2", "٥٥٥٠١٠٠١"]
TEXTS = [None, "", "North", " North", "north", "Unknown", "a,b"]
NUMBERS = [
    "1",
    "2",
    " 3 ",
    "1.0",
    "2e0",
    "-1",
    "0",
    "-0.0",
    "+4",
    "5.",
    "19.99",
    ".5",
    "1e3",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "2f",
    "1d",
    "$5",
    "1,50",
    "1e999",
    "0x1p3",
    "٣",
    "1_0",
    "Infinity",
]
DATES = [
    "2024-02-29",
    "2025-03-09 02:30:00",
    " 2023-11-15\n",
    "2024-03-10T23:59:59-05:00",
    "2025-12-31T00:00:00Z",
    "2019-12-31",
    "2026-01-01",
    "1582-10-10",
]
INVALID_DATES = [
    *(None, "", "soon", "2025-02-30", "2025-1-5", "2025-01-05T24:00:00", "2025-01-05Z"),
    *("2025-01-05 10:00", "2025-01-05 10:00:00.5", "0000-01-01", "2025-01-05T10:00:60"),
    *("03/15/2025", "15/03/2025", "02/29/2023", "20250315", "20251301", "10/10/1582"),
]
STATUSES = [None, "", "Completed", "completed ", "Cancelled", "CANCELLED", "Pending"]
DATE_KEYS = [
    20200101,
    20201231,
    20210101,
    20231114,
    20231115,
    20240229,
    20240310,
    20251231,
]
INVALID_DATE_KEYS = [
    0,
    -5,
    19700101,
    20230229,
    20230431,
    20231301,
    20230100,
    20260101,
    2147483647,
]
PRICES = [0.0, -0.0, -3.5, 0.01, 9.99, 50.0, 100.0, 250.0, 1000.01]

_CSV_HEADER = "id,customer_id,product_id,quantity,unit_price,order_date,status"
_CSV_RECORD_TEMPLATE = "C{},1,1,2,9.99,2025-03-01,Completed"
CSV_FILES = [
    ("utf-8", None),
    ("utf-8", b""),
    (None, "\ufeff".encode()),
    (None, b"\n\r\n"),
    (None, _CSV_HEADER.encode()),
    (
        None,
        f"\ufeff{_CSV_HEADER}\r\n{_CSV_RECORD_TEMPLATE.format(1)}\r\n\r\n{_CSV_RECORD_TEMPLATE.format(1)}".encode(),
    ),
    (
        "latin-1",
        f'{_CSV_HEADER},note\n{_CSV_RECORD_TEMPLATE.format(2)},"für ""Büro"",\r\n3\\"\n'.encode(
            "latin-1"
        ),
    ),
    (
        "utf-8",
        f"{_CSV_HEADER},note\n{_CSV_RECORD_TEMPLATE.format(3)},für\n".encode("latin-1"),
    ),
    ("utf-8", f'{_CSV_HEADER}\n{_CSV_RECORD_TEMPLATE.format(4)}\nC5,"open\n'.encode()),
    ("utf-8", f'{_CSV_HEADER}\n"C6"x,1\n'.encode()),
    (
        "utf-8",
        f'\n{_CSV_HEADER}\n{_CSV_RECORD_TEMPLATE.format(7)},\nC8,1\n""\n \nNA,"N/A",NULL,null,NaN, NA\n'.encode(),
    ),
    (
        "utf-8",
        b'"order_id",order_status,id,id,Status\na,b,c,d,e\n5" nail,\\N,"",007,\n',
    ),
    (
        "utf-8",
        b"order_date,unit_price,quantity,product_id,customer_id,order_id\n"
        b"2025-01-01,x,y,1,1,C9\n2025-01-01,1,1.5,1,1,C10\nsoon,1,1,1,1,C11\n2025-01-01,1,1,1,1,W1\n",
    ),
    ("utf-8", b"a,b,c,d,,\n1,9223372036854775808, +7 ,2.0,,\n-1,1,1,1e3,NA,2f\n"),
]
JSON_FILES = [
    *(
        None,
        "",
        "null",
        "3",
        '"text"',
        "[]",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        '[{"id": 1}',
    ),
    *(
        '[{"id": 1}] x',
        '[{"id": 1}]]',
        "[{'id': 1}]",
        '[{"id": 1, "price": NaN}]',
        '{"id": 1}',
    ),
    '{"id": [1, 2], "name": ["a"]}',
    '{"id": [1], "name": ["a"], "extra": []}',
    '{"id": [1], "name": null}',
    '{"id": [1], "name": {"0": "a"}}',
    '{"id": {"0": 1}, "name": ["a"]}',
    '{"id": {"0": 1}, "name": null}',
    '{"id": {"first": 1}}',
    '{"id": [], "name": []}',
    '{"id": {}, "name": {}}',
    '[{}, {"product_id": 7, "product_name": " Pen ", "price": " 2.50 ", "cost": true}]',
    '[{"id": null, "product_id": 8, "name": "x", "ID": 9, "price": 1e999, "cost": "1e2"}]',
    ' {\n"product_id": [1, "007"], "name": ["\\u00e9\\n", "b"], "price": [3, "2f"], "x": [{}, []]}',
    '{"id": {"10": 1, "2": 30, "-1": 31}, "name": {"2": "Ink", "10": "Cap"}, "x": {"5": null}}',
    '{"id": {"0": 40, "0": 41, "1": 42}, "name": {"0": "Cup", "01": "Jug"}}',
    '{"box": [1, 2]}',
]
RESPONSE_BODIES = [
    *(
        None,
        "",
        "<html>",
        "[]",
        "{}",
        "null",
        '{"id": 1}',
        '[{"id": 1}, 2]',
        '[{"id": 1}, null]',
    ),
    *('[{"id": 1, "name": "a"}, {"id"', '[{"id": 1}] x', "[{'id': 1}]", "[{}]"),
    json.dumps(
        [
            {
                "id": 7,
                "name": " Ann ",
                "email": "A@X.TEST",
                "Phone": "1",
                "more": {"id": 3},
            }
        ]
    ),
    json.dumps(
        [{"id": "1", "name": name, "address": '{"street": "text"}'} for name in "ABA"]
    ),
    json.dumps(
        [
            {
                "id": 10**25,
                "name": "é",
                "city": "Flat",
                "address": {"street": "1 Row", "state": 5},
            },
            {"id": 2, "name": "Bo", "city": "Flat", "address": None},
            {"id": 3, "name": None, "address": {}},
        ]
    ),
]


def write_edge_case_tables(output_dir: Path, template_dir: Path, seed: int = 1) -> None:
    """Write the nine tables to `output_dir`, using the schemas of those in `template_dir`."""
    generator = _EdgeCaseGenerator(seed)
    customers = generator.versions(generator.customer)
    products = generator.versions(generator.stored_product)
    tables = {
        "customer_feed": generator.feed(160, generator.raw_customer),
        "product_feed": generator.feed(160, generator.raw_product),
        "order_feed": generator.order_feed(),
        "dim_customer": customers,
        "dim_product": products,
        "fact_order": generator.facts(len(customers), len(products)),
        "order_files": [
            (i, generator.arrival(), "o.csv", *file) for i, file in enumerate(CSV_FILES)
        ],
        "product_files": [
            (i, generator.arrival(), "p.json", text)
            for i, text in enumerate(JSON_FILES)
        ],
        "customer_responses": generator.responses(),
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        schema = pq.read_schema(template_dir / f"{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def arrival(self) -> datetime:
        day = self.pick([0, 1, 2, 67, 180, 181, 182, 300, 364, 365, 370])
        offset = self.pick([0, 0, 1, 9_000_000_000, 86_399_999_999])
        return datetime(2025, 1, 1) + timedelta(days=day, microseconds=offset)

    def moment(self) -> datetime:
        start = datetime(
            self.random.randint(2019, 2026), self.pick([1, 2, 3, 11, 12]), 1
        )
        return start + self.pick(
            [timedelta(), timedelta(microseconds=-1), timedelta(days=14.5)]
        )

    def identifier(self) -> str | None:
        return "1" if self.chance(0.35) else self.pick([*IDS, *NEW_IDS, None])

    def number(self) -> str | None:
        return self.pick(NUMBERS if self.chance(0.8) else INVALID_NUMBERS)

    def customer(self) -> tuple:
        address_fields = [self.pick(TEXTS) for _ in range(3)]
        region = (
            self.pick(["North", "North", "North", "", None]),
            self.pick(["1", "1", "1", ""]),
        )
        return (
            self.pick(NAMES),
            self.pick(EMAILS),
            self.pick(PHONES),
            *address_fields,
            *region,
        )

    def raw_customer(self) -> tuple:
        name, *rest = self.customer()
        return (None if self.chance(0.1) else name, *rest)

    def stored_product(self) -> tuple:
        amounts = [self.pick([*PRICES, None]) for _ in range(2)]
        return (self.pick(NAMES), *(self.pick(TEXTS) for _ in range(3)), *amounts)

    def raw_product(self) -> tuple:
        text_fields = [self.pick(TEXTS) for _ in range(3)]
        return (self.pick([*NAMES, None]), *text_fields, self.number(), self.number())

    def varied(self, previous: tuple | None, make_attributes) -> tuple:
        """Return new attributes, or `previous` with at most one attribute changed."""
        generated = make_attributes()
        if previous is None or self.chance(0.3):
            return generated
        changed_index = self.random.randrange(len(generated) + 2)
        return tuple(
            generated[i] if i == changed_index else value
            for i, value in enumerate(previous)
        )

    def feed(self, count: int, make_attributes) -> list[tuple]:
        arrivals = sorted((self.arrival(), feed_id) for feed_id in range(-3, count))
        latest_by_key, rows = {}, []
        for received_at, feed_id in arrivals:
            business_key = self.identifier()
            latest_by_key[business_key] = self.varied(
                latest_by_key.get(business_key), make_attributes
            )
            rows.append(
                (feed_id, received_at, business_key, *latest_by_key[business_key])
            )
        return rows

    def order_feed(self) -> list[tuple]:
        rows = []
        for feed_id in range(700):
            order_id = f"W{self.random.randint(400, 750)}"
            order_id = (
                self.pick([None, "", "W0", "hot", "hot"])
                if self.chance(0.3)
                else order_id
            )
            order_date = self.pick(DATES if self.chance(0.85) else INVALID_DATES)
            batch_id = 0 if self.chance(0.3) else self.random.randint(1, 200)
            keys = (order_id, self.identifier(), self.identifier())
            values = (self.number(), self.number(), order_date, self.pick(STATUSES))
            num_copies = self.pick([1] * 20 + [2, 3])
            rows += [(feed_id, batch_id, self.arrival(), *keys, *values)] * num_copies
        return rows + [rows[0]] * 200

    def versions(self, make_attributes) -> list[tuple]:
        rows = []
        for business_key in ["1", *IDS]:
            count = 25 if business_key == "1" else self.random.randint(1, 4)
            version_numbers = sorted(self.random.sample(range(1, count + 2), count))
            attributes = None
            for version in version_numbers:
                attributes = self.varied(attributes, make_attributes)
                is_current = version == version_numbers[-1]
                scd_fields = (
                    self.moment(),
                    None if is_current else self.moment(),
                    is_current,
                    version,
                )
                rows.append(
                    (
                        business_key,
                        *attributes,
                        *scd_fields,
                        self.moment(),
                        self.moment(),
                    )
                )
        surrogate_keys = self.random.sample(range(len(rows)), len(rows))
        return [(key, *row) for key, row in zip(surrogate_keys, rows)]

    def facts(self, num_customer_keys: int, num_product_keys: int) -> list[tuple]:
        rows = []
        for i in range(500):
            date_key = (
                int(self.moment().strftime("%Y%m%d"))
                if self.chance(0.4)
                else self.pick(DATE_KEYS)
            )
            date_key = self.pick(INVALID_DATE_KEYS) if self.chance(0.1) else date_key
            keys = (
                self.random.randint(-1, num_customer_keys),
                self.random.randint(-1, num_product_keys),
            )
            quantity = self.pick([1, 1, 2, 3, 0, -1])
            price = self.pick(PRICES)
            amounts = (price, quantity * price, None, quantity * price * 0.1, 5.0)
            metadata = (self.pick(STATUSES), self.moment())
            rows.append(
                (3 * i - 5, f"W{i}", *keys, date_key, quantity, *amounts, *metadata)
            )
        return rows

    def responses(self) -> list[tuple]:
        cases = [("/users", 200, body) for body in RESPONSE_BODIES]
        cases += [
            ("/users", status, RESPONSE_BODIES[-2])
            for status in (None, 199, 299, 300, 503)
        ]
        cases += [
            (endpoint, 200, RESPONSE_BODIES[-2]) for endpoint in ("/Users", "/users/")
        ]
        return [
            (response_id, self.arrival(), endpoint, None, status, body)
            for response_id, (endpoint, status, body) in enumerate(cases)
        ]
