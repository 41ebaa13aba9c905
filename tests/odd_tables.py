"""Generate small source tables with nulls, ties, duplicates, extreme values and malformed text.

All names, addresses, log lines and files are synthetic, and many are deliberately corrupted. The tables
satisfy only the source guarantees: their key constraints, and that rows sharing a key are exact duplicates.
"""

import json
from collections.abc import Sequence
from random import Random

CUSTOMERS = [f"C{n}" for n in range(40)] + ["", " C1", "c1", "Ç"]
ORDERS = [f"O{n}" for n in range(240)] + ["", "o1", "Ö"]
PRODUCTS = [f"P{n}" for n in range(24)] + ["", "P00000🙂1"]
STAFF = [*range(50), -1, 2**62]

NAMES = [
    None,
    "",
    " ",
    "ann",
    "  bo  ",
    "ÉLODIE",
    "mary-jo o'neil",
    "van  der BERG",
    "\tkim",
    'a,"b"',
    "🙂🙂x",
]
CITIES = [
    None,
    "",
    "ALL",
    "oslo",
    " Oslo ",
    "são paulo",
    "UNKNOWN",
    "unknown town",
    " unknown",
]
EMAILS = [
    None,
    "",
    "a@x.example",
    " A@X.example ",
    "a.b@x",
    "a@b@c.example",
    "plain",
    "@.",
    "\tb@y.example\n",
]
PHONES = [
    None,
    "",
    "(555) 010-0001",
    "5550100002",
    "+1 555 010 0003",
    "none",
    "５５５0100004",
]
FLAGS = [None, "", "true", "TRUE", "1", "Yes", "yes", " yes", "no"]
DATE_TEXTS = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "2024-1-05",
    " 2024-01-05",
    "05/01/2024",
    "2022-01-31",
]
DATE_TEXTS += [
    "2024-11-02",
    "2024-11-01",
    "2025-01-01",
    "2025-01-02",
    "2024-01-05\n",
    "2024-01-05T00",
]
DATES = [
    None,
    "1969-12-31",
    "2023-01-01",
    "2023-02-28",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-07",
]
DATES += [
    "2024-01-08",
    "2024-01-09",
    "2024-02-29",
    "2024-03-31",
    "2024-10-03",
    "2024-12-30",
    "2024-12-31",
]
STATUSES = [
    None,
    "",
    "ALL",
    "delivered",
    " Delivered ",
    "confirmed",
    "CANCELLED ",
    "canceled",
    "\tcancelled",
]
PAYMENTS = [
    None,
    "",
    "ALL",
    "cash",
    "Cash",
    "paypal",
    "credit_card",
    " credit_card",
    "voucher",
]
AMOUNTS = [
    None,
    "0",
    "-1",
    "-250.50",
    "0.01",
    "99.99",
    "100",
    "200",
    "500",
    "5000",
    "5000.01",
    "9999999999.99",
]
PRICES = [None, "0", "-3.33", "0.05", "19.99", "250", "1000", "1234.5", "9999999999.99"]
CATEGORIES = [None, "", "all", "toys", " Toys", "café", "garden", "garden"]
TAGS = [
    None,
    [],
    [None],
    ["", " "],
    ["eco", " Eco", "big box"],
    ["sale", None, "eco"],
    ["b", "a", "sale", "é"],
]

_REQUEST_TEMPLATE = (
    '{ip} - {user} [{time}] "{request}" {response} "{referrer}" "agent/1.0"'
)
_REQUEST_PARTS = {
    "ip": ["192.0.2.1", "192.0.2.2", "2001:db8::1", "-"],
    "user": ["-", "ann"],
    "time": [
        "31/Dec/2024:23:59:59 +0000",
        "01/Jan/2025:05:29:00 +0530",
        "30/Dec/2024:16:00:00 -0800",
        "31/Nov/2024:10:00:00 +0000",
        "01/dec/2024:10:00:00 +0000",
        "01/Dec/2024:24:00:00 +0000",
        "01/Dec/2024:10:00:00 +2500",
        "01/Dec/2024:10:00:00",
    ],
    "request": [
        "GET / HTTP/1.1",
        "get\t/Cart?id=1 HTTP/1.1",
        "POST /cart HTTP/1.1",
        "-",
        "",
        'GET /\\"x HTTP/1.1',
    ],
    "response": [
        "200 512",
        "200 128",
        "301 0",
        "403 -",
        "404 999999999",
        "500 1234567890",
        "- -",
        "+200 1e3",
        "",
    ],
    "referrer": ["-", "", " https://shop.example/ "],
}
MALFORMED_REQUESTS = [None, "", "   ", '""""', '"""', '192.0.2.9 - - [[x] "GET /cut']

SERVICE_LINES = {
    "app": [
        "2024-12-01 10:00:00 ERROR disk  full",
        "2024-12-01\tERROR disk full ",
        "2024-12-01 ERROR",
        "2024-12-01 10:00:00",
        "2024-12-01",
        " 2024-99-99 99:99:99 error a=1 b=x=y a=2 = c= =d word",
        "2024-12-01 INFO no ERRORS\rhere\nat all\r\n",
        "2024-12-01 k=v",
        "\tat Worker.run ERROR",
    ],
    "txn": [
        "2024-01-05| t1 |credit| ann o'NEIL |75| success ",
        "2024-01-05|t2|DEBIT|bo|012.50|SUCCESS|extra",
        " 2024-02-29 |t3|refund||-0.001|Success",
        "2024-02-30|t4|CREDIT|cy|1e3|SUCCESS",
        "2024-03-01|t5|CREDIT|di|123456789012.5|SUCCESS",
        "2024-04-01|t6|DEBIT|ed|10|FAILED",
        "|||||success",
        "2024-01-05|t7|CREDIT|short|1",
    ],
    "contact": [
        "id=1 name=ann  marie LEE email= A@X.example phone=(555) 010-0001 city=New  York ",
        "id= name= email= phone= city=",
        "id=2 city=early name=bo name=twice email=b@b@b.example phone=1 city=Oslo city=Bergen",
        "id=3 name=cy email=c.d@x phone=5550100002 city=two\nlines",
        " id=4 name=di email=d@x.example phone=5550100003 city=Oslo",
        "id=5 name=ed phone=1 email=e@x.example city=Oslo",
    ],
    "event": [
        '{"event": "buy", "amount": 1.5e1, "tags": [null, "fragile"], "address": {"city": "\\u00c5s", "pin": "007"}}',
        '{"event": "", "amount": "12", "product_id": "P\\n1", "tags": ["Fragile"], "address": "here", "x": [1]}',
        '{"amount": true, "tags": "fragile", "address": {"city": null}}',
        " {} ",
        '{"event": "cut"',
        '{"event": "two"} {}',
        '[{"event": "list"}]',
        "null",
    ],
}

_ORDERS_CSV_HEADER = (
    "order_id,customer_id,order_date,status,payment_method,total_amount,shipping_city"
)
_STORE_XML_TEMPLATE = (
    "<store><store_id>{}</store_id><store_name>{}</store_name></store>"
)
LANDING_FILES = {
    "stores/a.xml": """<?xml version="1.0" encoding="UTF-8"?>
        <!-- before --><stores kind="a>b">
          <store><store_id> S1 </store_id><store_name>Tom &amp; <![CDATA[<Co>]]> &#233;</store_name>
            <city>são  PAULO</city><state> sp</state><lat>-23.5</lat><lon>1e3</lon>
            <opened_date>2023-02-29</opened_date><extra>x</extra></store>
          <store id="7"><store_id>007</store_id><store_name>   </store_name><city/><lat> 1 </lat></store>
          <store><store_id>S2</store_id><store_name>\tA<!-- note -->B\n</store_name><state>null</state></store>
          <store><store_name>No id</store_name></store><store/>
          <closed><store><store_id>S8</store_id></store></closed>
        </stores><!-- after -->
    """,
    "stores/b.xml": f"<stores>{_STORE_XML_TEMPLATE.format('S3', 'first')}{_STORE_XML_TEMPLATE.format('S3', 'last')}</stores>",
    "stores/sub/c.xml": f"<stores>{_STORE_XML_TEMPLATE.format('S3', 'other file')}</stores>",
    "stores/none.xml": "<stores/>",
    "stores/cut.xml": f"<stores>{_STORE_XML_TEMPLATE.format('S4', 'cut')}<store>",
    "stores/twice.xml": f"<stores>{_STORE_XML_TEMPLATE.format('S5', 'one')}</stores><stores></stores>",
    "stores/tail.xml": f"<stores>{_STORE_XML_TEMPLATE.format('S6', 'tail')}</stores>x",
    "stores/amp.xml": f"<stores>{_STORE_XML_TEMPLATE.format('S7', 'a & b')}</stores>",
    "stores/empty.xml": "",
    "stores/d.XML": f"<stores>{_STORE_XML_TEMPLATE.format('S9', 'wrong case')}</stores>",
    "orders/a.csv": f"""{_ORDERS_CSV_HEADER}\r
        O1 , C1 ,2024-01-05,delivered,cash,12.50,"Oslo, ""East"" side"\r

        O1,,2024-02-30,"",  "cash"  ,"1,000",\t
        O2,C2,2024-01-05,"unclosed,cash,1,Oslo
        O3,C3,short
        O4,C4,2024-01-05,x,cash,-7,Oslo,long
        ,,,,,,""",
    "orders/b.csv": 'note, "shipping_city" ,total_amount,payment_method,status,order_date,customer_id, order_id\n'
    "x,Ås,.5,cash,Shipped,2024-12-31,C5,O5\n",
    "orders/c.csv": "order_id,customer_id\nO6,C6\n",
    "orders/header.csv": _ORDERS_CSV_HEADER,
    "orders/empty.csv": "",
    "orders/a.json": """[
        {"order_id": 9223372036854775807, "customer_id": 9223372036854775808, "amount": 1.0, "status": "completed"},
        {"order_id": "7", "product": "tea \\"x\\"\\n", "amount": -5, "status": "completed", "order_date": "soon"},
        {"status": "completed"}, {"status": "completed"}, {"status": "Completed"}, {}, null, 5]""",
    "orders/cut.json": '[{"order_id": 1, "status": "completed"},',
    "orders/tail.json": '[{"order_id": 2, "status": "completed"}] x',
    "orders/object.json": '{"order_id": 3, "status": "completed"}',
    "weather/cut.json": '{"data": [{"city": "Cut", "date": "2024-12-01", "temp_c": 1}]',
    "weather/none.json": '{"source": "x", "data": null}',
    "weather/list.json": '[{"data": [{"city": "List"}]}]',
    "weather/a.json.tmp": '{"data": [{"city": "Unfinished"}]}',
    "_READY": "é" * 64,
    "some.folder/name.": "x",
}


class _RandomDataGenerator(Random):
    def row(self, **choices: Sequence) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def keyed(self, key: str, values: Sequence, **choices: Sequence) -> list[dict]:
        return [{key: value, **self.row(**choices)} for value in values]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def fields(self, **choices: Sequence) -> dict:
        """Generate a JSON object with some fields randomly omitted."""
        return {
            name: value
            for name, value in self.row(**choices).items()
            if self.random() < 0.9
        }

    def objects(self, most: int, **choices: Sequence) -> list[dict]:
        return [self.fields(**choices) for _ in range(self.randint(0, most))]


def _build_skewed_foreign_keys(keys: Sequence, orphan_key: object) -> list:
    """Return foreign key values in which one hot key makes up about a third of the entries."""
    return [None, None, orphan_key, *keys[2:], *keys[2:3] * (len(keys) // 2)]


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    order_choices = {
        "customer_id": _build_skewed_foreign_keys(CUSTOMERS, "C999"),
        "status": STATUSES,
        "payment_method": PAYMENTS,
        "total_amount": AMOUNTS,
        "shipping_city": CITIES,
    }
    customer_choices = {
        "first_name": NAMES,
        "last_name": NAMES,
        "email": EMAILS,
        "phone": PHONES,
        "city": CITIES,
    }
    customer_choices |= {
        "state": CITIES,
        "country": CITIES,
        "signup_date": DATE_TEXTS,
        "is_active": FLAGS,
    }
    quantities = [None, -5, 0, 1, 10, 11, 2**31 - 1]
    batch_dates = [None, "2024-12-31", "2025-01-01", "2025-01-02", "2025-02-01"]
    tables = {
        "raw_customers": [
            {
                "customer_id": customer,
                "export_no": export_no,
                **rng.row(**customer_choices),
            }
            for customer in CUSTOMERS
            for export_no in rng.sample([-1, 1, 2, 10], rng.randint(1, 3))
        ],
        "raw_orders": rng.keyed(
            "order_id",
            ORDERS,
            order_date=DATES,
            ship_date=DATES,
            emp_id=_build_skewed_foreign_keys(STAFF[:12], 999),
            **order_choices,
        ),
        "raw_order_items": rng.keyed(
            "item_id",
            [f"I{n}" for n in range(700)],
            order_id=_build_skewed_foreign_keys(ORDERS, "O999"),
            product_id=_build_skewed_foreign_keys(PRODUCTS, "P999"),
            quantity=[None, -1, 0, 1, 1, 2, 3, 1000],
            unit_price=PRICES,
            discount_pct=[None, "0", "10", "33.33", "50", "100", "999.99", "-999.99"],
        ),
        "raw_products": rng.keyed(
            "product_id",
            PRODUCTS,
            product_name=NAMES,
            category=CATEGORIES,
            brand=NAMES,
            unit_price=PRICES,
            is_available=FLAGS,
            tags=TAGS,
        ),
        "raw_inventory": [
            {"product_id": product, "warehouse_id": warehouse, "last_updated": day}
            | rng.row(stock_qty=quantities, reorder_level=quantities)
            for product in [*PRODUCTS[3:], "P999"]
            for warehouse in ("W1", "w1", "")
            for day in rng.sample(
                ["2024-06-01", "2024-12-31", "2025-03-01"], rng.randint(0, 3)
            )
        ],
        "order_batches": [
            {**change, "batch_no": batch_no, "arrived_at": "2025-01-05 00:00:00Z"}
            for batch_no in range(-1, 6)
            for change in rng.keyed(
                "change_id",
                range(batch_no, 140, 7),
                order_id=[None, "O1", "O2", "O3", "N1", "N1", "N2", "N3", "N4", ""],
                order_date=batch_dates[: batch_no + 2],
                **order_choices
                | {
                    "total_amount": (
                        ["-1", "-1", "7"] if batch_no == 3 else [None, None, *AMOUNTS]
                    )
                },
            )
        ],
        "price_periods": rng.keyed(
            "product_id",
            [*PRODUCTS[1:12] * 6, "P999"],
            start_date=DATES[1:],
            end_date=[None, *DATES],
            price=PRICES,
        ),
    }
    return {name: rng.with_copies(rows) for name, rows in tables.items()}


def _generate_landing_files(rng: _RandomDataGenerator) -> list[dict]:
    reading_choices = {
        "city": [None, " ", "oslo", " OSLO", "Oslo", "são paulo"],
        "state": [None, " no "],
        "date": ["2024-11-31", "soon", *[f"2024-12-{day:02}" for day in range(1, 20)]],
        "temp_c": [None, "3", True, -2, 0, 0.5, 3, 3.0, 7.25, 12],
        "humidity_pct": [None, "wet", 80],
        "condition": [None, "Rain"],
    }
    weather_files = {
        f"weather/{n}.json": json.dumps(
            rng.fields(source=["sky"], fetched_at=[None, "2024-12-01", "2024-12-02"])
            | {"data": [*rng.objects(40, **reading_choices), None]},
            indent=1,
        )
        for n in range(8)
    }
    timestamps = ["2025-01-01 00:00:00Z", "2025-01-02 00:00:00Z"]
    files = (LANDING_FILES | weather_files).items()
    return [
        {"file_path": path, "file_text": text, "landed_at": rng.choice(timestamps)}
        for path, text in files
    ]


def _generate_response_body(rng: _RandomDataGenerator, endpoint: str) -> object:
    numbers = [None, "4", 4, 4.5, -0.25]
    ids = [None, "1", 1.5, 2**63, 2**62, 1, 2, 3, 4]
    if endpoint == "weather":
        metric_choices = dict.fromkeys(
            ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "weathercode"],
            numbers,
        )
        current = rng.fields(time=NAMES, **metric_choices)
        return rng.fields(
            latitude=numbers,
            longitude=numbers,
            current=[None, [], {}, current, current],
        )
    if endpoint == "forecast":
        series = [None, 5, [], numbers, numbers[::-1], [1.5]]
        days = [None, [], ["2024-12-01", None, "soon", "2024-12-04"]]
        return {
            "daily": rng.fields(
                time=days, temperature_2m_max=series, precipitation_sum=series
            )
        }
    if endpoint == "users":
        return rng.fields(
            name=NAMES,
            email=EMAILS,
            address=[None, "x", {"city": "Ås"}],
            company=[{}, {"name": ""}],
        )
    if endpoint == "posts":
        return rng.objects(6, id=ids, userId=ids, title=NAMES)
    if endpoint == "comments":
        results = rng.objects(4, id=ids, body=NAMES)
        return rng.fields(
            results=[None, results, results],
            next=["start", "1", "2", "3", "4", "01", "gone"],
        )
    return rng.objects(
        4,
        name=[None, {}, {"common": "Ruritania", "official": "Realm of Ruritania"}],
        region=NAMES,
        subregion=NAMES,
        capital=[None, [], [None, "Second"], ["Strelsau", "Zenda"]],
        population=ids,
        area=numbers,
        currencies=[
            None,
            {},
            {"ZZZ": {"name": "Crown"}, "AAA": {"name": "Ducat"}},
            {"XXX": None},
            {"YYY": {}},
        ],
        languages=[None, {}, {"zz": "Zendan", "mm": None, "aa": "Alpine"}],
        timezones=[None, [], ["UTC+01:00", None]],
    )


def _generate_api_responses(rng: _RandomDataGenerator) -> list[dict]:
    calls = rng.keyed(
        "call_id",
        rng.sample(range(5000), 900),
        request_id=[*range(300), *[0] * 150],
        logged_at=["2024-12-01 00:00:00Z", "2024-12-02 00:00:00Z"],
        endpoint=[
            "weather",
            "forecast",
            "users",
            "posts",
            "posts",
            "comments",
            "comments",
            "countries",
        ],
        resource_key=["1", "02", "3", str(2**62), "oslo", " OSLO", ""],
        page_token=[None, "start", "start", "1", "1", "2", "3", "4", "01"],
        status_code=[None, 204, 404, 429, 503, *[200] * 12],
        error_type=[None, "Timeout"],
        response_ms=[None, -1, 2**31 - 1, *range(1, 60)],
    )
    for call in calls:
        body = json.dumps(_generate_response_body(rng, call["endpoint"]))
        call["body"] = rng.choice(
            [None, "", "7", "<html>", body[:-1], f"{body},", *[body] * 24]
        )
    return calls


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    requests = [
        _REQUEST_TEMPLATE.format(**rng.row(**_REQUEST_PARTS)) for _ in range(150)
    ] + MALFORMED_REQUESTS * 3
    service_lines = [
        (name, line)
        for name, lines in SERVICE_LINES.items()
        for line in [None, "", *lines, lines[0]]
    ]
    return {
        **_generate_shop_tables(rng),
        "employees": rng.keyed(
            "emp_id",
            STAFF,
            emp_name=NAMES,
            dept=[None, "", "Sales", "Sales", "Sales", "sales"],
            job_title=NAMES,
            salary=[
                None,
                "-1",
                "49999.99",
                "50000",
                "65000",
                "80000",
                "80000.01",
                "120000",
            ],
            manager_id=[None, 999, *_build_skewed_foreign_keys(STAFF, 998)],
            status=[None, "Active", "active", "active", "active"],
            age=[None, 30, 31, 2**31 - 1],
            months_worked=[None, 0, 12],
        ),
        "access_log": [
            {
                "line_id": line_id,
                "log_file": rng.choice(["a.log", "a.log", "b.log", ""]),
                "log_line": line,
            }
            for line_id, line in zip(
                rng.sample(range(-99, 999), len(requests)), requests, strict=True
            )
        ],
        "service_log": [
            {"line_id": 3 * n, "log_name": name, "log_line": line}
            for n, (name, line) in enumerate(service_lines)
        ],
        "landing_files": _generate_landing_files(rng),
        "api_responses": _generate_api_responses(rng),
        "events": rng.with_copies(
            rng.keyed(
                "event_id",
                rng.choices(range(-20, 400), k=300),
                ts=[
                    None,
                    *[
                        f"2024-02-{day} {time}"
                        for day in range(20, 30)
                        for time in ("00:00:00", "23:59:59")
                    ],
                ],
                user_id=[None, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9],
                event_type=[
                    None,
                    "Error",
                    "error",
                    "purchase",
                    "view",
                    "view",
                    "view",
                    "view",
                ],
            )
        ),
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                [None, "", " \t\n", "b a A B", "É x é, é\x0bÉ", "a a b " * 3000 + "b"]
            )
        ],
    }
