"""Builders for the synthetic rows used in example-based tests."""

LOGGED_AT = "2025-01-01 00:00:00Z"


def _build_rows_with_ids(
    id_column: str, prefix: str, columns: tuple[str, ...], specs: tuple[tuple, ...]
) -> list[dict]:
    return [
        {id_column: f"{prefix}{i}", **dict(zip(columns, spec))}
        for i, spec in enumerate(specs)
    ]


def orders(*specs: tuple) -> list[dict]:
    """Build orders O0, O1, ... from (customer, date, amount, status, seller, ship date); trailing fields are optional."""
    columns = (
        "customer_id",
        "order_date",
        "total_amount",
        "status",
        "emp_id",
        "ship_date",
    )
    return _build_rows_with_ids("order_id", "O", columns, specs)


def lines(*specs: tuple) -> list[dict]:
    """Build order lines, each duplicated, from (order, product, quantity, price, optional discount)."""
    return (
        _build_rows_with_ids(
            "item_id",
            "I",
            ("order_id", "product_id", "quantity", "unit_price", "discount_pct"),
            specs,
        )
        * 2
    )


def products(*specs: tuple) -> list[dict]:
    """Build products P0, P1, ..., each duplicated, from (category, name, tags); trailing fields are optional."""
    return (
        _build_rows_with_ids(
            "product_id", "P", ("category", "product_name", "tags"), specs
        )
        * 2
    )


def customers(**fields: list) -> list[dict]:
    """Build customers C0, C1, ... from column values, each preceded by an older export with all-null attributes."""
    latest_rows = _build_rows_with_ids(
        "customer_id", "C", tuple(fields), tuple(zip(*fields.values(), strict=True))
    )
    older_rows = [
        {"customer_id": row["customer_id"], "export_no": 1} for row in latest_rows
    ]
    return older_rows + [row | {"export_no": 2} for row in latest_rows]


def staff(*specs: tuple) -> list[dict]:
    """Build active employees 1, 2, ... from (department, salary, manager, age); trailing fields are optional."""
    columns = ("dept", "salary", "manager_id", "age")
    return [
        {
            "emp_id": emp_id,
            "emp_name": f"E{emp_id}",
            "status": "active",
            **dict(zip(columns, spec)),
        }
        for emp_id, spec in enumerate(specs, 1)
    ]


def calls(*specs: tuple) -> list[dict]:
    """Build successful API calls, in the given order, from (endpoint, key, body, optional page token)."""
    columns = ("endpoint", "resource_key", "body", "page_token")
    return [
        {
            "call_id": i,
            "request_id": i,
            "logged_at": LOGGED_AT,
            "status_code": 200,
            **dict(zip(columns, spec)),
        }
        for i, spec in enumerate(specs)
    ]


def make_landing_rows(texts_by_path: dict[str, str]) -> list[tuple]:
    return [(path, LOGGED_AT, text) for path, text in texts_by_path.items()]


def log(name: str, *texts: str) -> list[tuple]:
    return [(10 * i, name, text) for i, text in enumerate(texts)]
