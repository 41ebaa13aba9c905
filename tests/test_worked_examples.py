"""Edge-case tests for jobs, with hand-computed expected results."""

from datetime import date

import pytest

from tests.examples import orders


def test_rolling_window_uses_calendar_days_and_excludes_cancelled_orders(run):
    order_rows = orders(
        ("C1", "2024-01-01", "10.01"),
        ("C1", "2024-01-07", 20),
        ("C2", "2024-01-07", 99, " Cancelled"),
        (None, "2024-01-08", 40),
        ("C1", None, 5),
    )
    assert run("daily_sales", raw_orders=order_rows * 2) == [
        (None, 5, 1, 1, 5, None, None),
        (date(2024, 1, 1), 10.01, 1, 1, 10.01, 10.01, 10.01),
        (date(2024, 1, 7), 20, 1, 1, 20, 30.01, 15.01),
        (date(2024, 1, 8), 40, 1, 0, 40, 60, 30),
    ]


def test_trend_uses_rounded_growth(run):
    monthly_amounts = {"01": 2000, "03": 2001, "04": "2000.99", "05": 0, "06": 5}
    order_rows = orders(
        *[
            ("C1", f"2024-{month}-15", amount)
            for month, amount in monthly_amounts.items()
        ]
    )
    assert run(
        "monthly_growth", "order_month", "growth_pct", "trend", raw_orders=order_rows
    ) == [
        ("2024-01", None, None),
        ("2024-03", 0.1, "↑ growth"),
        ("2024-04", 0, "→ flat"),
        ("2024-05", -100, "↓ decline"),
        ("2024-06", None, None),
    ]


def test_running_spend_flags_only_first_limit_crossing(run):
    order_rows = orders(
        *[("C1", "2024-01-01", amount) for amount in (10_000, "0.01", -50, 100)]
    )
    assert run(
        "customer_running_spend",
        "order_no",
        "running_total",
        "crossed_limit",
        raw_orders=order_rows,
    ) == [
        (1, 10_000, False),
        (2, 10_000.01, True),
        (3, 9_950.01, False),
        (4, 10_050.01, False),
    ]


@pytest.mark.parametrize("copies", [1, 500])
def test_largest_orders_ignores_duplicates(run, copies):
    order_rows = orders(
        *[("C1", None, amount) for amount in (900, 7, 8, 7, 7, 7, None, 1)]
    )
    result = run(
        "largest_orders",
        "order_id",
        "global_rank",
        raw_orders=order_rows + order_rows[:1] * copies,
    )
    assert result == [("O0", 1), ("O1", 3), ("O2", 2), ("O3", 3), ("O4", 3)]


def test_rfm_assigns_remainder_to_first_quartile(run):
    order_rows = orders(
        *[(f"C{n}", f"2024-12-0{n}", 10) for n in range(1, 6) for _ in range(n)]
    )
    assert run(
        "customer_rfm_segments",
        "customer_id",
        "r_score",
        "f_score",
        "segment",
        raw_orders=order_rows,
    ) == [
        ("C1", 1, 1, "Lost"),
        ("C2", 2, 1, "Lost"),
        ("C3", 3, 2, "Lost"),
        ("C4", 4, 3, "Champion"),
        ("C5", 4, 4, "Champion"),
    ]


def test_max_line_total_does_not_overflow(run):
    line_item = ("I1", "O0", "P1", 2**31 - 1, "9999999999.99", "-999.99")
    (revenue,) = run(
        "product_revenue",
        "avg_line_total",
        raw_order_items=[line_item],
        raw_orders=orders(("C1",)),
    )
    assert revenue == pytest.approx([(2**31 - 1) * 9999999999.99 * 10.9999])


def test_sales_cube_counts_distinct_orders_per_cell(run):
    result = run(
        "sales_cube",
        raw_orders=[{"order_id": "O1", "shipping_city": "Oslo"}],
        raw_products=[("P1", "a", "toys"), ("P2", "b", None)],
        raw_order_items=[
            ("I1", "O1", "P1", 1, 1),
            ("I2", "O1", "P1", 1, 2),
            ("I3", "O1", "P2", 1, 4),
        ],
    )
    assert result == [
        ("category only", "ALL", None, 4, 1),
        ("category only", "ALL", "TOYS", 3, 1),
        ("city only", "Oslo", "ALL", 7, 1),
        ("city+category", "Oslo", None, 4, 1),
        ("city+category", "Oslo", "TOYS", 3, 1),
        ("grand total", "ALL", "ALL", 7, 1),
    ]


def test_price_reverts_after_promotion_ends(run):
    order_dates = ("2023-12-31", "2024-02-10", "2024-02-11")
    result = run(
        "weighted_average_price",
        price_periods=[
            ("P1", "2024-01-01", None, 10),
            ("P1", "2024-02-01", "2024-02-10", 6),
            ("P2", "2024-01-01"),
        ],
        raw_orders=orders(*[("C1", order_date) for order_date in order_dates]),
        raw_order_items=[
            ("I0", "O0", "P1", 50),
            ("I1", "O1", "P1", 2),
            ("I2", "O2", "P1", 1),
        ],
    )
    assert result == [("P1", 3, 7.33), ("P2", 0, 0)]


def test_batch_drops_rows_with_date_equal_to_watermark(run):
    dates_by_batch = {
        1: ["2025-01-02", "2024-12-31"],
        2: ["2025-01-02", "2025-01-03", None],
    }
    changes = [
        {"change_id": 10 * batch_no + i, "batch_no": batch_no, "order_date": order_date}
        for batch_no, order_dates in dates_by_batch.items()
        for i, order_date in enumerate(order_dates)
    ]
    assert run(
        "watermark_batch_replay",
        raw_orders=orders(("C1", "2024-12-31")),
        order_batches=changes * 2,
    ) == [
        (1, date(2024, 12, 31), 2, 1, 1, 0, 2),
        (2, date(2025, 1, 2), 3, 1, 1, 1, 3),
    ]


def test_daily_cutoff_stops_at_first_order_exceeding_capacity(run):
    quantities = (600, 400, 1, 5)
    result = run(
        "daily_capacity_cutoff",
        raw_orders=orders(*[("C1", "2024-01-01")] * len(quantities)),
        raw_order_items=[
            (f"I{i}", f"O{i}", "P1", quantity) for i, quantity in enumerate(quantities)
        ],
    )
    assert result == [(date(2024, 1, 1), "O1", 2, 1000, 2)]
