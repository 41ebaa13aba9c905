"""Customer job tests with hand-computed expected results. All names and addresses are synthetic."""

from datetime import date

from tests.examples import customers, lines, orders, products


def test_lifetime_counts_whole_months_between_month_ends(run):
    order_rows = orders(
        ("C0", "2024-01-31", 10),
        ("C0", "2024-02-29", None, "cancelled"),
        ("C1", "2024-10-03", 5),
        ("C1", "2024-11-04", 6),
        ("C2", None, None),
        (None, "2024-01-01", 1),
    )
    assert run("customer_lifetime", raw_orders=order_rows * 2) == [
        ("C0", date(2024, 1, 31), date(2024, 2, 29), 2, 10, 29, 1, 336, False),
        ("C1", date(2024, 10, 3), date(2024, 11, 4), 2, 11, 32, 1.03225806, 90, True),
        ("C2", None, None, 1, None, None, None, None, False),
    ]


def test_signup_within_sixty_days_overrides_rfm_score(run):
    # Each customer outranks the previous one on recency, frequency and monetary value, scoring 3, 6, 9 and 12.
    order_rows = orders(
        *[(f"C{i}", f"2024-12-{10 + i}", 5) for i in range(4) for _ in range(i + 1)]
    )
    customer_rows = customers(signup_date=["2024-11-01", "2024-11-02", "2025-01-02"])
    assert run(
        "rfm_score_segment_summary", raw_orders=order_rows, raw_customers=customer_rows
    ) == [
        ("Champion", 1, 20, 19),
        ("Lost", 1, 5, 22),
        ("Loyal", 1, 15, 20),
        ("New Customer", 1, 10, 21),
    ]


def test_retention_ignores_day_of_month_and_cancelled_first_orders(run):
    order_rows = orders(
        ("C0", "2023-11-05", 1, "Cancelled"),
        ("C0", "2023-12-31"),
        ("C0", "2024-01-01"),
        ("C0", "2024-01-20"),
        ("C1", "2023-12-01"),
        ("C2", "2023-12-15"),
        ("C2", None),
    )
    assert run("cohort_retention", raw_orders=order_rows) == [
        ("2023-12", 0, 3, 3, 100),
        ("2023-12", 1, 1, 3, 33.3),
    ]


def test_longest_purchase_gap_breaks_ties_by_earliest_date(run):
    purchases = [("C0", f"2024-12-{day:02}") for day in (1, 2, 2, 7, 12, 15)]
    assert run(
        "purchase_gaps", raw_orders=orders(*purchases, ("C1", "2025-01-03"))
    ) == [
        ("C0", 5, 5, date(2024, 12, 2), 3.5, 17),
        ("C1", 1, None, None, None, -2),
    ]


def test_tied_customers_share_rank_and_null_revenue_ranks_last(run):
    order_rows = orders(
        ("C0", None, 5),
        ("C1", None, 5),
        ("C2",),
        ("C2", None, 9, "cancelled"),
        ("C9", None, 7),
    )
    customer_rows = customers(
        first_name=[" Ann ", None, None],
        last_name=["Lee", "Roy", None],
        state=["ny ", None, None],
    )
    assert run("top_customers", raw_orders=order_rows, raw_customers=customer_rows) == [
        ("C0", "Ann Lee", "NY", 5, 1, 1),
        ("C1", "Roy", None, 5, 1, 1),
        ("C2", "", None, None, 1, 3),
    ]


def test_months_to_first_order_are_signed_whole_months(run):
    customer_rows = customers(signup_date=["2023-01-15", "2024-03-15", "2023-02-30"])
    order_rows = orders(
        ("C0", "2024-04-14"), ("C1", "2023-01-15"), ("C2", "2024-01-01")
    )
    assert run(
        "first_order_cohort", raw_orders=order_rows, raw_customers=customer_rows
    ) == [
        ("C0", "2023-01", "2024-04", 14, 2),
        ("C1", "2024-03", "2023-01", -14, -2),
        ("C2", None, "2024-01", None, None),
    ]


def test_order_counts_cancellations_and_buyer_snapshot_diff(run):
    order_rows = orders(
        ("C0", "2023-12-31", 1),
        ("C0", "2024-01-01", 2, " CANCELLED"),
        ("C0", "2025-01-01", None, "cancelled"),
        ("C8", "2023-01-01"),
        ("C9", "2024-12-31"),
        ("C7", None),
    )
    tables = {
        "raw_orders": order_rows * 2,
        "raw_customers": customers(first_name=["Ann", "Bo"]),
    }
    assert run("customer_order_counts", **tables) == [
        ("C0", 3, 3, 2, 0.67, 1, date(2024, 1, 1), True),
        ("C1", 0, 0, 0, 0, 0, None, False),
    ]
    assert run("cancelled_orders_view", **tables) == [
        ("C0", "Ann", 2, 2, date(2025, 1, 1))
    ]
    assert run("buyer_snapshot_diff", **tables) == [
        ("C0", "retained"),
        ("C8", "deleted"),
        ("C9", "new"),
    ]


def test_sales_channel_overlap_and_first_order_shipping(run):
    order_rows = orders(
        ("C0", "2024-01-01", 1, "", None, "2024-01-02"),
        ("C0", "2024-01-05", 1, "", 7, "2024-01-05"),
        ("C1", "2024-01-09", 1, "", None, "2024-01-11"),
        ("C2", "2024-01-09", 1, "", None, "2024-01-08"),
    )
    assert run("sales_channel_overlap", raw_orders=order_rows) == [(3, 1, 2, 0, 2)]
    assert run("first_order_shipping", raw_orders=order_rows) == [
        ("2024-01", 3, 1, 33.33)
    ]


def test_repeated_product_in_order_counts_as_one_purchase_and_two_line_items(run):
    tables = {
        "raw_customers": customers(state=["a", "b"]),
        "raw_orders": orders(("C0",), ("C0",), ("C0",), ("C0", None, 1, "cancelled")),
        "raw_products": products((" toys",), ("Toys",), ("tea",), (None,)),
        "raw_order_items": lines(
            *[(f"O{i}", "P0") for i in (0, 1, 2)],
            *[(f"O{i}", "P1") for i in (0, 0, 1, 3)],
        ),
    }
    assert run("repeat_purchase_pairs", **tables) == [("C0", "P0", 3)]
    expected = [
        ("C0", "TEA", 0),
        ("C0", "TOYS", 7),
        ("C1", "TEA", 0),
        ("C1", "TOYS", 0),
    ]
    assert run("customer_category_grid", **tables) == expected


def test_contact_checks_cover_active_customers_and_email_list_includes_inactive(run):
    customer_rows = customers(
        phone=["(555) 010-0000", None, "", "", None],
        email=["a@b.invalid", " A@B.invalid", "a.b", None, "a@b"],
        city=[" unknown", "Unknown", "Unknown", "UNKNOWN town", None],
        is_active=["1", "1", "1", "1", "no"],
    )
    assert run("contact_validity_report", raw_customers=customer_rows)[:3] == [
        ("C0", "5550100000", "valid", "valid", "clean"),
        ("C1", "", "invalid (0 digits)", "valid", "needs fix"),
        ("C2", "", "invalid (0 digits)", "invalid", "needs fix"),
    ]
    issues = [("C1", "missing phone"), ("C2", "invalid email"), ("C3", "unknown city")]
    assert (
        run("incomplete_profiles", "customer_id", "issue", raw_customers=customer_rows)
        == issues
    )
    assert run("distinct_contact_emails", raw_customers=customer_rows) == [
        ("a.b", "C2", 1, False, 2, 1),
        ("a@b", "C4", 1, False, 3, 1),
        ("a@b.invalid", "C0", 2, True, 1, 1),
    ]


def test_mail_labels_exclude_suppressed_addresses(run):
    customer_rows = customers(
        first_name=["élan ", "", None, "X", "X", "X"],
        last_name=["o'NEIL-ray", " roy", " ", None, None, None],
        email=[" 😀É@a.invalid", "@a.invalid", "", "x@TEST.invalid", "x@a.test", None],
    )
    assert run("customer_mail_labels", raw_customers=customer_rows) == [
        ("C0", "😀é@a.invalid", "Élan O'neil-ray <😀é@a.invalid>", 3, True),
        ("C1", "@a.invalid", "Roy <@a.invalid>", 1, False),
        ("C2", "", None, 0, False),
    ]


def test_customer_history_adds_version_only_when_normalized_value_changes(run):
    exports = [
        (1, "oslo", None),
        (2, " OSLO", None),
        (5, "Oslo", ""),
        (7, "Bergen", None),
        (9, "Oslo", None),
    ]
    customer_rows = [
        {"customer_id": "C0", "export_no": n, "city": city, "phone": phone}
        for n, city, phone in exports
    ]
    columns = (
        "version_no",
        "city",
        "from_export",
        "to_export",
        "is_current",
        "changed_fields",
    )
    assert run("customer_history", *columns, raw_customers=customer_rows * 2) == [
        (1, "Oslo", 1, 5, False, []),
        (2, "Oslo", 5, 7, False, ["phone"]),
        (3, "Bergen", 7, 9, False, ["phone", "city"]),
        (4, "Oslo", 9, None, True, ["city"]),
    ]
