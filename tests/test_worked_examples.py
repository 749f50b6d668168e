"""Check reports and audits on small inputs against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.frames import make_df, values
from trastienda.reports import customers, inventory, web
from trastienda.tables.feeds import WEB_FEED
from trastienda.tables.star import CUSTOMERS, INVENTORY, PRODUCTS, SALES


def day(day_of_month: int) -> date:
    return date(2025, 1, day_of_month)


def sold(sale_id, on, store=5, customer=None, sku="A", quantity=1, total=0) -> tuple:
    return sale_id, day(on), store, customer, sku, quantity, None, Decimal(total)


def make_event(kind: str, session_id: str | None, hour: float, **fields) -> dict:
    event_time = datetime(2025, 1, 1) + timedelta(hours=hour)
    return {"event_type": kind, "session_id": session_id, "ts": event_time, **fields}


def test_rfm_scores_depend_on_count_of_strictly_lower_ranked_customers(spark):
    purchases = [(1, 1, 10), (1, 1, 10), (2, 1, 30), (2, 5, -10), (3, 5, 5), (4, 9, 99)]
    customer_sales = [
        sold(0, on, customer=customer_id, total=amount)
        for customer_id, on, amount in purchases
    ]
    sales = make_df(spark, SALES, *customer_sales, sold(0, on=10))
    customers_df = make_df(spark, CUSTOMERS, (2, None, None, "vip"))
    assert values(customers.customer_rfm(sales, customers_df)) == [
        (1, None, 9, 1, 20, 1, 1, 2),
        (2, "vip", 5, 2, 20, 2, 4, 2),
        (3, None, 5, 1, 5, 2, 1, 1),
        (4, None, 1, 1, 99, 4, 1, 4),
    ]


def test_order_is_attributed_to_last_session_or_user_touch_within_a_week(spark):
    def make_order(order_id, session_id, hour, amount, **fields):
        return make_event(
            "purchase",
            session_id,
            hour,
            order_id=order_id,
            total_amount=amount,
            **fields
        )

    events = [
        make_event("page_view", "s1", 0, referrer="https://old.example"),
        make_event("page_view", "s0", 1, referrer="HTTP://Ads.Example?x", user_id=7),
        make_event("page_view", "s1", 1.5, referrer="direct"),
        make_order(1, "s1", 2, Decimal(10), user_id=7),
        make_order(1, "s9", 3, Decimal(99)),
        make_order(2, "s1", 168, Decimal(20)),
        make_order(3, "s1", 168.01, None),
        make_event("page_view", None, 4, referrer="https://nobody.example"),
        make_order(4, None, 5, Decimal(5)),
    ]
    assert values(web.referrer_attribution(make_df(spark, WEB_FEED, *events))) == [
        ("ads.example", 1, 10),
        ("direct", 2, 5),
        ("old.example", 1, 20),
    ]


def test_funnel_counts_only_steps_completed_in_order(spark):
    sessions = {
        "at once": [("page_view", 1), ("add_to_cart", 1), ("purchase", 1)],
        "over midnight": [("page_view", 23), ("purchase", 24), ("add_to_cart", 25)],
        "cart first": [("add_to_cart", 1), ("page_view", 2)],
        "no view": [("purchase", 3)],
    }
    events = [
        make_event(kind, session_id, hour)
        for session_id, steps in sessions.items()
        for kind, hour in steps
    ]
    events += [
        make_event("other", "next day", 30, device=device)
        for device in ("tablet", "mobile")
    ]
    assert values(
        web.conversion_funnel(
            make_df(spark, WEB_FEED, *events, make_event("page_view", None, 1))
        )
    ) == [
        (day(1), None, 4, 3, 2, 1, 3),
        (day(2), "mobile", 1, 0, 0, 0, 0),
    ]


def test_valuation_forward_fills_stock_over_missing_days(spark):
    snapshots = [
        ("A", "X", 5, 1),
        ("B", "X", -1, 2),
        ("A", "X", 2, 3),
        ("A", "Y", 1, 2),
    ]
    stock = make_df(
        spark, INVENTORY, *((0, *fields, None, day(on)) for *fields, on in snapshots)
    )
    products = make_df(
        spark, PRODUCTS, {"sku_unificado": "A", "precio_sugerido": Decimal(10)}
    )
    assert values(inventory.inventory_valuation(stock, products)) == [
        ("X", day(1), 1, 0, 0, 5, 50),
        ("X", day(2), 2, 1, 1, 4, 50),
        ("X", day(3), 2, 1, 1, 1, 20),
        ("Y", day(2), 1, 0, 0, 1, 10),
        ("Y", day(3), 1, 1, 0, 1, 10),
    ]


def test_stock_movements_report_changes_not_explained_by_sales(spark):
    snapshots = [("TIENDA_05", 10, 1), ("TIENDA_05", 4, 4), ("TIENDA_05", 9, 5)]
    snapshots += [("DEPOT", 1, 1), ("DEPOT", 0, 2)]
    stock = make_df(
        spark,
        INVENTORY,
        *((0, "A", *fields, None, day(on)) for *fields, on in snapshots)
    )
    matched_sales = [sold(1, 2, quantity=6), sold(2, 4, quantity=-1)]
    unmatched_sales = [sold(3, 1), sold(4, 3, store=6), sold(5, 3, sku="B"), sold(6, 6)]
    assert values(
        inventory.stock_movements(
            stock, make_df(spark, SALES, *matched_sales, *unmatched_sales)
        )
    ) == [
        ("A", "TIENDA_05", day(4), day(1), 10, 4, 5, -1),
        ("A", "TIENDA_05", day(5), day(4), 4, 9, 0, 5),
    ]
