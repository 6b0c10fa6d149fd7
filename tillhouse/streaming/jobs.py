"""Factory functions that connect the streaming jobs to the feed files in a shop folder.

The job classes accept any streaming DataFrame with the feed's columns, so supporting another
source only requires new factory functions.
"""

from tillhouse.functions.parsing import DEFAULT_RULES, ReadingRules
from tillhouse.operators.joins import union_all
from tillhouse.sources.shop import ShopFolder
from tillhouse.streaming.customers import CustomerActivity
from tillhouse.streaming.live import LiveJob
from tillhouse.streaming.orders import FeedLanding, OrderStatus, StalledOrders
from tillhouse.streaming.revenue import CategoryRevenue, HourlyRevenue, NewOrderRevenue
from tillhouse.warehouse.cleaning import clean_columns
from tillhouse.warehouse.star import Star


def feed_landing(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> FeedLanding:
    """Create the job that ingests the order feed into a landing table."""
    return FeedLanding(clean_columns(shop.stream("order_feed"), rules), path)


def order_status(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> LiveJob:
    """Create the job that tracks each order's current status."""
    return OrderStatus(clean_columns(shop.stream("order_feed"), rules), path)


def stalled_orders(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> LiveJob:
    """Create the job that raises alerts for stalled orders."""
    return StalledOrders(clean_columns(shop.stream("order_feed"), rules), path)


def hourly_revenue(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> LiveJob:
    """Create the job that aggregates the item feed by hour."""
    return HourlyRevenue(clean_columns(shop.stream("item_feed"), rules), path)


def category_revenue(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> LiveJob:
    """Create the job that aggregates the item feed by day and category from the raw products."""
    items = clean_columns(shop.stream("item_feed"), rules)
    return CategoryRevenue(items, Star(shop, rules).dim_products, path)


def order_revenue(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> LiveJob:
    """Create the job that computes revenue per new order from the order and item feeds."""
    orders, items = (
        clean_columns(shop.stream(feed), rules) for feed in ("order_feed", "item_feed")
    )
    return NewOrderRevenue(orders, items, path)


def customer_activity(
    shop: ShopFolder, path: str, rules: ReadingRules = DEFAULT_RULES
) -> LiveJob:
    """Create the job that tracks activity for customers from the raw table and the customer feed."""
    star = Star(shop, rules)
    customers = union_all(
        [star.dim_customers, clean_columns(shop["customer_feed"], rules)]
    )
    return CustomerActivity(
        clean_columns(shop.stream("order_feed"), rules), star.orders, customers, path
    )


LIVE_JOBS = {
    factory.__name__: factory
    for factory in (
        feed_landing,
        order_status,
        stalled_orders,
        hourly_revenue,
        category_revenue,
        order_revenue,
        customer_activity,
    )
}
