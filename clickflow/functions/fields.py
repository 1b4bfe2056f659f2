"""Typed accessors for event fields and payload values. Missing or invalid values are returned as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.rules import ADD_TO_CART, CHECKOUT, PAGE_VIEW, SHARED_USER_IDS

MONEY = "decimal(18,2)"

# Sort key for event-time order. The event ID breaks ties between equal client timestamps.
EVENT_ORDER = ("client_timestamp", "event_id")

# Counter columns of the product and conversion tables, mapped to the event type each one counts.
FUNNEL_COUNTERS = {
    "page_views_count": PAGE_VIEW,
    "adds_to_cart_count": ADD_TO_CART,
    "purchases_count": CHECKOUT,
}

_AMOUNT_PATTERN = r"\A[0-9]{1,9}([.][0-9]{1,2})?\z"
_QUANTITY_PATTERN = r"\A[0-9]{1,4}\z"


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def is_product_view() -> Column:
    return is_type(PAGE_VIEW) & sku().isNotNull()


def is_shared_user() -> Column:
    return F.col("user_id").isin(*SHARED_USER_IDS)


def payload(key: str) -> Column:
    return F.col("payload")[key]


def payload_or_empty() -> Column:
    return F.coalesce("payload", F.create_map().cast("map<string,string>"))


def map_size(mapping: Column | str) -> Column:
    """Return the number of entries in a map, or 0 for a null map."""
    return F.coalesce(F.array_size(F.map_keys(mapping)), F.lit(0))


def sku() -> Column:
    return payload("sku")


def category() -> Column:
    return payload("category")


def search_query() -> Column:
    return payload("search_query")


def quantity() -> Column:
    return F.when(
        payload("quantity").rlike(_QUANTITY_PATTERN),
        payload("quantity").try_cast("int"),
    )


def parse_amount(key: str) -> Column:
    """Parse a monetary amount from the payload, accepting only plain digits with at most two decimal places."""
    return F.when(
        payload(key).rlike(_AMOUNT_PATTERN), payload(key).try_cast("decimal(11,2)")
    )


def salt_bucket() -> Column:
    """Hash the event ID into one of 16 salt buckets to reduce skew from hot products."""
    return F.conv(F.substring(F.md5("event_id"), 1, 1), 16, 10).cast("int")


def with_event_order(value: Column) -> Column:
    """Wrap a non-null ``value`` in a struct that sorts by event order, so ``min``/``max`` select the first/last."""
    return F.when(value.isNotNull(), F.struct(*EVENT_ORDER, value.alias("value")))


def funnel_counts() -> list[Column]:
    return [
        F.count_if(is_type(event_type)).alias(name)
        for name, event_type in FUNNEL_COUNTERS.items()
    ]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity. Null input returns null."""
    return F.abs(column) < float("inf")
