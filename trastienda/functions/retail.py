"""Retail business rules: sale content hash, sale segment, low stock and referrer parsing."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    rlike,
    when,
)

from trastienda.functions import ColumnOrName
from trastienda.tables.star import ANONYMOUS, UNCLASSIFIED

# Columns included in a sale's content hash, in hashing order.
HASHED_COLUMNS = ("id_tienda", "fecha_venta", "id_producto", "cantidad", "total_venta")

# Stock is low below this multiple of its reorder level.
LOW_STOCK_FACTOR = Decimal("1.5")

_HTTP_SCHEME_PATTERN = "(?i)^https?://"


def content_hash(columns: Sequence[str] = HASHED_COLUMNS) -> Column:
    """Return the hex MD5 of a sale's columns joined by `|`. All columns must be non-null.

    One trailing zero is stripped from the total (40.0, 12.5, 7.25) to match the stored hashes.
    """
    string_cols = {name: col(name).cast("string") for name in columns}
    if "total_venta" in string_cols:
        string_cols["total_venta"] = regexp_replace(
            string_cols["total_venta"], "0$", ""
        )
    return md5(concat_ws("|", *string_cols.values()))


def sale_segment(customer_segment: ColumnOrName) -> Column:
    """Return the customer's segment: `UNCLASSIFIED` if null, `ANONYMOUS` without a customer."""
    segment = coalesce(customer_segment, lit(UNCLASSIFIED))
    return when(col("id_cliente").isNull(), ANONYMOUS).otherwise(segment)


def is_low_stock(factor: Decimal = LOW_STOCK_FACTOR) -> Column:
    """Check whether `stock` is below `factor * stock_minimo`; false if the minimum is null."""
    min_stock = col("stock_minimo")
    return min_stock.isNotNull() & (col("stock") < min_stock * lit(factor))


def is_http_url(referrer: ColumnOrName) -> Column:
    return rlike(referrer, lit(_HTTP_SCHEME_PATTERN))


def referrer_host(referrer: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, or null for any other string."""
    return lower(
        get(regexp_extract_all(referrer, lit(_HTTP_SCHEME_PATTERN + "([^/?#]*)")), 0)
    )
