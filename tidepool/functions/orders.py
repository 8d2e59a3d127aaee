"""Column expressions for order requests: type names, stored prices and repeatable fill sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored names of the order types, indexed by their ordinal 0 to 4.
ORDER_TYPE_NAMES: tuple[str, ...] = ("MARKET", "LIMIT", "STOP", "STOP_LIMIT", "WITH_OR_WITHOUT")

# Seed of the fill-size hash; fixing it makes replays repeat their fills.
FILL_SEED = 42


def order_type_name(ordinal: Column) -> Column:
    """Name of an order-type ordinal; null for null or any value outside 0 to 4."""
    names = F.array(*[F.lit(n) for n in ORDER_TYPE_NAMES])
    return F.when(ordinal.between(0, len(ORDER_TYPE_NAMES) - 1), F.get(names, ordinal))


def to_price(raw: Column) -> Column:
    """Stored two-decimal price of a double, or null when null or outside -999.99 to 999.99.

    The double is taken in its shortest decimal form (its string cast), so 1.005 is 1.005 and
    not the binary 1.00499..., then rounded half away from zero to two places.
    """
    exact = raw.cast("string").try_cast("decimal(38,20)")
    return F.round(exact, 2).try_cast("decimal(5,2)")


def fill_quantity(order_id: Column, fill_no: Column, quantity: Column, seed: int = FILL_SEED) -> Column:
    """Repeatable fill size in 0 .. quantity div 3 - 1, hashed from (seed, order_id, fill_no).

    The hash is the first 32 bits of an MD5, so the same order and fill always get the same
    size, independent of partitioning and engine.
    """
    h = F.substring(F.md5(F.concat_ws(":", F.lit(seed), order_id, fill_no)), 1, 8)
    return F.pmod(F.conv(h, 16, 10).cast("bigint"), F.floor(quantity / 3).cast("bigint")).cast("int")
