"""Where the sample tables lie, and comparison helpers: rows as sorted multisets of normalized tuples."""

import datetime as dt
import decimal
import math
import os

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_bag(df):
    return as_bag(df.collect())


def duck_bag(con, sql):
    return as_bag(con.sql(sql).fetchall())
