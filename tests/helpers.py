import datetime
import math


def norm(v):
    """Comparable form of a value: floats rounded, NaN unified, lists kept in order."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    """Order-insensitive multiset of normalised rows."""
    out = {}
    for r in rows:
        k = tuple(norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out
