import math


def normalise(value):
    """Make values comparable: NaN equals NaN, aware datetimes become naive UTC."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows):
    out = {}
    for r in rows:
        key = tuple(normalise(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def diff(left, right, limit=5):
    """A readable description of the difference between two row multisets."""
    a, b = as_multiset(left), as_multiset(right)
    only_a = [k for k in a if a[k] != b.get(k, 0)][:limit]
    only_b = [k for k in b if b[k] != a.get(k, 0)][:limit]
    return f"left only: {only_a}\nright only: {only_b}"
