import datetime
import math


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(records):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def lines_df(spark, lines, file_name="f1", arrived_at=None):
    """A raw line table like the stored ones: file_name, arrived_at, line."""
    arrived_at = arrived_at or datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(file_name, arrived_at, x) for x in lines],
                                 "file_name string, arrived_at timestamp, line string")
