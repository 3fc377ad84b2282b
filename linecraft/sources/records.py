"""Typed scans of the three delimited record formats.

Each ``classify_*`` function annotates every input line with its parsed fields
and a ``valid`` flag in one pass; ``scan_*`` splits that into typed records and
rejected lines (the quarantine output, kept unchanged with their file name).

Formats (no header, no quoting; one trailing CR is ignored):

* catalog: ``id::title::tags`` with pipe-separated tags; extra fields ignored.
* ratings: ``user::item::rating::time``; items and ratings are read, and the
  user where a job needs it.
* activity: ``base,M/D/Y,vehicles,trips``; extra fields ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.dates import parse_mdy_date
from linecraft.functions.numbers import parse_decimal, parse_integer
from linecraft.functions.text import leading_fields, strip_cr
from linecraft.session import fresh_dir


class Scan(NamedTuple):
    """Typed records and the lines set aside as invalid."""

    records: DataFrame
    rejects: DataFrame


def _classify(lines: DataFrame, sep: str, k: int, parse, keep: Sequence[str]) -> DataFrame:
    """One pass over the lines: parse the first ``k`` fields and flag validity."""
    enough, fields = leading_fields(strip_cr(F.col("line")), sep, k)
    staged = lines.select(*[F.col(c) for c in keep], "line",
                          enough.alias("_enough"),
                          *[f.alias(f"_f{i}") for i, f in enumerate(fields)])
    parsed, valid = parse([F.col(f"_f{i}") for i in range(k)])
    out = staged.select(*[F.col(c) for c in keep], "line", "_enough",
                        *[expr.alias(name) for name, expr in parsed.items()])
    return (out.withColumn("valid", F.coalesce(F.col("_enough") & valid(out), F.lit(False)))
            .drop("_enough"))


def classify_catalog(lines: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Annotate catalog lines with ``item_id, title, tags, valid``.

    Valid: at least three fields and an integer id (sign and digits only).
    """
    def parse(f):
        return ({"item_id": parse_integer(f[0]), "title": f[1], "tags": f[2]},
                lambda d: d["item_id"].isNotNull())
    return _classify(lines, "::", 3, parse, keep)


def classify_ratings(lines: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Annotate rating lines with ``user_id, item_id, rating, valid``.

    Valid: at least three fields, an integer item (field 1) and a finite
    decimal rating (field 2). ``user_id`` (field 0) is parsed but not checked.
    """
    def parse(f):
        return ({"user_id": parse_integer(f[0]), "item_id": parse_integer(f[1]),
                 "rating": parse_decimal(f[2])},
                lambda d: d["item_id"].isNotNull() & d["rating"].isNotNull())
    return _classify(lines, "::", 3, parse, keep)


def classify_activity(lines: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Annotate activity lines with ``base, day, vehicles, trips, valid``.

    Valid: at least four fields, a real calendar date and integer counts.
    """
    def parse(f):
        return ({"base": f[0], "day": parse_mdy_date(f[1]),
                 "vehicles": parse_integer(f[2]), "trips": parse_integer(f[3])},
                lambda d: (d["day"].isNotNull() & d["vehicles"].isNotNull()
                           & d["trips"].isNotNull()))
    return _classify(lines, ",", 4, parse, keep)


def _with_file(keep: Sequence[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(["file_name", *keep]))


def _select_after_parse(annotated: DataFrame, columns: Sequence[str], keep_valid) -> DataFrame:
    """Rows of ``annotated`` whose ``valid`` flag is ``keep_valid``, as ``columns``.

    The parsed columns pass through a one-row ``inline`` generator, which
    the optimizer does not look through: the validity filter then runs on
    the parsed values instead of being pushed down and re-evaluating the
    whole parse inside the scan's filter.
    """
    packed = F.inline(F.array(F.struct(*[F.col(c) for c in columns], F.col("valid"))))
    rows = annotated.select(packed)
    flag = F.col("valid") if keep_valid else ~F.col("valid")
    return rows.filter(flag).select(*columns)


def _split(annotated: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> Scan:
    records = _select_after_parse(annotated, [*keep, *columns], True)
    rejects = _select_after_parse(annotated, [*_with_file(keep), "line"], False)
    return Scan(records, rejects)


def scan_catalog(lines: DataFrame, keep: Sequence[str] = ()) -> Scan:
    """Catalog records ``item_id BIGINT, title, tags`` plus rejected lines."""
    return _split(classify_catalog(lines, _with_file(keep)),
                  ["item_id", "title", "tags"], keep)


def scan_ratings(lines: DataFrame, keep: Sequence[str] = (), with_user: bool = False) -> Scan:
    """Rating records ``item_id BIGINT, rating DOUBLE`` plus rejected lines."""
    cols = (["user_id"] if with_user else []) + ["item_id", "rating"]
    return _split(classify_ratings(lines, _with_file(keep)), cols, keep)


def scan_activity(lines: DataFrame, keep: Sequence[str] = ()) -> Scan:
    """Activity records ``base, day DATE, vehicles BIGINT, trips BIGINT`` plus rejects."""
    return _split(classify_activity(lines, _with_file(keep)),
                  ["base", "day", "vehicles", "trips"], keep)


def set_aside(scan: Scan, quarantine: str | None) -> None:
    """Write a scan's rejected lines, with their file name, to a new folder (none if not given)."""
    if quarantine:
        scan.rejects.write.mode("errorifexists").parquet(quarantine)


def load_records(scan: Scan, table: str, quarantine: str) -> DataFrame:
    """Write a scan's records and its rejected lines to two new folders; returns the table.

    Every input line is in exactly one of them. Rejects keep their file name as an
    ordinary column.
    """
    set_aside(scan, quarantine)
    scan.records.write.mode("errorifexists").parquet(table)
    return scan.records.sparkSession.read.schema(scan.records.schema).parquet(table)


def load_to_new_folder(scan: Scan, purpose: str) -> DataFrame:
    """``load_records`` into a fresh folder under the shared checkpoint folder."""
    root = fresh_dir(scan.records.sparkSession, purpose)
    return load_records(scan, f"{root}/table", f"{root}/quarantine")
