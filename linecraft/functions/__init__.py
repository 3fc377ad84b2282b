"""Column expressions shared by the readers, operators and jobs."""

from linecraft.functions.dates import iso_weekday, parse_mdy_date, weekday_label
from linecraft.functions.numbers import parse_decimal, parse_integer
from linecraft.functions.text import split_fields, strip_cr, tokens

__all__ = [
    "iso_weekday", "parse_decimal", "parse_integer",
    "parse_mdy_date", "split_fields", "strip_cr", "tokens", "weekday_label",
]
