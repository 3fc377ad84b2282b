"""The record rules restated in DuckDB SQL, so tests can check jobs independently.

Each constant is a list of common table expressions over the raw line tables
(``movie_lines``, ``rating_lines``, ``trip_lines``, ``corpus_lines``) that
restates a parsing rule in SQL. Query modules prefix the SQL statement of
their results with them; tests compare every Spark query with its statement.
"""

from __future__ import annotations


def _split(table: str, sep: str) -> str:
    """Rows of ``table`` with ``t`` (one CR dropped) and ``fields`` (Java split)."""
    return f"""
      SELECT *, CASE WHEN t = '' THEN ['']
                     WHEN p IS NULL THEN []::VARCHAR[]
                     ELSE parts[1:len(parts) - p + 1] END AS fields
      FROM (SELECT *, string_split(t, '{sep}') AS parts,
                   list_position(list_reverse(list_transform(string_split(t, '{sep}'),
                                 lambda x: x <> '')), true) AS p
            FROM (SELECT *, regexp_replace(line, '\\r$', '') AS t FROM {table}))"""


INTEGER_RE = "'[+-]?[0-9]+'"
DECIMAL_RE = "' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *'"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER_RE}) THEN TRY_CAST({expr} AS BIGINT) END"


def _dec(expr: str) -> str:
    v = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_RE}) AND isfinite({v}) THEN {v} END"


# Catalog lines annotated (catalog_parsed) and valid catalog records (catalog).
CATALOG_SQL = f"""
catalog_parsed AS (
  SELECT file_name, arrived_at, line, fields,
         CASE WHEN len(fields) >= 3 THEN {_int('fields[1]')} END AS item_id,
         fields[2] AS title, fields[3] AS tags
  FROM ({_split('movie_lines', '::')})),
catalog AS (SELECT * FROM catalog_parsed WHERE item_id IS NOT NULL)"""

# Rating lines annotated (ratings_parsed) and valid ratings (ratings).
RATINGS_SQL = f"""
ratings_parsed AS (
  SELECT file_name, line, fields,
         {_int('fields[1]')} AS user_id,
         {_int('fields[2]')} AS item_id,
         {_dec('fields[3]')} AS rating,
         {_int('fields[2]')} IS NOT NULL AND {_dec('fields[3]')} IS NOT NULL
           AND len(fields) >= 3 AS valid
  FROM ({_split('rating_lines', '::')})),
ratings AS (SELECT * FROM ratings_parsed WHERE valid)"""

# Activity lines annotated (trips_parsed) and valid activity records (trips).
TRIPS_SQL = f"""
trip_dates AS (
  SELECT *, string_split(fields[2], '/') AS dp FROM ({_split('trip_lines', ',')})),
trip_parts AS (
  SELECT *, {_int('dp[1]')} AS m, {_int('dp[2]')} AS d, {_int('dp[3]')} AS y FROM trip_dates),
trips_parsed AS (
  SELECT file_name, line, fields, fields[1] AS base,
         CASE WHEN len(dp) >= 3 AND m BETWEEN 1 AND 12 AND d >= 1 AND abs(y) <= 200000
              THEN try(make_date(y, m, d)) END AS day,
         {_int('fields[3]')} AS vehicles, {_int('fields[4]')} AS trips
  FROM trip_parts),
trips AS (SELECT * FROM trips_parsed
          WHERE len(fields) >= 4 AND day IS NOT NULL AND vehicles IS NOT NULL
            AND trips IS NOT NULL)"""

# Space-separated tokens of every corpus line (tokens), one row per occurrence.
TOKENS_SQL = """
corpus_t AS (SELECT regexp_replace(line, '\\r$', '') AS t FROM corpus_lines),
tokens AS (
  SELECT unnest(CASE WHEN t = '' THEN ['']
                     WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(t, ' '), ' ') END) AS word
  FROM corpus_t)"""

# Distinct non-empty tags carried by each valid catalog record (record_tags).
RECORD_TAGS_SQL = """
catalog_numbered AS (SELECT row_number() OVER () AS rec, * FROM catalog),
record_tags AS (
  SELECT DISTINCT rec, item_id, title, tag
  FROM (SELECT rec, item_id, title, unnest(tag_list) AS tag
        FROM (SELECT rec, item_id, title,
                     CASE WHEN tags = '' THEN [''] ELSE string_split(tags, '|') END AS tag_list
              FROM catalog_numbered))
  WHERE tag <> '')"""
