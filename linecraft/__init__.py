"""linecraft: text and delimited-record analytics on Spark DataFrames.

Modules:

* ``functions`` - column expressions (field splitting, strict number and date
  parsing, weekday labels, tuple text).
* ``sources`` - readers that turn raw lines into typed records, setting invalid
  lines aside, and sinks that write tuple text or run per-row side effects.
* ``operators`` - composable DataFrame operators (maps, filters, row expansion,
  joins, keyed and global aggregation, ordering, set operations, user-defined
  functions, sketches).
* ``plans`` - ready-made jobs built from the operators (word, tag and activity
  totals, top-rated titles, rating statistics, stored-table merges).
* ``streaming`` - Structured Streaming jobs over arriving messages and files.
"""

__version__ = "0.1.0"
