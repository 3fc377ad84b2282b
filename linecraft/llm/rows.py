"""Row identity: addressing single rows of tables whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def row_identity(key: str, text: str) -> list[Column]:
    """Columns that two rows share only if both their id and their text are equal."""
    return [F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("id_text"),
            F.xxhash64(text).alias("text_hash"),
            F.coalesce(F.length(text), F.lit(-1)).alias("text_length")]


IDENTITY = ["id_text", "text_hash", "text_length"]


def keep_listed(docs: DataFrame, listed: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` named in ``listed`` (``IDENTITY`` columns), one row for each entry.

    Texts cross the network once; rows that repeat exactly count as one.
    """
    names = unused(docs, *IDENTITY)
    tagged = docs.select("*", *[c.alias(n) for c, n in zip(row_identity(key, text), names)])
    wanted = listed.select(*[F.col(c).alias(n) for c, n in zip(IDENTITY, names)])
    return tagged.join(wanted, names, "left_semi").dropDuplicates(names).drop(*names)
