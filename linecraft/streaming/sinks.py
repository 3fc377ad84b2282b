"""Exactly-once stream sinks and readers of what they wrote."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linecraft.plans.stored import read_version, write_version

BATCH = "batch_id"


def start(writer, trigger: dict | None) -> StreamingQuery:
    """Start a query; by default process what is available now and stop."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_parquet(df: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append a stateless (or append-mode) stream to a Parquet folder."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path``, replacing it.

    A batch that is re-run after a failure rewrites the same partition, so the
    folder holds each batch's output exactly once.
    """
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def update_log(df: DataFrame, path: str, keys: Sequence[str], checkpoint: str,
               trigger: dict | None = None, fold_every: int = 16) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging changed rows per batch.

    After every ``fold_every`` batches the current rows of all ``keys`` are written as a
    snapshot, so that readers need only the batches after it.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    parts = [", ".join(f for f, name in zip(fields, df.columns) if (name in keys) == is_key) for is_key in (True, False)]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{path}/log", batch_id)
        if (batch_id + 1) % fold_every == 0:
            rows = latest(batch.sparkSession, path, *parts).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            write_version(rows, f"{path}/snapshots")

    return start(df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch of a stateless stream."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    return start(writer, trigger)


def latest(spark: SparkSession, path: str, keys: str, values: str) -> DataFrame:
    """Current value per key of an update log: the row of the highest batch.

    ``keys`` and ``values`` are column lists with types, so a log without rows can be read.
    Reads the newest snapshot and the batches logged after it.
    """
    schema = T.DataType.fromDDL(f"{keys}, {values}, {BATCH} bigint")
    snapshot, _ = read_version(spark, f"{path}/snapshots", schema)
    folded = snapshot.select(BATCH).first()
    log = spark.read.schema(schema).parquet(f"{path}/log").filter(F.col(BATCH) > (folded[0] if folded else -1))
    keys, values = T.DataType.fromDDL(keys).names, T.DataType.fromDDL(values).names
    packed = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.unionByName(snapshot).groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                                                 for v in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
