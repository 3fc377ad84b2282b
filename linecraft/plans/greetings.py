"""Batch views of greeting calls: the state of every call and its reply.

A call is a sequence of name messages (``seq`` 0, 1, ...) closed by one end
row (``is_end``, ``seq`` = number of names) or one error row. Messages can
arrive late, out of order or twice; rows with the same ``(call_id, seq)``
count once. A call completes when its end row with ``seq`` m and name rows
for every ``seq`` 0 to m-1 are present and it has no error row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.plans.tables import load

GREETING = "Hello "


def _per_message(requests: DataFrame) -> DataFrame:
    """One row per ``(call_id, seq)`` with the call's end seq and error flag.

    The rows are hash-partitioned by call once; the de-duplication, the
    per-call window and the per-call aggregate that follows all reuse that
    partitioning, so the job shuffles a single time.
    """
    per_seq = (requests.repartition("call_id")
               .groupBy("call_id", "seq")
               .agg(F.max(F.col("is_end").cast("int")).alias("end"),
                    F.max(F.col("is_error").cast("int")).alias("err"),
                    F.min("name").alias("name")))
    call = Window.partitionBy("call_id")
    return (per_seq
            .withColumn("end_seq", F.min(F.when(F.col("end") == 1, F.col("seq"))).over(call))
            .withColumn("failed", F.max("err").over(call) == 1)
            .withColumn("is_name", (F.col("end") == 0) & (F.col("err") == 0)))


def call_status(requests: DataFrame) -> DataFrame:
    """Each call's status (``completed``, ``failed`` or ``open``) and names received."""
    rows = _per_message(requests)
    below_end = F.col("is_name") & (F.col("seq") >= 0) & (F.col("seq") < F.col("end_seq"))
    per_call = rows.groupBy("call_id").agg(
        F.first("failed").alias("failed"), F.first("end_seq").alias("end_seq"),
        F.count(F.when(F.col("is_name"), 1)).alias("names"),
        F.count(F.when(below_end, 1)).alias("_below"))
    status = (F.when(F.col("failed"), "failed")
              .when(F.col("end_seq").isNotNull() & (F.col("_below") == F.col("end_seq")),
                    "completed")
              .otherwise("open"))
    return per_call.select("call_id", status.alias("status"), "names")


def folded_replies(requests: DataFrame, greeting: str = GREETING) -> DataFrame:
    """One reply per completed call: the greeting, then ``' ' + name + '! '`` per seq."""
    rows = _per_message(requests)
    wanted = (~F.col("failed") & F.col("is_name") & (F.col("seq") >= 0)
              & (F.col("seq") < F.col("end_seq")))
    per_call = rows.groupBy("call_id").agg(
        F.first("failed").alias("failed"), F.first("end_seq").alias("end_seq"),
        F.count(F.when(wanted, 1)).alias("_below"),
        F.sort_array(F.collect_list(F.when(wanted, F.struct("seq", "name")))).alias("_names"))
    done = per_call.filter(~F.col("failed") & F.col("end_seq").isNotNull()
                           & (F.col("_below") == F.col("end_seq")))
    pieces = F.transform(F.col("_names"),
                         lambda x: F.concat(F.lit(" "), F.coalesce(x["name"], F.lit("")),
                                            F.lit("! ")))
    return done.select("call_id", F.concat(F.lit(greeting), F.array_join(pieces, ""))
                       .alias("message"))


def call_status_query(spark: SparkSession, folder: str) -> DataFrame:
    return call_status(load(spark, folder, "greeting_requests"))


_DEDUP = """WITH per_seq AS (
  SELECT call_id, seq, bool_or(is_end) AS e, bool_or(is_error) AS x,
         min(name) FILTER (WHERE name IS NOT NULL) AS name
  FROM greeting_requests GROUP BY call_id, seq),
calls AS (
  SELECT call_id, bool_or(x) AS failed, min(seq) FILTER (WHERE e) AS m,
         count(*) FILTER (WHERE NOT e AND NOT x) AS names
  FROM per_seq GROUP BY call_id),
below AS (
  SELECT p.call_id, count(*) AS k FROM per_seq p JOIN calls c USING (call_id)
  WHERE NOT p.e AND NOT p.x AND p.seq >= 0 AND p.seq < c.m GROUP BY p.call_id)
"""

CALL_STATUS_SQL = _DEDUP + """SELECT call_id,
       CASE WHEN failed THEN 'failed'
            WHEN m IS NOT NULL AND coalesce(k, 0) = m THEN 'completed'
            ELSE 'open' END AS status,
       names
FROM calls LEFT JOIN below USING (call_id)"""

FOLDED_REPLIES_SQL = _DEDUP + """SELECT c.call_id,
       'Hello ' || coalesce(string_agg(' ' || coalesce(p.name, '') || '! ', '' ORDER BY p.seq)
                             FILTER (WHERE NOT p.e AND NOT p.x AND p.seq >= 0 AND p.seq < c.m), '')
         AS message
FROM calls c LEFT JOIN below b USING (call_id) JOIN per_seq p USING (call_id)
WHERE NOT c.failed AND c.m IS NOT NULL AND coalesce(b.k, 0) = c.m
GROUP BY c.call_id"""
