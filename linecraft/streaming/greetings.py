"""Greeting replies over a stream of call messages.

* ``replies`` - 1 to 1: every request message gets ``greeting + name``.
* ``fanout`` - 1 to N: every request message gets n numbered greetings.
* ``fold_calls`` - N to 1, stateful: a call's names joined in ``seq`` order,
  emitted once when the call completes.

Request messages are rows that are neither end nor error rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linecraft.streaming.sinks import append_parquet

GREETING = "Hello "


def _requests(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_end") & ~F.col("is_error"))


def replies(df: DataFrame, greeting: str = GREETING) -> DataFrame:
    """``call_id, seq, message`` for every request row (re-deliveries included)."""
    return _requests(df).select("call_id", "seq",
                                F.concat(F.lit(greeting), F.col("name")).alias("message"))


def fanout(df: DataFrame, n: int = 10, template: str = "Hello[%d] %s") -> DataFrame:
    """``n`` numbered greetings (i = 0 .. n-1) per request row; none if n <= 0."""
    if n <= 0:
        return _requests(df).select("call_id", "seq", F.lit(None).cast("int").alias("i"),
                                    F.lit(None).cast("string").alias("message")).filter(F.lit(False))
    numbered = _requests(df).select("call_id", "seq", "name",
                                    F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    message = F.when(F.col("name").isNotNull(),
                     F.format_string(template, F.col("i"), F.col("name")))
    return numbered.select("call_id", "seq", "i", message.alias("message"))


# Calls that share one state are those with the same hash of their id. Checkpoints depend on this number.
CALL_GROUPS = 4096
FOLD_INPUT = ["call_id", "seq", "name", "is_end", "is_error"]
FOLD_OUTPUT = "call_id long, message string"
# The ids of closed calls, 8 bytes each; then what open calls have received so far.
FOLD_STATE = "closed binary, open array<struct<call_id: long, end_seq: long, seqs: array<long>, names: array<string>>>"


def _fold_step(greeting: str):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState):
        marks, waiting = state.get if state.exists else (b"", [])
        closed, failed = set(array("q", bytes(marks))), set()
        ends = {call: end_seq for call, end_seq, _, _ in waiting}
        received = {call: dict(zip(seqs, names)) for call, _, seqs, names in waiting}
        for pdf in batches:
            for call, seq, name, is_end, is_error in zip(*(pdf[c].tolist() for c in FOLD_INPUT)):
                call, seq = int(call), int(seq)
                if call in closed:
                    continue
                buffered = received.setdefault(call, {})
                if is_error:
                    failed.add(call)
                elif is_end:
                    old = ends.get(call)
                    ends[call] = seq if old is None else min(old, seq)
                elif isinstance(name, str):
                    old = buffered.get(seq)
                    buffered[seq] = name if old is None else min(old, name)
                else:
                    buffered.setdefault(seq, None)
        messages, still_open = {}, []
        for call, buffered in received.items():
            end_seq = ends.get(call)
            if call in failed:
                continue
            if end_seq is not None and len(buffered) >= end_seq and all(s in buffered for s in range(end_seq)):
                messages[call] = greeting + "".join(f" {buffered[s] or ''}! " for s in range(end_seq))
            else:
                still_open.append((call, end_seq, list(buffered.keys()), list(buffered.values())))
        # Closed calls keep only their id, so late messages of them are ignored.
        state.update((bytes(marks) + array("q", [*failed, *messages]).tobytes(), still_open))
        if messages:
            yield pd.DataFrame({"call_id": list(messages), "message": list(messages.values())})
    return step


def fold_calls(df: DataFrame, greeting: str = GREETING) -> DataFrame:
    """One ``call_id, message`` row per completed call, emitted once.

    State per open call holds the names received so far, keyed by ``seq`` so
    that re-deliveries count once; a call may pause for any time. A completed or
    failed call keeps only a marker of a few bytes, for good, so that rows
    delivered again however late can't re-open it. A null name counts as empty.

    Spark calls the state function once per group and batch, which takes far longer than
    to fold a call, so calls are dealt over ``CALL_GROUPS`` groups by a hash of their id.
    A group's state is read and written whole.
    """
    cols = df.select(F.pmod(F.xxhash64("call_id"), F.lit(CALL_GROUPS)).alias("group"), *FOLD_INPUT)
    return cols.groupBy("group").applyInPandasWithState(
        _fold_step(greeting), FOLD_OUTPUT, FOLD_STATE, "append", GroupStateTimeout.NoTimeout)


def start_replies(stream: DataFrame, path: str, checkpoint: str, trigger=None):
    return append_parquet(replies(stream), path, checkpoint, trigger)


def start_fanout(stream: DataFrame, path: str, checkpoint: str, n: int = 10, trigger=None):
    return append_parquet(fanout(stream, n), path, checkpoint, trigger)


def start_fold(stream: DataFrame, path: str, checkpoint: str, trigger=None):
    return append_parquet(fold_calls(stream), path, checkpoint, trigger)
