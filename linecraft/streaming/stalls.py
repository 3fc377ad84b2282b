"""Greeting calls that have gone silent."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linecraft.streaming.sinks import append_parquet

OUTPUT = "call_id bigint, silent_since bigint, names bigint"
# Numbers received, as pairs of first and last; then how the call stands, and its latest message.
STATE = "spans array<bigint>, end_seq bigint, closed boolean, latest bigint"


def _numbers(spans: list[int]) -> set[int]:
    return {i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b + 1)}


def _spans(numbers: set[int]) -> list[int]:
    """Neighbouring numbers as one pair, so that a call of any length is a few values."""
    return [i for n in sorted(numbers) for i in ([n] * ((n - 1 not in numbers) + (n + 1 not in numbers)))]


def _watch(patience: int):
    def step(key, frames: Iterator[pd.DataFrame], state: GroupState):
        spans, end_seq, closed, latest = state.get if state.exists else ([], None, False, None)
        names, stalls = _numbers(list(spans)), []
        if state.hasTimedOut:
            stalls.append((key[0], latest, len(names)))
            # The stall is reported; the next message starts a new silence.
            state.update((list(spans), end_seq, closed, None))
        else:
            # Most calls have a few rows, for which plain tuples take far less time than data frames.
            rows = sorted(row for frame in frames
                          for row in zip(*(frame[c].tolist() for c in ("at", "seq", "is_end", "is_error"))))
            for at, group in groupby(rows, lambda row: row[0]):
                if latest is not None and not closed and at > latest + patience:
                    stalls.append((key[0], latest, len(names)))
                for _, seq, is_end, is_error in group:
                    if is_error:
                        closed = True
                    elif is_end:
                        end_seq = seq if end_seq is None else min(end_seq, seq)
                    else:
                        names.add(seq)
                closed = closed or (
                    end_seq is not None and len(names) >= end_seq and names.issuperset(range(end_seq)))
                latest = at
            state.update(([] if closed else _spans(names), end_seq, closed, latest))
            if not closed:
                state.setTimeoutTimestamp((latest + patience) // 1000)
        if stalls:
            yield pd.DataFrame(stalls, columns=["call_id", "silent_since", "names"])
    return step


def stalled_calls(requests: DataFrame, minutes: int = 60) -> DataFrame:
    """One row per silence of more than ``minutes`` in a call that is neither complete nor failed.

    The clock is the latest arrival of any call's message, and messages come in the order
    of their arrival. A silence is reported as soon as the clock shows it, whether or not
    the call goes on later; ``names`` counts the different names received until then. A
    closed call keeps a marker of a few bytes, so that repeated messages don't reopen it.
    """
    rows = requests.withWatermark("arrived_at", "0 seconds").select(
        "call_id", "seq", "is_end", "is_error", "arrived_at", F.unix_micros("arrived_at").alias("at"))
    found = rows.groupBy("call_id").applyInPandasWithState(
        _watch(minutes * 60_000_000), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("call_id", F.timestamp_micros("silent_since").alias("silent_since"), "names")


def start_stalled_calls(stream: DataFrame, path: str, checkpoint: str, minutes: int = 60, trigger=None):
    return append_parquet(stalled_calls(stream, minutes), path, checkpoint, trigger)
