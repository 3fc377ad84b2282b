"""User-written functions as mappers, predicates, row expanders and aggregates.

Scalar and row-expanding functions run as Arrow-batched Python UDFs. User
aggregates run in two phases so that no key's rows ever meet in one task:
each input partition folds its own rows per key (``mapInArrow``), then the
partial results, at most one per key and partition, are merged per key
(``groupBy().applyInArrow``). Results therefore do not depend on how the
input is partitioned, as long as the user's functions are associative and
commutative.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_scalar(fn: Callable, return_type) -> Callable[..., Column]:
    """Wrap ``fn`` (one value in, one value out) as a column function."""
    return F.udf(fn, return_type, useArrow=True)


def udtf_flatmap(df: DataFrame, col: str, fn: Callable[[object], Iterable],
                 out: str = "value", out_type: str | T.DataType = "string") -> DataFrame:
    """One output row per element that ``fn`` returns for each input value.

    ``fn`` returning nothing (or ``None``) gives no rows for that input.
    """
    def expand(value):
        result = fn(value)
        return [] if result is None else list(result)

    element = T.DataType.fromDDL(out_type) if isinstance(out_type, str) else out_type
    expander = F.udf(expand, T.ArrayType(element), useArrow=True)
    return df.select(F.explode(expander(F.col(col))).alias(out))


_KEY = "_k"


def _keyed(df: DataFrame, keys: Sequence[str], col: str) -> tuple[DataFrame, list[str]]:
    if keys:
        return df.select(*keys, col), list(keys)
    return df.select(F.lit(0).alias(_KEY), col), [_KEY]


def _partial_fold(key_cols: list[str], col: str, start, step) -> Callable:
    """mapInArrow body: fold every key's values within one partition.

    Arrow values keep NULL, NaN and large integers apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        keys: dict = {}
        types = None
        for batch in batches:
            types = [batch.schema.field(k).type for k in key_cols]
            columns = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in key_cols]
            values = batch.column(batch.schema.get_field_index(col)).to_pylist()
            for *key, v in zip(*columns, values):
                if v is None:
                    continue
                # NaN differs from itself, yet is one key.
                own = tuple("NaN" if k != k else (k,) for k in key)
                if own in accs:
                    accs[own] = step(accs[own], v)
                else:
                    accs[own], keys[own] = start(v), key
        if accs:
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(zip(*keys.values()), types)],
                 pa.array([pickle.dumps(a) for a in accs.values()], pa.binary())],
                names=[*key_cols, "_acc"])
    return run


def _merge_partials(key_cols: list[str], schema: T.StructType, merge) -> Callable:
    """applyInArrow body: one row per key from ``merge(partials)``, a tuple of values."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        row = [*[table[k][0].as_py() for k in key_cols],
               *merge([pickle.loads(x.as_py()) for x in table["_acc"]])]
        return pa.table([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)
    return run


def _partial_schema(df: DataFrame, key_cols: list[str]) -> T.StructType:
    fields = [df.schema[k] for k in key_cols]
    return T.StructType([*fields, T.StructField("_acc", T.BinaryType())])


def udaf_reduce(df: DataFrame, col: str, fn: Callable, keys: Sequence[str] = (),
                out: str | None = None) -> DataFrame:
    """Fold ``fn(a, b)`` over each key's non-NULL values (globally if no keys).

    A key with one value returns it unchanged; the result type is the type
    of ``col``.
    """
    out = out or col
    data, key_cols = _keyed(df, keys, col)
    value_type = data.schema[col].dataType
    partial = data.mapInArrow(_partial_fold(key_cols, col, lambda v: v, fn),
                               _partial_schema(data, key_cols))
    result_schema = T.StructType([*[data.schema[k] for k in key_cols],
                                  T.StructField(out, value_type)])

    merged = partial.groupBy(*key_cols).applyInArrow(
        _merge_partials(key_cols, result_schema, lambda accs: (reduce(fn, accs),)), result_schema)
    return merged.drop(_KEY) if not keys else merged


def udaf_aggregate(df: DataFrame, col: str, zero, add: Callable, merge: Callable,
                   finish: Callable, result_schema: T.StructType | str,
                   keys: Sequence[str] = ()) -> DataFrame:
    """A user aggregate with its own accumulator.

    ``zero`` is copied for every partial result (callbacks may mutate it);
    ``add(acc, value)`` folds a value in, ``merge(acc1, acc2)`` combines two
    partial results and ``finish(acc)`` returns the output row as a tuple.
    Without keys the result is exactly one row, also for empty input.
    """
    if isinstance(result_schema, str):
        result_schema = T.DataType.fromDDL(result_schema)
    data, key_cols = _keyed(df, keys, col)
    partial = data.mapInArrow(
        _partial_fold(key_cols, col, lambda v: add(copy.deepcopy(zero), v), add),
        _partial_schema(data, key_cols))
    if not keys:
        # Guarantees one group, hence one result row, for empty input.
        seed = data.sparkSession.createDataFrame(
            [(0, pickle.dumps(copy.deepcopy(zero)))], _partial_schema(data, key_cols))
        partial = partial.unionByName(seed)
    out_schema = T.StructType([*[data.schema[k] for k in key_cols], *result_schema.fields])

    merged = partial.groupBy(*key_cols).applyInArrow(
        _merge_partials(key_cols, out_schema,
                        lambda accs: finish(reduce(merge, accs, copy.deepcopy(zero)))), out_schema)
    return merged.drop(_KEY) if not keys else merged
