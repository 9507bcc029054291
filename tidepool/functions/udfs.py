"""Entry points for user code, preferring vectorised forms.

Built-in column expressions are always the first choice. When arbitrary Python is needed these
helpers wrap it in Arrow-batched forms: a pandas scalar function, a grouped-map or grouped
aggregate over pandas frames, or a per-partition function with setup and teardown.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vectorized(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """A scalar function over pandas Series, applied a whole Arrow batch at a time."""
    def scalar(*cols: pd.Series) -> pd.Series:
        return fn(*cols)

    return F.pandas_udf(scalar, return_type)


def rows_of_each(df: DataFrame, column: str, fn: Callable[[object], Iterable[tuple]], schema: str) -> DataFrame:
    """Every row of ``df`` joined to the rows that ``fn`` returns for its ``column``, numbered from 0 in ``position``.

    ``schema`` names the fields of the returned tuples. A row for which nothing is returned is dropped.
    """
    class Rows:
        def eval(self, value):
            for position, row in enumerate(fn(value)):
                yield position, *row

    returned = F.udtf(Rows, returnType=f"position int, {schema}")
    return df.lateralJoin(returned(F.col(column).outer()))


def group_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Run ``fn`` over all rows of each group (one pandas frame per group).

    Each group must fit in one task's memory; prefer built-in aggregates, which combine partially
    before the shuffle, whenever one fits.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def group_aggregate(fn: Callable[[pd.Series], object], return_type: str) -> Callable[..., Column]:
    """A user aggregate: a pandas Series of a group's values to one value (use in ``agg``)."""
    def aggregate(values: pd.Series) -> object:
        return fn(values)

    return F.pandas_udf(aggregate, return_type)


class Average:
    """The mean of all values. Any object with these four methods can take its place."""

    def start(self):
        return 0.0, 0

    def add(self, state, value):
        return state[0] + value, state[1] + 1

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def finish(self, state):
        return state[0] / state[1] if state[1] else None


def merged_aggregate(df: DataFrame, key: str, value: str, aggregate: object) -> DataFrame:
    """``key, result`` for every key, null included; null values are skipped.

    Values are folded where they are read, into one state per key and batch; only these states are
    shuffled and merged, so no task sees all rows of a key.
    """
    kind = df.select(key).dtypes[0][1]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states: dict = {}
            for k, v in zip(*(c.to_pylist() for c in batch.columns)):
                state = states.get(k)
                state = aggregate.start() if state is None else state
                states[k] = state if v is None else aggregate.add(state, v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(states), batch.column(0).type), pa.array([pickle.dumps(s) for s in states.values()], pa.binary())],
                names=["key", "state"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [aggregate.finish(reduce(aggregate.merge, map(pickle.loads, s))) for s in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.float64())], names=["key", "result"])

    states = df.select(key, value).mapInArrow(fold, f"key {kind}, state binary")
    merged = states.groupBy("key").agg(F.collect_list("state").alias("states"))
    return merged.mapInArrow(merge, f"key {kind}, result double").withColumnRenamed("key", key)


def partition_apply(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    setup: Callable[[], object] | None = None,
                    teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Run ``fn`` over each partition in Arrow batches, with optional per-partition setup and
    teardown (for example opening and closing a client). With ``setup``, ``fn`` also receives
    the handle it returned."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        handle = setup() if setup else None
        try:
            for b in batches:
                yield fn(b, handle) if setup else fn(b)
        finally:
            if teardown:
                teardown(handle)

    return df.mapInPandas(run, schema)
