"""Hooks for a user's own logic, run through Arrow-batched pandas functions.

Built-in column expressions cover the library's own jobs; these functions
are for logic a user brings:

* :func:`map_rows` - one row in, one row out, on batch or stream frames;
* :func:`keyed_reduce` - a reduce function folded over each key's rows in
  order, emitting the running value per row;
* :func:`group_reduce` - each group, sorted, handed to a function that
  returns any number of rows.

For stateful streams see :func:`tallyfeed.streaming.state.ordered_flat_map`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfeed.operators.scan import scan_bounds, with_chunk

Record = dict
#: Rows of the order range that one call of a user's reducer may see.
PYTHON_ROWS_PER_CHUNK = 100_000
Reducer = Callable[[Record, Record], Record]


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it must return one row per input row."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = fn(frame)
            if len(out) != len(frame):
                raise ValueError("map function must return one row per input row")
            yield out

    return df.mapInPandas(run, schema)


def group_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 fn: Callable[[list[Record]], Iterable[Record]], schema: T.StructType | str) -> DataFrame:
    """Hand each group, sorted by ``order`` with nulls last, to ``fn``; it returns any number of rows.

    A whole group is one list of records, so groups should be bounded (for
    example a key plus a cycle or window number).  Many groups travel to
    Python and back in one batch, so small groups are cheap.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    out_type = df.sparkSession.createDataFrame([], schema).schema
    arrow_type = to_arrow_schema(out_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[Record] = []
        for batch in batches:
            found: list[Record] = []
            for first, row in zip(batch["_first"].to_pylist(), batch.select(batch.schema.names[:-1]).to_pylist()):
                if first and group:
                    found.extend(fn(group))
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_pylist(found, schema=arrow_type)
        if group:
            yield pa.RecordBatch.from_pylist(list(fn(group)), schema=arrow_type)

    return df.withColumn("_first", place == 1).mapInArrow(run, out_type)


def _fold(rows: pd.DataFrame, values: Sequence[str], reduce: Reducer,
          start: Record | None) -> tuple[list[Record], Record | None]:
    acc = start
    out = []
    for rec in rows[list(values)].to_dict("records"):
        acc = rec if acc is None else reduce(acc, rec)
        out.append(acc)
    return out, acc


def _exact_field(field: T.StructField) -> T.StructField:
    """Longs travel between steps as decimals: next to nulls pandas would round them."""
    return T.StructField(field.name, T.DecimalType(20, 0)) if isinstance(field.dataType, T.LongType) else field


def _exact(value: object) -> object:
    return Decimal(int(value)) if isinstance(value, (int, np.integer)) and not isinstance(value, bool) else value


def _plain(value: object) -> object:
    return int(value) if isinstance(value, Decimal) else value


def keyed_reduce(df: DataFrame, key: str, order: str, values: Sequence[str], reduce: Reducer,
                 value_schema: T.StructType, rows_per_chunk: int | None = None,
                 associative: bool = True) -> DataFrame:
    """Fold ``reduce`` over each key's rows in ``order``; one running value per row.

    Returns ``order, key`` and the running value's fields.  An associative
    reducer is folded in two levels: each ``(key, chunk)`` slice of the order
    range is folded on its own, the slices' results are folded per key, and
    each slice is then folded again from its prefix, so no task holds a
    whole key.  A non-associative reducer runs one sequential fold per key, in
    one task: each key must fit there.
    """
    fields = [f.name for f in value_schema.fields]
    longs = {f.name for f in value_schema.fields if isinstance(f.dataType, T.LongType)}
    out_schema = T.StructType([df.schema[order], df.schema[key], *value_schema.fields])
    staged = df.select(order, key, *values)

    def emit(rows: pd.DataFrame, running: list[Record]) -> pd.DataFrame:
        body = pd.DataFrame(running, columns=fields) if running else pd.DataFrame(columns=fields)
        return pd.concat([rows[[order, key]].reset_index(drop=True), body], axis=1)

    if not associative:
        def whole(frame: pd.DataFrame) -> pd.DataFrame:
            rows = frame.sort_values(order, kind="stable").reset_index(drop=True)
            running, _ = _fold(rows, values, reduce, None)
            return emit(rows, running)
        return staged.groupBy(key).applyInPandas(whole, out_schema)

    per_chunk = rows_per_chunk or PYTHON_ROWS_PER_CHUNK
    edges, n = bounds = scan_bounds(staged, order)[order]
    chunked = (with_chunk(staged, "_chunk", order, bounds, math.ceil(n / per_chunk)) if edges
               else staged.withColumn("_chunk", F.lit(0).cast("long")))

    total_schema = T.StructType([df.schema[key], T.StructField("_chunk", T.LongType()),
                                 *map(_exact_field, value_schema.fields)])

    def chunk_total(frame: pd.DataFrame) -> pd.DataFrame:
        rows = frame.sort_values(order, kind="stable")
        _, acc = _fold(rows, values, reduce, None)
        head = {key: [frame[key].iloc[0]], "_chunk": [frame["_chunk"].iloc[0]]}
        return pd.DataFrame({**head, **{f: pd.Series([_exact(acc[f]) if f in longs else acc[f]], dtype=object) for f in fields}})

    totals = chunked.groupBy(key, "_chunk").applyInPandas(chunk_total, total_schema)

    prefix_schema = T.StructType([df.schema[key], T.StructField("_chunk", T.LongType()),
                                  *[T.StructField(f"_p_{f.name}", _exact_field(f).dataType) for f in value_schema.fields]])

    def chunk_prefix(frame: pd.DataFrame) -> pd.DataFrame:
        rows = frame.sort_values("_chunk", kind="stable").reset_index(drop=True)
        acc, before = None, []
        for rec in rows[fields].to_dict("records"):
            rec = {f: _plain(v) for f, v in rec.items()}
            before.append(acc)
            acc = rec if acc is None else reduce(acc, rec)
        out = {key: rows[key], "_chunk": rows["_chunk"]}
        for f in fields:
            out[f"_p_{f}"] = pd.Series([(_exact(b[f]) if f in longs else b[f]) if b is not None else None for b in before], dtype=object)
        return pd.DataFrame(out)

    prefixes = totals.groupBy(key).applyInPandas(chunk_prefix, prefix_schema)
    on = chunked[key].eqNullSafe(prefixes[key]) & (chunked["_chunk"] == prefixes["_chunk"])
    joined = chunked.join(prefixes, on, "left").drop(prefixes[key]).drop(prefixes["_chunk"])

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        rows = frame.sort_values(order, kind="stable").reset_index(drop=True)
        first = rows.iloc[0]
        start = None if pd.isna(first[f"_p_{fields[0]}"]) and all(
            pd.isna(first[f"_p_{f}"]) for f in fields) else {f: _plain(first[f"_p_{f}"]) for f in fields}
        running, _ = _fold(rows, values, reduce, start)
        return emit(rows, running)

    return joined.groupBy(key, "_chunk").applyInPandas(finish, out_schema)
