"""Ordered keyed state for streams: a user fold over each key's rows.

Spark hands a key's rows of one micro-batch to the function in chunks and in
no particular order.  :func:`ordered_flat_map` joins the chunks, sorts them
by the order column and then calls the user's step with the key's state, so
order-sensitive folds see rows in arrival order.  Micro-batches themselves
are taken in arrival order by the landed-folder source.

State is a small struct per key kept in the state store and checkpointed
with the query, so a restart resumes with state intact.  The step gets a key's
rows in slices of bounded size.  A user function needs its key's rows one after
another, so one task holds the columns it uses of one key's rows in a micro-batch,
whose size the source bounds; select no others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A step takes (key tuple, rows sorted by order, previous state tuple or None)
# and returns (output rows, new state tuple or None to drop the state).
Step = Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple | None]]

# Rows that a step gets at a time.
ROWS_PER_STEP = 100_000


def ordered_flat_map(df: DataFrame, keys: list[str], order: str, step: Step,
                     output_schema: T.StructType, state_schema: T.StructType) -> DataFrame:
    """Apply ``step`` per key and micro-batch with rows in ``order``; stream only."""
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        current = state.get if state.exists else None
        for start in range(0, len(rows), ROWS_PER_STEP):
            out, current = step(key, rows.iloc[start:start + ROWS_PER_STEP].reset_index(drop=True), current)
            if len(out):
                yield out
        if current is not None:
            state.update(current)
        elif state.exists:
            state.remove()

    return df.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def flush_cycle_step(size: int = 10):
    """Step of the keyed buffer: ``size`` rows buffered, the next one flushes them.

    State is ``(cycle, buffered row numbers)``; the triggering row is not kept.
    Emits ``(name, cycle, row_nums)`` per completed cycle.
    """
    def step(key: tuple, rows: pd.DataFrame, previous: tuple | None):
        cycle, buf = (previous[0], list(previous[1])) if previous else (0, [])
        emitted = []
        for value in rows["row_num"].tolist():
            if len(buf) < size:
                buf.append(int(value))
            else:
                cycle += 1
                emitted.append((key[0], cycle, buf))
                buf = []
        out = pd.DataFrame(emitted, columns=["name", "cycle", "row_nums"])
        return out, (cycle, buf)
    return step


FLUSH_OUTPUT = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("cycle", T.LongType()),
    T.StructField("row_nums", T.ArrayType(T.IntegerType()))])
FLUSH_STATE = T.StructType([
    T.StructField("cycle", T.LongType()), T.StructField("buffer", T.ArrayType(T.IntegerType()))])
