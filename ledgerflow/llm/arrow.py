"""Add columns that Python computes for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def _parts(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, batch.num_rows * most_bytes // max(batch.nbytes, 1))
    return (batch.slice(at, rows) for at in range(0, max(batch.num_rows, 1), rows))


def add_columns(df: DataFrame, columns: str, start: Callable[[], Callable[[pa.RecordBatch], list]],
                batch_bytes: int = 1 << 62) -> DataFrame:
    """``df`` with the new ``columns`` (a DDL string) at its end.

    ``start`` is called once in each task and returns the function that turns a
    batch into one array or list per new column.  A column of ``df`` that has
    the name of a new one is replaced; ``start`` still sees its old values.
    Batches of more than ``batch_bytes`` are cut into about equal numbers of rows.
    """
    new = StructType.fromDDL(columns)
    taken = {name.lower() for name in new.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in (part for whole in batches for part in _parts(whole, batch_bytes)):
            made = [x.cast(t) if isinstance(x, pa.Array) else pa.array(x, t)
                    for x, t in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, names + new.names)

    return df.mapInArrow(run, StructType(kept + new.fields))


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """One list per given array of numbers."""
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts or [np.zeros(0, np.int32)])))
