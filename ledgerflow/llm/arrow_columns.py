"""Add computed columns in Arrow batches, leaving all other columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def unused_name(df: DataFrame, stem: str) -> str:
    """A name for a helper column that ``df`` does not have yet."""
    taken = {name.lower() for name in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The strings of a column one at a time, so that only one is copied at once."""
    return (value.as_py() for value in column)


def text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of a batch with about ``size`` bytes of text in a column; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // size
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_struct(
    df: DataFrame,
    name: str,
    kind: str,
    source: str,
    prepare: Callable[[], Callable[[Iterator[str | None]], list[dict]]],
) -> DataFrame:
    """``df`` with a struct column ``name`` of type ``kind``, computed from the texts of ``source``.

    Each task calls ``prepare`` once; the function it returns gets a batch's texts and gives a dict per
    text.  An existing column of that name is replaced.
    """
    df = df.drop(name)
    field = StructType.fromDDL(f"`{name}` {kind}")
    added = to_arrow_schema(field)[0]
    schema = StructType(df.schema.fields + field.fields)
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            values = pa.array(compute(texts_of(batch.column(at))), type=added.type)
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, added.name])

    return df.mapInArrow(run, schema)
