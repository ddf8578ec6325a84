"""Columns computed in Python, while all others pass through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clipstat.llm.words import slices


def add_columns(df: DataFrame, inputs: Sequence[str], types: Mapping[str, T.DataType],
                compute: Callable[..., Sequence[Sequence]]) -> DataFrame:
    """``df`` with the columns of ``types``, which ``compute`` derives from those of ``inputs``.

    ``compute`` gets one list for each input column, for some rows at a time,
    and returns one sequence for each new column. The first input is a text;
    rows are handed over in runs of about equal text length, so that long
    texts don't add up in memory. Columns with the new names are replaced.
    Only the inputs become Python values; other columns stay as they are.
    """
    kept = [c for c in df.columns if c not in types]
    replaced = [c for c in dict.fromkeys(inputs) if c not in kept]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(c, t) for c, t in types.items()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        kinds = [to_arrow_type(t) for t in types.values()]
        for batch in batches:
            for part in slices(batch.column(inputs[0]).to_pylist()):
                rows = batch.slice(part.start, part.stop - part.start)
                new = compute(*(rows.column(c).to_pylist() for c in inputs))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), *(pa.array(v, k) for v, k in zip(new, kinds))],
                    names=schema.names)

    return df.select(*kept, *replaced).mapInArrow(run, schema)
