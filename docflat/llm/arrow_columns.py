"""Helper for operators that compute new columns of a document batch in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


#: Rows whose Python values exist at the same time.
SLICE_ROWS = 500


def add_arrow_columns(df: DataFrame, added: T.StructType,
                      compute: Callable[[pa.RecordBatch], list[list]]) -> DataFrame:
    """Add the columns ``added`` to ``df``; columns with these names are replaced.

    ``compute`` turns one Arrow batch into one list of values per added column.  The other
    columns pass through unchanged, whatever their type.
    """
    names = set(added.names)
    kept = [f for f in df.schema.fields if f.name not in names]
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE_ROWS) for b in batches
                      for at in range(0, b.num_rows, SLICE_ROWS)):
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(v, t) for v, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *added.names])

    return df.mapInArrow(run, T.StructType([*kept, *added.fields]))
