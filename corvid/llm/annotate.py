"""New columns computed from whole texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Characters of text handled together; a longer text is handled alone.
BATCH_CHARS = 1_500_000


def with_text_columns(docs: DataFrame, fields: list[StructField], make: Callable[[], Callable[[list[str]], list[list]]]) -> DataFrame:
    """``docs`` with further columns computed from its column ``text``.

    ``make`` is called once per task and returns a function from a list of
    texts to one list of values per field. Null texts are given as empty. A
    column that has the name of a new one is replaced.
    """
    names = {f.name.lower() for f in fields}
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])
    kept, types = docs.columns, [to_arrow_type(f.dataType) for f in fields]
    at = next(i for i, c in enumerate(kept) if c.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            first, size = 0, 0
            for last, text in enumerate(texts, 1):
                size += len(text)
                if size > BATCH_CHARS or last == len(texts):
                    found = compute(texts[first:last])
                    columns = [pa.array(values, kind) for values, kind in zip(found, types)]
                    rows = batch.slice(first, last - first)
                    yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*kept, *(f.name for f in fields)])
                    first, size = last, 0

    return docs.mapInArrow(run, StructType([*docs.schema, *fields]))
