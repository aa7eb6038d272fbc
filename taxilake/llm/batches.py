"""Running Python over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text handled at once by one task. A single longer text is still handled whole.
PART_BYTES = 8 << 20


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` cut between rows into parts of about PART_BYTES of text (its last column)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    number = (np.cumsum(sizes, dtype=np.int64) - sizes) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def from_texts(
    documents: DataFrame,
    keep: Sequence[str],
    text_column: str,
    schema: T.StructType | str,
    function: Callable[[list[pa.Array], list[bytes]], Sequence[pa.Array]],
) -> DataFrame:
    """Rows of ``schema`` that ``function`` makes from the columns ``keep`` and the UTF-8 texts of some documents.

    A null text is an empty one. How many rows come out is up to ``function``.
    """
    chosen = documents.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_column}`").cast("binary").alias("_text_"))
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                *columns, texts = part.columns
                yield pa.RecordBatch.from_arrays(list(function(columns, [t or b"" for t in texts.to_pylist()])), names)

    return chosen.mapInArrow(run, schema)


def map_texts(
    documents: DataFrame,
    keep: Sequence[str],
    text_column: str,
    added: str,
    function: Callable[[list[bytes]], Sequence[pa.Array]],
) -> DataFrame:
    """The columns ``keep`` of every document, followed by the columns that ``function`` makes from its text.

    ``function`` returns one array for each column of ``added``, a schema
    string. A column of ``keep`` with such a name is left out in favour of the
    new one.
    """
    new = T.StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.names]
    schema = T.StructType([*documents.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *new.fields])
    return from_texts(documents, kept, text_column, schema, lambda columns, texts: [*columns, *function(texts)])
