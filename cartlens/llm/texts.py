"""Arrow-batched Python work on whole texts, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_ROWS = 256

# Lower-case ASCII letters, every other ASCII character a space, the rest as it is.
LETTERS_ONLY = bytes(
    b if b >= 0x80 else b | 0x20 if chr(b).isalpha() else 0x20 for b in range(256)
)


def map_texts(
    df: DataFrame, id_col: str, text_col: str, fields: str, make: Callable[[], Callable[[bytes], tuple]]
) -> DataFrame:
    """One row per input row: its id and the values computed from its whole text.

    ``make`` is called once per task and returns the function that turns a text
    (UTF-8 bytes; a null text arrives as no bytes) into a tuple of the columns
    named in ``fields``. Only the id and the text are read, so other columns of
    ``df`` can have any names. A task holds one Arrow batch at a time, whose
    size Spark bounds in rows and in bytes.
    """
    id_type = df.schema[id_col].dataType
    schema = StructType([StructField("id", id_type), *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, work = to_arrow_schema(schema), make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [work(t or b"") for t in part.column(1).to_pylist()]
                made = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *made], schema=arrow)

    return df.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def gram_ids(text: bytes, size: int, buckets: int, piece: int = 1 << 20) -> Iterator[np.ndarray]:
    """Bucket of every run of ``size`` bytes in a text, in pieces of bounded length.

    ``buckets`` is a power of two. Runs are hashed by a rolling multiply-add
    over the whole array at once; neighbouring pieces overlap so that no run is
    lost or counted twice.
    """
    shift = np.uint32(32 - buckets.bit_length() + 1)
    for start in range(0, max(len(text) - size + 1, 0), piece):
        raw = np.frombuffer(text, np.uint8, min(piece + size - 1, len(text) - start), start).astype(np.uint32)
        n = len(raw) - size + 1
        h = raw[:n] + np.uint32(size)
        for k in range(1, size):
            h *= np.uint32(0x01000193)
            h ^= raw[k : k + n]
        h *= np.uint32(0x9E3779B1)
        yield h >> shift
