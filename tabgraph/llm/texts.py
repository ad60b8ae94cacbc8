"""Running a Python function over a text column in Arrow batches, one text at a time.

Tasks hold one Arrow batch and the results of about ``SLICE_BYTES`` of text, so a
task's memory does not grow with the table.  Functions get the text as UTF-8 bytes,
or ``None`` for a null text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StringType, StructType

#: Results are handed on after about so many bytes of text.
SLICE_BYTES = 4 << 20
#: The types a function may return, by name, for Spark and for Arrow.
TYPES = {
    "long": (LongType(), pa.int64()),
    "double": (DoubleType(), pa.float64()),
    "boolean": (BooleanType(), pa.bool_()),
    "string": (StringType(), pa.string()),
    "binary": (BinaryType(), pa.binary()),
    "strings": (ArrayType(StringType()), pa.list_(pa.string())),
}


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def each_text(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a string column as bytes, without decoding them."""
    for value in column.cast(pa.binary()):
        yield value.as_py()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE_BYTES``.

    Afterwards memory that is no longer used goes back to the system, because
    the same Python worker runs the tasks of later stages.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def map_texts(df: DataFrame, keep: Sequence[str], start: Callable, fields: dict[str, str], text: str = "text") -> DataFrame:
    """The columns ``keep`` plus a tuple of new values for each row.

    ``start`` runs once in every task, so it may build a model's tables there.
    It returns a function from the texts of a batch, in order, to their tuples.
    ``fields`` names the returned values and their types in ``TYPES``.  Other columns
    of ``df`` are neither read nor returned.
    """
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`"))
    kinds = [TYPES[kind][1] for kind in fields.values()]
    names = [*keep, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = start()
        for batch in slices(batches):
            made = list(judge(each_text(batch.column(len(keep)))))
            values = zip(*made) if made else [[] for _ in kinds]
            arrays = [pa.array(list(v), kind) for v, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], names)

    schema = StructType(rows.schema.fields[:-1])
    for name, kind in fields.items():
        schema = schema.add(name, TYPES[kind][0])
    return rows.mapInArrow(run, schema)


def filter_texts(df: DataFrame, start: Callable, text: str = "text") -> DataFrame:
    """The rows of ``df`` for which ``start()(text)`` is true, with all their columns."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = start()
        for batch in slices(batches):
            yield batch.filter(pa.array([bool(wanted(x)) for x in each_text(batch.column(at))], pa.bool_()))

    return df.mapInArrow(run, df.schema)
