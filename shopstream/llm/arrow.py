"""Run a function over the text column of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.session import ship_by_value

# Arrow types of new columns. Without them a batch of nulls or empty lists would get a type of its own.
TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
         "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(columns: list[str], new: list[str]) -> list[str]:
    """``columns`` but for those that new ones of the same name replace."""
    replaced = {n.lower() for n in new}
    return [c for c in columns if c.lower() not in replaced]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, text: str, keep: list[str], schema: str,
              function: Callable[[list, pa.RecordBatch], dict[str, list]], binary: bool = False) -> DataFrame:
    """``keep`` columns of ``df`` plus the columns named in ``schema``, computed from ``text``.

    ``function`` gets the texts of a batch (``None`` for null; UTF-8 bytes when ``binary``) and
    the batch of kept columns, and returns one list or array per new column. A new column replaces a
    kept one of the same name.
    """
    types = {name: TYPES[kind] for name, kind in (part.split() for part in schema.split(", "))}
    names = list(types)
    source = df.select(*[column(c) for c in without(keep, names)],
                       column(text).cast("binary" if binary else "string").alias("__text"))
    kept = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            new = function(batch.column(batch.num_columns - 1).to_pylist(), batch)
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(new[n], types[n]) for n in names],
                                             names=batch.schema.names[:-1] + names)

    return source.mapInArrow(run, f"{kept}, {schema}" if kept else schema)


def pack(text: bytes | None) -> bytes | None:
    """A text in compressed form, after its length."""
    return None if text is None else len(text).to_bytes(8, "big") + pa.compress(text, "zstd", asbytes=True)


def unpack(packed: bytes | None) -> bytes | None:
    return None if packed is None else pa.decompress(packed[8:], int.from_bytes(packed[:8], "big"), "zstd", asbytes=True)


def packed_texts(df: DataFrame, text: str) -> DataFrame:
    """``df`` with its binary column ``text`` packed, to move texts through a shuffle in less than half their size."""
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields)
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = batch.columns
            columns[place] = pa.array([pack(t) for t in columns[place].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return df.mapInArrow(run, schema)


ship_by_value(__name__)
