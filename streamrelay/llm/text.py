"""Passing whole texts through Arrow batches, and tables that jobs write for themselves."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamrelay.session import new_run_dir

#: Texts that a Python worker handles at once.
ROWS = 1000
#: Deletes ASCII white space; what is left of a text are its words.
SPACES = b" \t\n\v\f\r"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def record_batch(columns: dict, fields: pa.Schema) -> pa.RecordBatch:
    """Arrow columns of the given types from lists, arrays or Arrow columns by name."""
    return pa.RecordBatch.from_arrays(
        [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in fields],
        schema=fields,
    )


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of at most ``ROWS`` rows, so that what is derived from whole texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def map_texts(
    docs: DataFrame,
    function: Callable[[list[bytes], pa.RecordBatch], dict],
    schema: str,
    *keys: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``function`` to batches of texts as UTF-8 bytes (null: empty).

    ``function`` gets the texts and the batch with the ``keys`` columns, and
    returns the columns of ``schema`` by name. Only the keys and the text
    leave the JVM, so other columns of ``docs`` are pruned from the scan.
    """
    rows = docs.select(*keys, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield record_batch(function(batch.column(len(keys)).to_pylist(), batch), fields)

    return rows.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    that were running, and each reader takes just the columns it needs.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_counts(text: bytes) -> np.ndarray:
    """How often each byte value occurs in ``text``."""
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)
