"""Conventions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space; ``bytes.split()`` cuts at the same places.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def is_fold(doc_id: Column, folds: int, fold: int = 1) -> Column:
    """True for the documents of one fold: crc32 of the id as text, modulo ``folds``.

    A document without an id belongs to the fold, so that nothing is learnt from it.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_chars: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_chars`` bytes of ``column``, a row at least.

    Work on one slice then needs memory for its texts only, whatever the batch size.
    """
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > max_chars:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
