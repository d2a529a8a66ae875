"""Splitting of text columns into batches that fit in a Python worker's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Characters that are worked on at once; a longer text makes a list of its own.
BATCH_CHARS = 2_000_000
#: Bytes that Spark passes to a Python worker at once within :func:`small_batches`; a longer row is a batch of its own.
BATCH_BYTES = 8 << 20
_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_lists(texts: Iterable[str | None], max_chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive lists of whole texts, nulls as empty texts; together they hold every row."""
    batch: list[str] = []
    chars = 0
    for text in texts:
        text = text or ""
        if batch and chars + len(text) > max_chars:
            yield batch
            batch, chars = [], 0
        batch.append(text)
        chars += len(text)
    if batch:
        yield batch


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run within it pass long texts to Python in batches of few rows.

    Each batch takes memory in the executor and in the worker.  The session's own
    setting holds again afterwards.
    """
    before = spark.conf.get(_BYTES_SETTING)
    spark.conf.set(_BYTES_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BYTES_SETTING, before)
