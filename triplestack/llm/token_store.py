"""Token ids as ORC files: encoded, sorted by document and readable in parallel.

ORC run-length-encodes the ids, and its stripes and row groups carry ranges and
Bloom filters of the document ids, so that a reader of a few documents skips the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplestack.llm.batches import text_lists
from triplestack.llm.pretokens import EncodedPieces, byte_characters

END_ID = 0
STRIPE_BYTES = 16 << 20
ROW_GROUP = 10_000
#: By tokenizer file: what a worker has encoded, kept from task to task.
_encoders: dict[str, Callable[[str], bytes]] = {}


def _encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    if tokenizer_file not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)

        tokenize = tokenizer.model.tokenize
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        characters = dict(enumerate(byte_characters()))

        def encode_word(word: str) -> bytes:
            shown = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(characters)
            return array("I", [token.id for token in tokenize(shown)]).tobytes()

        pieces = EncodedPieces(encode_word)

        def encode(text: str) -> bytes:
            if any(token in text for token in special):
                return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            return pieces.encode(text)

        _encoders[tokenizer_file] = encode
    return _encoders[tokenizer_file]


def encode_texts(texts: list[str], tokenizer_file: str) -> list[bytes]:
    """Token ids of whole texts by the tokenizers library, without added special tokens, as 32-bit integers."""
    return list(map(_encoder(tokenizer_file), texts))


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Write the token ids of every document, each followed by ``end_id``, as ORC files at ``path``.

    The rows are in ascending order of ``id_col``, nulls first, from ``part`` to
    ``part`` and ``place`` to ``place``; ``ids`` holds the ``n_tokens`` tokens.  A null
    text is empty.  ``tokenizer_file`` is a byte-level BPE ``.json`` that every worker can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            at = 0
            for texts in text_lists(batch.column("text").to_pandas()):
                found = encode_texts(texts, tokenizer_file)
                end = array("I", [end_id]).tobytes()
                flat = np.frombuffer(end.join([*found, b""]), np.int32)
                offsets = np.cumsum([0, *(len(ids) // 4 + 1 for ids in found)], dtype=np.int32)
                rows = batch.slice(at, len(texts))
                yield pa.record_batch(
                    {
                        "id": rows.column("id"),
                        "part": rows.column("part"),
                        "place": np.arange(place, place + len(texts), dtype=np.int64),
                        "n_tokens": np.diff(offsets).astype(np.int64),
                        "ids": pa.ListArray.from_arrays(offsets, flat),
                    }
                )
                at, place = at + len(texts), place + len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    (
        ordered.mapInArrow(encode, f"id {kind}, part int, place long, n_tokens long, ids array<int>")
        .withColumnRenamed("id", id_col)
        .write.option("orc.bloom.filter.columns", id_col)
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROW_GROUP)
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None, id_col: str = "doc_id") -> DataFrame:
    """The stored rows, or those of ``doc_ids`` only, for which ORC skips stripes and row groups."""
    stored = spark.read.orc(path)
    return stored if doc_ids is None else stored.where(F.col(id_col).isin(doc_ids))


def token_extents(stored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, n_tokens, ids_crc32) of every stored document.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is the
    CRC-32 of its own as little-endian unsigned 32-bit integers.  Offsets are summed
    within each part and over the parts' totals, so no task sees all rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            bounds = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = {name: batch.column(name) for name in ("id", "part", "place", "n_tokens")}
            yield pa.record_batch(columns | {"ids_crc32": np.array(sums, np.int64)})

    rows = stored.select(F.col(id_col).alias("id"), "part", "place", "n_tokens", "ids")
    kind = rows.schema["id"].dataType.simpleString()
    sizes = rows.mapInArrow(measure, f"id {kind}, part int, place long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        stored.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(parts, "part").select(
        F.col("id").alias(id_col),
        (F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
