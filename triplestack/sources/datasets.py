"""Files of one line table written as separate Parquet datasets, each with its own columns.

Files that share their columns are written by one job, however many they are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from triplestack.session import child_names, move_folder, path_exists

#: Lines of one file that a task writes; smaller files go to one task each.
BLOCK_LINES = 1_000_000


def target_names(files: Sequence[str], suffix: str, ending: str) -> list[str]:
    """A folder name for each file: its own with ``suffix`` replaced by ``ending``.

    Files of one name in different folders get ``_`` and 8 hex digits of their path's
    SHA-256 before the ending.
    """
    names = [name.rsplit("/", 1)[-1].removesuffix(suffix) for name in files]
    shared = Counter(name.lower() for name in names)
    return [
        (f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:8]}" if shared[name.lower()] > 1 else name) + ending
        for path, name in zip(files, names, strict=True)
    ]


def write_datasets(
    rows: DataFrame, files: Sequence[tuple[str, str, int]], columns: Sequence[Sequence[Column]], dst: str
) -> None:
    """Write the rows of each file as a Parquet dataset of its own.

    ``rows`` have ``source_file``, ``line_no`` and what ``columns`` read.  ``files`` lists
    (source_file, target, kind): the folder under ``dst`` that the file becomes, and which
    of the lists of ``columns`` it gets.  Column names may differ in case only.  Targets
    that exist are refused.
    """
    spark = rows.sparkSession
    for _, target, _ in files:
        if path_exists(spark, f"{dst}/{target}"):
            raise FileExistsError(f"{dst}/{target}")
    own = spark.newSession()  # with a setting of its own, so that "Place" and "place" are two columns
    own.conf.set("spark.sql.caseSensitive", "true")
    work = f"{dst}/_work-{uuid.uuid4().hex[:12]}"
    numbers = spark.createDataFrame(
        [(n, name, kind) for n, (name, _, kind) in enumerate(files)], "_file int, source_file string, _kind int"
    )
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    rows.join(numbers, "source_file").repartition("_file", block).write.partitionBy("_kind").parquet(f"{work}/rows")
    for kind, own_columns in enumerate(columns):
        if not own_columns:
            continue
        staged = f"{work}/rows/_kind={kind}"
        found: set[str] = set()
        if path_exists(spark, staged):
            table = own.read.parquet(staged).select(F.col("_file").alias("_file_number"), *own_columns)
            table.write.partitionBy("_file_number").parquet(f"{work}/{kind}")
            schema = TY.StructType(table.schema.fields[1:])
            found = set(child_names(spark, f"{work}/{kind}"))
        else:
            schema = own.createDataFrame([], rows.schema).select(*own_columns).schema
        for n, (_, target, of_kind) in enumerate(files):
            if of_kind == kind and f"_file_number={n}" in found:
                move_folder(spark, f"{work}/{kind}/_file_number={n}", f"{dst}/{target}")
            elif of_kind == kind:  # no rows, but columns
                own.createDataFrame([], schema).coalesce(1).write.parquet(f"{dst}/{target}")
