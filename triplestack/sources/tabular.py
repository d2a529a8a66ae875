"""Delimited text (CSV and headerless text) from line tables.

A CSV record may span lines when a quoted field holds a line break.  Records
are found without giving any task a whole file: a line starts a record when no
quoted field is open before it, which :func:`_open_before` works out from two-level
running values (see :func:`triplestack.sources.lines.running_total`).
Fields are then split by one regular expression that follows CSV quoting:
a field starting with ``"`` runs to its closing quote, and ``""`` inside
stands for one quote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplestack.session import stored
from triplestack.sources.datasets import target_names, write_datasets
from triplestack.sources.lines import distinct_lines, in_folder, running_max, running_total

BOM = "﻿"


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # A quoted field (closing quote, then anything up to the separator) or a
    # plain field; every match ends with the separator, so matches never overlap.
    return r'("(?:[^"]++|"")*+"[^' + s + r"]*|[^" + s + r"]*)" + s


def unquote(field: Column) -> Column:
    """Value of a raw CSV field: quotes removed and doubled quotes made single."""
    inner = F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"(.*)$', "$1$2")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column, sep: str) -> Column:
    """Fields of one CSV record, unquoted; empty fields stay empty strings."""
    raw = F.regexp_extract_all(F.concat(text, F.lit(sep)), F.lit(_field_pattern(sep)), 1)
    return F.transform(raw, unquote)


def _leaves_open(text: Column, sep: str) -> Column:
    """1 if a quoted field is still open at the end of a text that starts with a field, else 0.

    Only a field that starts with a quote is quoted; quotes within others are plain characters.
    """
    s, quoted = re.escape(sep), r'"(?:[^"]++|"")*+'
    return text.rlike(rf'^(?:(?:{quoted}"[^{s}]*+|[^{s}"][^{s}]*+|){s})*+{quoted}\z').cast("int")


def _open_before(lines: DataFrame, sep: str, block_size: int) -> DataFrame:
    """Add ``_open``: 1 if a quoted field is open where the line starts, else 0.

    By its own text a line keeps that state, flips it, or sets it whatever it was.
    So the state is what the last setting line left, flipped once for each flip since.
    """
    states = lines.withColumns(
        {"_after_closed": _leaves_open(F.col("line"), sep), "_after_open": _leaves_open(F.concat(F.lit('"'), "line"), sep)}
    ).withColumn("_flip", F.col("_after_closed") * (1 - F.col("_after_open")))
    flips = running_total(states, "_flip", "_flips", block_size)
    left = F.pmod(F.col("_after_closed") + F.col("_flips"), F.lit(2))
    setting = flips.withColumn(
        "_set", F.when(F.col("_after_closed") == F.col("_after_open"), F.col("line_no") * 2 + left)
    )
    last = running_max(setting, "_set", "_last_set", block_size, with_own=False)
    return last.withColumn("_open", F.pmod(F.coalesce("_last_set", F.lit(0)) + F.col("_flips"), F.lit(2)))


def csv_records(lines: DataFrame, sep: str = ",", block_size: int = 100_000) -> DataFrame:
    """Assemble CSV records from a line table.

    Returns ``source_file, line_no`` (where the record starts), ``text`` (its
    lines joined by ``\\n``, a leading byte-order mark removed from line 1) and
    ``fields`` (array of unquoted strings).  Blank records are dropped.  Each
    record's group holds only its own lines.
    """
    base = distinct_lines(lines).select(
        "source_file",
        "line_no",
        F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + BOM, "")).otherwise(F.col("line")).alias("line"),
    )
    starts = _open_before(base, sep, block_size).withColumn("_start", F.when(F.col("_open") == 0, F.col("line_no")))
    grouped = running_max(starts, "_start", "start", block_size)
    records = grouped.groupBy("source_file", F.col("start").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    text = F.array_join(F.col("_lines.line"), "\n")
    return (
        records.select("source_file", "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .withColumn("fields", split_fields(F.col("text"), sep))
    )


def with_headers(records: DataFrame, keep_header: bool = False) -> DataFrame:
    """Data rows with their file's ``header`` array (line 1), which may be kept as a row too."""
    headers = records.where(F.col("line_no") == 1).select("source_file", F.col("fields").alias("header"))
    return (records if keep_header else records.where(F.col("line_no") > 1)).join(headers, "source_file")


def field_named(name: str) -> Column:
    """A data row's value under header ``name``: null if absent, short or empty."""
    pos = F.array_position(F.col("header"), F.lit(name))
    value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
    return F.when(value != "", value)


def csv_scan(lines: DataFrame, folder: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Rows of the headed CSV files under ``folder``, as strings named by each file's header.

    A row with too few fields gets nulls, extra fields are dropped, values are
    not trimmed and an empty field is null.  ``columns`` picks the output
    columns by header name.
    """
    rows = with_headers(csv_records(in_folder(lines, folder), sep))
    return rows.select("source_file", "line_no", *[field_named(c).alias(c) for c in columns])


def csv_entity_attributes(lines: DataFrame, folders: dict[str, str]) -> DataFrame:
    """Header attributes of every file under each folder (folder -> separator), by position."""
    parts = []
    for folder, sep in folders.items():
        first = in_folder(lines, folder).where(F.col("line_no") == 1)
        header = F.regexp_replace(F.col("line"), "^" + BOM, "")
        parts.append(
            first.select("source_file", F.posexplode(split_fields(header, sep)).alias("pos", "attribute"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "attribute")


def csv_bad_rows(lines: DataFrame, folders: dict[str, str]) -> DataFrame:
    """Data records whose field count differs from their file's header."""
    parts = []
    for folder, sep in folders.items():
        rows = with_headers(csv_records(in_folder(lines, folder), sep))
        parts.append(
            rows.select(
                "source_file",
                "line_no",
                F.size("fields").cast("int").alias("n_fields"),
                F.size("header").cast("int").alias("n_expected"),
            ).where(F.col("n_fields") != F.col("n_expected"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_scan(lines: DataFrame, folder: str, fields: list[str], sep: str = ",") -> DataFrame:
    """Headerless delimited text, quotes not special: the first field as written, the rest trimmed."""
    kept = distinct_lines(in_folder(lines, folder)).where(~F.col("line").rlike(r"^[ \t]*$"))
    parts = F.split(F.col("line"), re.escape(sep))
    cols = [F.get(parts, 0).alias(fields[0])] + [F.trim(F.get(parts, i)).alias(f) for i, f in enumerate(fields[1:], 1)]
    return kept.select("source_file", "line_no", *cols)


def provenance_prefix(df: DataFrame, columns: list[str], dataset: str) -> DataFrame:
    """Tag every non-null value of ``columns`` with ``dataset:``; nulls stay null."""
    return df.select(
        *[F.concat(F.lit(dataset + ":"), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def csv_to_parquet(
    spark: SparkSession, lines: DataFrame, folder: str, dst: str, sep: str = ";", suffix: str = ".txt"
) -> DataFrame:
    """Convert each headed file under ``folder`` into its own Parquet dataset.

    ``x.txt`` becomes ``dst/x-parquet`` with the file's own header as its string
    columns; of columns with one name the first counts.  Files with the same header are
    written by one job.  Returns ``(source_file, target, n_rows)``; a file with only a
    header gives an empty dataset.  One row for each file reaches the driver.
    """
    rows = stored(with_headers(csv_records(in_folder(lines, folder), sep), keep_header=True), "csv-records")
    files = rows.groupBy("source_file").agg(F.first("header").alias("header"), F.count_if(F.col("line_no") > 1).alias("n_rows"))
    found = sorted(files.collect(), key=lambda r: r["source_file"])
    targets = target_names([r["source_file"] for r in found], suffix, "-parquet")
    headers = {header: n for n, header in enumerate(sorted({tuple(r["header"]) for r in found}))}
    write_datasets(
        rows.where(F.col("line_no") > 1),
        [(r["source_file"], target, headers[tuple(r["header"])]) for r, target in zip(found, targets, strict=True)],
        [[field_named(name).alias(name) for name in dict.fromkeys(header)] for header in headers],
        dst,
    )
    out = [(r["source_file"], target, r["n_rows"]) for r, target in zip(found, targets, strict=True)]
    return spark.createDataFrame(out, "source_file string, target string, n_rows bigint")


def csv_export(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write a table as CSV that reads back to exactly the same rows with :func:`csv_read_back`.

    Nulls are written as ``\\N`` and empty strings as ``""``; quotes are
    escaped by doubling; spaces are never trimmed.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", "\\N")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def csv_read_back(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Read files written by :func:`csv_export` (multi-line records allowed)."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", "\\N")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
