"""Parse N-Triples line tables into statements.

Lines are classified as ``blank``, ``comment``, ``statement`` or
``malformed``.  Statement terms are kept exactly as written; cleaning is
:mod:`triplestack.operators.graph`'s job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplestack.functions import terms as T
from triplestack.sources.lines import distinct_lines

STATEMENT_COLUMNS = ["source_file", "line_no", "subject", "property", "object"]


def line_kind(line: Column, parsed: Column) -> Column:
    """blank, comment, statement or malformed, given :func:`parse_terms`' output."""
    return (
        F.when(line.rlike(T.BLANK_LINE_PATTERN), F.lit("blank"))
        .when(line.rlike(T.COMMENT_LINE_PATTERN), F.lit("comment"))
        .when(F.instr(parsed, "\n") > 0, F.lit("statement"))
        .otherwise(F.lit("malformed"))
    )


def parse_terms(line: Column) -> Column:
    """The three terms of a valid statement joined by ``\n``; the line itself otherwise.

    A line of a line table never holds ``\n``, so the separator cannot clash
    with a term, and one regular-expression pass both validates the line and
    extracts its terms.
    """
    return F.regexp_replace(line, T.STATEMENT_PATTERN, "$1\n$2\n$3")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` and the raw ``subject``, ``property``, ``object`` terms.

    Terms are null unless the line is a statement.
    """
    line = F.col("line")
    parsed = lines.withColumn("_t", parse_terms(line))
    is_statement = F.col("kind") == "statement"
    parts = F.split(F.col("_t"), "\n")
    return (
        parsed.withColumn("kind", line_kind(line, F.col("_t")))
        .withColumn("subject", F.when(is_statement, F.get(parts, 0)))
        .withColumn("property", F.when(is_statement, F.get(parts, 1)))
        .withColumn("object", F.when(is_statement, F.get(parts, 2)))
        .drop("_t")
    )


def _keep_statements(classified: DataFrame, on_malformed: str) -> DataFrame:
    if on_malformed not in ("error", "drop"):
        raise ValueError("on_malformed must be 'error' or 'drop'")
    kind = F.col("kind")
    if on_malformed == "drop":
        return classified.where(kind == "statement")
    failure = F.raise_error(
        F.concat(
            F.lit("malformed N-Triples line "),
            F.col("source_file"),
            F.lit(":"),
            F.col("line_no").cast("string"),
        )
    )
    # The check sits in the filter itself so that column pruning cannot drop it.
    return classified.where(F.when(kind == "malformed", failure.cast("boolean")).otherwise(kind == "statement"))


def triples_scan(lines: DataFrame, on_malformed: str = "error", dedupe: bool = True) -> DataFrame:
    """Statements of a line table, with terms kept whole and as written.

    Blank and comment lines are skipped.  A malformed line fails the job
    (``on_malformed="error"``) or is left out (``"drop"``).  With ``dedupe``,
    copies of a line (same file and line number) count once.

    Returns ``(source_file, line_no, subject, property, object)`` plus any
    other columns of ``lines`` except ``line``.
    """
    extra = [c for c in lines.columns if c not in ("source_file", "line_no", "line")]
    parsed = _keep_statements(classify_lines(lines), on_malformed).select(*STATEMENT_COLUMNS, *extra)
    return distinct_lines(parsed) if dedupe else parsed


def triples_scan_compat(lines: DataFrame, delimiter: str = " ", dedupe: bool = True) -> DataFrame:
    """Statements under the legacy term rules.

    Blank and comment lines are skipped.  Every other line is split at each
    occurrence of ``delimiter``; tokens 1-3 are subject, property and object,
    and later tokens are ignored.  As with Java's ``String.split``, trailing
    empty tokens do not count, so a line with fewer than three tokens is
    malformed and left out.
    """
    line = F.col("line")
    kept = lines.where(~line.rlike(T.BLANK_LINE_PATTERN) & ~line.rlike(T.COMMENT_LINE_PATTERN))
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    trimmed = F.regexp_replace(line, "(?:" + escaped + ")+$", "")
    tokens = F.split(trimmed, escaped)
    extra = [c for c in lines.columns if c not in ("source_file", "line_no", "line")]
    parsed = (
        kept.withColumn("_t", tokens)
        .where(F.size("_t") >= 3)
        .select(
            "source_file",
            "line_no",
            F.get("_t", 0).alias("subject"),
            F.get("_t", 1).alias("property"),
            F.get("_t", 2).alias("object"),
            *extra,
        )
    )
    return distinct_lines(parsed) if dedupe else parsed


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, a comment, nor a valid statement (copies once).

    Keeps the raw ``line`` and every other column of ``lines``.
    """
    malformed = classify_lines(lines).where(F.col("kind") == "malformed")
    return distinct_lines(malformed.drop("kind", "subject", "property", "object"))


def triple_listing(statements: DataFrame, label: str = "Stop", columns: list[str] | None = None) -> DataFrame:
    """Display text ``label: subject,property,object`` for each statement.

    ``columns`` chooses which terms to show (all three by default).
    """
    cols = columns or ["subject", "property", "object"]
    text = F.concat(F.lit(label + ": "), F.concat_ws(",", *[F.col(c) for c in cols]))
    return statements.select("source_file", "line_no", text.alias("line"))


def file_load_report(lines: DataFrame) -> DataFrame:
    """Account for every landed file: rows, repeats and line kinds, with its times.

    ``n_rows`` counts all rows, ``n_repeated`` the copies beyond the first of a
    line, and the kind counts are over distinct line numbers.  Two partial
    aggregations; no join.
    """
    time_cols = [c for c in ("written_at", "arrived_at") if c in lines.columns]
    per_line = lines.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("line").alias("line"),
        *[F.first(c).alias(c) for c in time_cols],
    )
    classified = classify_lines(per_line)
    kind = F.col("kind")

    def count_kind(name: str) -> Column:
        return F.count(F.when(kind == name, F.lit(1))).alias("n_" + ("statements" if name == "statement" else name))

    return classified.groupBy("source_file").agg(
        F.sum("_copies").alias("n_rows"),
        F.sum(F.col("_copies") - 1).alias("n_repeated"),
        count_kind("blank"),
        count_kind("comment"),
        count_kind("malformed"),
        count_kind("statement"),
        *[F.max(c).alias(c) for c in time_cols],
    )
