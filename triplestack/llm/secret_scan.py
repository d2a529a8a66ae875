"""Secrets in texts: labelled and well-known forms, and weak parts that only count together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplestack.llm.expressions import let
from triplestack.session import stored

#: Forms that are secrets by themselves: pattern and the fewest characters, of group 2 for ``assign``.
BASE = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]+", 24),
}
#: Parts of a credential that mean nothing alone.
PARTS = {
    "identifier": r"\b(?:A[A-Z]{2}A[A-Z0-9]{16,}|(?i:user(?:name)?|login|client_id|account)\x20*[:=]\x20*[\w.@-]{3,})",
    "secret": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
    "endpoint": r"\b(?i:https?|s3|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+",
}
#: What has to be near a part for it to be reported.
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}
#: Characters between parts that may belong together, from the end of one to the start of the next.
SCOPE = 400
#: Matches whose spans are gathered at once.
BLOCK = 512
SPAN = "array<struct<start:int,kind:string,end:int>>"


def _spans(text: Column, pattern: str, kind: str, kept=None) -> Column:
    """Spans of all matches, in code points, from the lengths of the matches and of the text between them."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(done: Column, found: Column) -> Column:
        start = done["at"] + found["gap"]
        end = start + F.length(found["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        some = F.array(span) if kept is None else F.when(kept(found["match"]), F.array(span)).otherwise(_none())
        return F.struct(end.alias("at"), F.concat(done["spans"], some).alias("spans"))

    def blocks(pairs: Column) -> Column:
        # Adding to an array copies it, so spans are gathered in blocks of bounded length.
        def add(done: Column, place: Column) -> Column:
            first = F.struct(done["at"].alias("at"), _none().alias("spans"))
            block = F.aggregate(F.slice(pairs, place, BLOCK), first, step)
            return let(block, lambda b: F.struct(b["at"].alias("at"), F.concat(done["spans"], F.array(b["spans"])).alias("spans")))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK)), first, add)["spans"])

    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    return let(F.filter(pairs, lambda p: p["match"].isNotNull()), blocks)


def _none() -> Column:
    return F.array().cast(SPAN)


def base_spans(text: Column, kind: str) -> Column:
    """Spans of one of the :data:`BASE` forms: leftmost matches, without those that are too short."""
    pattern, least = BASE[kind]
    if kind == "assign":
        some, kept = pattern, lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= least
    else:  # a longer minimum in the pattern drops the same matches and finds the rest faster
        some = pattern = pattern.removesuffix("+") + f"{{{least - 4 * (kind == 'access')},}}"
        kept = None
    return F.when(text.rlike(some), _spans(text, pattern, kind, kept)).otherwise(_none())


def part_spans(text: Column) -> Column:
    """Spans of all :data:`PARTS`, or none where the text has no two kinds of them."""
    kinds = {kind: text.rlike(pattern) for kind, pattern in PARTS.items()}
    together = kinds["secret"] & (kinds["identifier"] | kinds["endpoint"])
    return F.when(together, F.concat(*(_spans(text, pattern, kind) for kind, pattern in PARTS.items()))).otherwise(
        _none()
    )


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The rows of ``parts`` (text_id, start, kind, end) with a complement at most ``scope`` characters away.

    Parts may have any length and overlap.  One pass over each text's parts in order: of
    all parts that start up to ``scope`` characters after a part's end, the one of a kind
    that ends last tells whether any of that kind is near.
    """
    parts = parts.distinct()
    starts = parts.withColumns({"at": F.col("start").cast("long"), "asks": F.lit(False)})
    asking = parts.withColumns({"at": F.col("end").cast("long") + scope, "asks": F.lit(True)})
    before = Window.partitionBy("text_id").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = {f"last_{kind}": F.max(F.when(~F.col("asks") & (F.col("kind") == kind), F.col("end"))).over(before) for kind in PARTS}
    near = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        for other in others:
            near |= (F.col("kind") == kind) & (F.col(f"last_{other}") >= F.col("start") - scope)
    return starts.unionByName(asking).withColumns(last).where(F.col("asks") & near).select("text_id", "start", "kind", "end")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with ``base`` and ``linked`` spans of secrets.

    ``base`` holds the spans of the :data:`BASE` forms and ``linked`` those of weak
    :data:`PARTS` near a complementary part, both ordered by start; positions are code
    points, the end exclusive.  Columns of these two names are replaced.  A null text
    has no secrets.  Texts are scanned once, and equal texts are linked once.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in (text, "base", "linked")]
    weak = part_spans(value)
    found = stored(
        docs.select(
            F.struct(F.lit(True), *kept).alias("row"),
            F.array_sort(F.concat(*(base_spans(value, kind) for kind in BASE))).alias("base"),
            weak.alias("parts"),
            F.when(F.size(weak) > 0, F.md5(value)).alias("text_id"),
        ),
        "secrets",
    )
    mixed = found.where(F.col("text_id").isNotNull())
    parts = mixed.dropDuplicates(["text_id"]).select("text_id", F.inline("parts"))
    linked = link_parts(parts).groupBy("text_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("linked")
    )
    rest = mixed.join(linked, "text_id", "left").withColumn("linked", F.coalesce("linked", _none()))
    plain = found.where(F.col("text_id").isNull()).withColumn("linked", _none())
    every = plain.unionByName(rest)
    return every.select(*(F.col("row")[c].alias(c) for c in kept), "base", "linked")


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each stretch that spans cover, also several that overlap, replaced by ``mark``."""

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], F.array(before, F.lit(mark)))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def end(done: Column) -> Column:
        return F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.aggregate(F.array_sort(spans), start, step, end)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of :func:`find_secrets` in ``text`` replaced by ``mark``.

    Rows, columns and all other text stay as they are.
    """
    texts = docs.select(F.md5(text).alias("key"), F.col(text).alias("text"))
    spans = find_secrets(texts).select("key", F.concat("base", "linked").alias("spans")).where(F.size("spans") > 0)
    spans = stored(spans.dropDuplicates(["key"]), "secret-spans")
    marked = docs.select(F.struct("*").alias("row"), F.md5(text).alias("key")).join(spans, "key", "left")
    value = F.col("row")[text]
    clean = F.when(F.col("spans").isNull(), value).otherwise(replace_spans(value, F.col("spans"), mark))
    return marked.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
