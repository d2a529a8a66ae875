"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become placeholders.
Every text is read in two ways, see :func:`readings`.  Windows of template words are
hash-joined, and the values that the placeholders of
one question take in a document have to be consistent with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplestack.llm.expressions import in_buckets, let, literal
from triplestack.session import stored

WINDOW = 5
#: The fewest words of a question.
SHORTEST = 3
SIMILARITY = 0.8
#: The largest bitmap of question windows (8 MB); with more windows, more others pass it to the join.
MAX_BITMAP_WORDS = 1 << 20
#: Letters that stand for a number, a name, a unit or the next digits of a number in templates; they occur in few languages.
NUMBER, NAME, UNIT, DIGITS = "\u01c2", "\u01c0", "\u01c1", "\u01c3"
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents percent degrees "
    "mph kmh kb mb gb tb watt watts volt volts"
).split()


def words(text: Column) -> Column:
    """Runs of letters and digits."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def template(text: Column) -> Column:
    """The words of a text in lower case, with placeholders, one for one.

    A number is a word from its first digit on; a unit is a listed word after a
    number; a name is a capitalised word that does not begin a sentence.  Digits
    after a separator within a number have a placeholder of their own.
    """
    text = F.regexp_replace(text, r"\p{Lu}(?<=[^.!?\s]\s\p{Lu})[\p{L}\p{N}]*", NAME)
    text = F.regexp_replace(text, r"[0-9][\p{L}\p{N}]*", NUMBER)
    text = F.regexp_replace(text, rf"{NUMBER}(?<={NUMBER}[.,'\u2019]{NUMBER})", DIGITS)
    text = F.regexp_replace(text, rf"([{NUMBER}{DIGITS}]\s)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}")
    return words(F.lower(text))


def readings(template: Column, plain: Column) -> Column:
    """The two ways to read a text: template ``words``, and the ``places`` in ``plain`` where each begins, with the end.

    The first is the template word for word.  In the second every capitalised word is
    a name, also where it begins a sentence, and a run of them is one word, as is a
    number with its separators; so values may differ in their number of words.
    """

    def as_name(word: Column, at: Column) -> Column:
        value = F.get(plain, at)
        capital = (value != word) & ~word.isin(NUMBER, DIGITS, UNIT) & (F.lower(value) != value)
        return F.when(capital, F.lit(NAME)).otherwise(word)

    def joined(named: Column) -> Column:
        def begins(at: Column) -> Column:
            word = F.get(template, at)
            return ~F.coalesce((word == DIGITS) | ((word == NAME) & (F.get(named, at - 1) == NAME)), F.lit(False))

        def reading(places: Column) -> Column:
            own = F.transform(F.slice(places, 1, F.size(places) - 1), lambda at: F.get(named, at))
            return F.struct(own.alias("words"), places.alias("places"))

        return let(F.filter(F.sequence(F.lit(0), F.size(template)), begins), reading)

    word_for_word = F.struct(template.alias("words"), F.sequence(F.lit(0), F.size(template)).alias("places"))
    return F.array(word_for_word, let(F.transform(template, as_name), joined))


def _window_hashes(words: Column, reading: Column) -> Column:
    """Hashes of all windows of template words, by their place from 0; none for fewer words."""
    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    hashes = F.transform(places, lambda at: F.xxhash64(*(F.get(words, at + n) for n in range(WINDOW)), reading))
    return F.coalesce(hashes, F.array().cast("array<long>"))


def _values(plain: Column, places: Column, at: Column) -> Column:
    """What the words of the window at a place stand for."""

    def value(n: Column) -> Column:
        return F.array_join(F.slice(plain, F.get(places, n) + 1, F.get(places, n + 1) - F.get(places, n)), " ")

    return F.transform(F.sequence(at, at + WINDOW - 1), value)


def question_windows(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """(question, reading, n_windows, hash, item_place, slots): template windows of the distinct benchmark questions.

    ``question`` is a hash of the question's text, so repeated rows count once.  ``slots``
    tells for each word whether it is a placeholder and its value.  Windows of placeholders
    only say nothing about a question and are left out, and so is a second reading with
    fewer different other words than a window has.
    """
    distinct = benchmark.select(F.xxhash64(text).alias("question"), F.col(text).alias("text")).dropDuplicates(["question"])
    questions = distinct.select("question", template(F.col("text")).alias("template"), words(F.col("text")).alias("plain"))
    read = questions.select("question", "plain", F.posexplode(readings(F.col("template"), F.col("plain"))).alias("reading", "read"))

    def is_open(word: Column) -> Column:
        return word.isin(NUMBER, NAME, UNIT, DIGITS)

    fixed = F.size(F.array_distinct(F.filter("read.words", lambda word: ~is_open(word))))
    hashes = _window_hashes(F.col("read.words"), F.col("reading"))
    placed = read.where((F.col("reading") == 0) | (fixed >= WINDOW)).select("*", F.posexplode(hashes).alias("item_place", "hash"))
    slots = F.transform(
        F.arrays_zip(
            F.slice("read.words", F.col("item_place") + 1, WINDOW).alias("word"),
            _values(F.col("plain"), F.col("read.places"), F.col("item_place")).alias("value"),
        ),
        lambda x: F.struct(is_open(x["word"]).alias("open"), x["value"].alias("value")),
    )
    windows = placed.select("question", "reading", "item_place", "hash", slots.alias("slots")).where(
        F.exists("slots", lambda x: ~x["open"])
    )
    key = ["question", "reading"]
    return windows.join(windows.groupBy(*key).agg(F.count("*").alias("n_windows")), key)


def _phrases(plain: Column, n_words: int) -> Column:
    """Hashes of all runs of ``n_words`` words, in lower case, by their place from 0."""
    places = F.when(F.size(plain) >= n_words, F.sequence(F.lit(0), F.size(plain) - n_words))
    hashes = F.transform(places, lambda at: F.xxhash64(F.lower(F.array_join(F.slice(plain, at + 1, n_words), " "))))
    return F.coalesce(hashes, F.array().cast("array<long>"))


def short_questions(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Questions with fewer words than a window, as :func:`question_windows` with one window: their ``n_words`` as written.

    With so few words a placeholder would fit much that is no leak.  One or two words
    are no question.
    """
    distinct = benchmark.select(F.xxhash64(text).alias("question"), words(F.col(text)).alias("plain")).dropDuplicates(["question"])
    return distinct.where((F.size("plain") >= SHORTEST) & (F.size("plain") < WINDOW)).select(
        "question",
        F.lit(0).alias("reading"),
        F.lit(0).alias("item_place"),
        F.xxhash64(F.lower(F.array_join("plain", " "))).alias("hash"),
        F.array().cast("array<struct<open:boolean,value:string>>").alias("slots"),
        F.lit(1).cast("long").alias("n_windows"),
        F.size("plain").alias("n_words"),
    )


def _bitmap(hashes: DataFrame, n: int) -> tuple[Column, int]:
    """A literal array of 64-bit words with a bit set for each hash, at most one in 64 if ``n`` allows, and its length."""
    n_words = min(MAX_BITMAP_WORDS, 1 << n.bit_length())
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("hash").bitwiseAND(F.lit(63)).cast("int"))
    place = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(n_words - 1)).cast("int")
    return literal(in_buckets(hashes.groupBy(place.alias("bucket")).agg(F.bit_or(bit).alias("value")), n_words)), n_words


def _document_windows(rows: DataFrame, bitmap: Column, n_words: int, short: list[int]) -> DataFrame:
    """Windows of the texts whose bit is set: ``hash``, ``place`` and the ``values`` of their words.

    Runs of as many words as ``short`` lists are windows too, without values.
    """

    def place_if_set(value: Column, at: Column) -> Column:
        word = F.get(bitmap, F.shiftrightunsigned(value, 6).bitwiseAND(F.lit(n_words - 1)).cast("int"))
        bit = F.call_function("shiftrightunsigned", word, value.bitwiseAND(F.lit(63)).cast("int"))
        return F.when(bit.bitwiseAND(F.lit(1)) == 1, F.struct(value.alias("hash"), at.alias("place")))

    def windows(both: Column) -> Column:
        def of_reading(read: Column, reading: Column) -> Column:
            found = F.array_compact(F.transform(_window_hashes(read["words"], reading), place_if_set))
            return F.transform(
                found,
                lambda x: F.struct(x["hash"], x["place"], _values(both["plain"], read["places"], x["place"]).alias("values")),
            )

        found = F.flatten(F.transform(readings(both["template"], both["plain"]), of_reading))
        none = F.array().cast("array<string>").alias("values")
        for n in short:
            phrases = F.array_compact(F.transform(_phrases(both["plain"], n), place_if_set))
            found = F.concat(found, F.transform(phrases, lambda x: F.struct(x["hash"], x["place"], none)))
        return found

    both = F.struct(template(F.col("text")).alias("template"), words(F.col("text")).alias("plain"))
    return rows.select("doc", "text_hash", F.inline(let(both, windows)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """(id_col, text_hash, item_col, coverage) for each document that contains a benchmark question.

    ``coverage`` is the share of the question's template windows of five words that
    the document has in the better of two :func:`readings`, at least ``similarity``.  Windows count where, along one
    alignment of question and document, each value of a placeholder always takes the
    same value.  Questions of three or four words are found as they are written, but for
    capitals.  Questions of one or two words, or of placeholders only, and
    null texts match nothing.  Rows with the same id and text are reported once, and so
    are benchmark rows with the same item: with the text that the document has most of.
    """
    brief = stored(short_questions(benchmark, item_text), "short-questions")
    short = [r["n_words"] for r in brief.select("n_words").distinct().collect()]
    windows = question_windows(benchmark, item_text)
    questions = stored(windows.unionByName(brief.drop("n_words")), "question-windows")
    bitmap, n_words = _bitmap(questions, questions.count())
    rows = docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text")
    )
    hits = _document_windows(rows, bitmap, n_words, sorted(short)).join(questions, "hash")
    pairs = F.filter(F.arrays_zip("slots", "values"), lambda x: x["slots"]["open"])
    taken = F.transform(pairs, lambda x: F.struct(x["slots"]["value"].alias("asked"), x["values"].alias("taken")))
    key = ["doc", "text_hash", "question", "reading", "n_windows"]
    aligned = (
        hits.groupBy(*key, (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(taken))).alias("taken"))
        .where(F.size("taken") == F.size(F.array_distinct("taken.asked")))
    )
    found = aligned.groupBy(*key).agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"))
    leaks = found.withColumn("coverage", F.col("n") / F.col("n_windows")).where(F.col("coverage") >= similarity)
    items = benchmark.select(F.xxhash64(item_text).alias("question"), F.col(item_col).alias("item")).distinct()
    named = leaks.join(items, "question").groupBy("doc", "text_hash", "item").agg(F.max("coverage").alias("coverage"))
    return named.select(F.col("doc").alias(id_col), "text_hash", F.col("item").alias(item_col), "coverage")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark question; see :func:`find_leaks`."""
    leaks = find_leaks(docs, benchmark, id_col, text).select(F.col(id_col).alias("leak"), F.col("text_hash").alias("leak_text"))
    leaks = stored(leaks.distinct(), "leaks")
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("leak")) & (F.col("text_hash") == F.col("leak_text"))
    return whole.join(leaks, same, "left_anti").select("row.*")
