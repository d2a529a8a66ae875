"""Language identification with interpolated Kneser-Ney character models.

Every language gets a model of character 4-grams.  N-grams are 64-bit keys of four
16-bit character codes, kept in sorted arrays.  A text gets the language whose model
gives it the lowest cross-entropy per character, or is rejected when even that one
explains it no better than chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from triplestack.llm.batches import text_lists

ORDER = 4
#: Labelled documents of each language that a model is fitted on, about.
DOCUMENTS_PER_LANGUAGE = 1500
#: Of the sampled documents, one in so many calibrates the rejection and is not counted.
CALIBRATION_SHARE = 5
#: Nats by which a text must fall behind the rejection level, so that short texts are kept.
REJECTION_EVIDENCE = 20.0
#: Scores of n-grams that a worker keeps between batches.
KEPT_NGRAMS = 2_000_000
UNDETERMINED = "und"
_BOUNDARY, _SPACE = 0, 32
_codes: np.ndarray | None = None


def _character_codes() -> np.ndarray:
    """16-bit codes by code point: letters in lower case, all else a space."""
    global _codes
    if _codes is None:
        codes = np.full(0x110000, _SPACE, np.uint16)
        for point in range(0x110000):
            if (char := chr(point)).isalpha():
                lower = ord(char.lower()[0])
                codes[point] = lower if lower < 0x10000 else 0xE000 + lower % 0x1900
        codes[0] = _BOUNDARY
        _codes = codes
    return _codes


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(keys, text numbers): an n-gram for every letter or space of the texts.

    Runs of other characters count as one space.  A key holds the character in
    its lowest 16 bits and the three before it above; texts do not reach into
    each other.  A text without letters has no n-grams.
    """
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join(text.replace("\0", " ") for text in texts)
    codes = _character_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.fromiter((len(text) for text in texts), np.int64, len(texts))
    owners = np.repeat(np.arange(len(texts)), lengths + ORDER - 1)
    previous = np.concatenate(([_BOUNDARY], codes[:-1]))
    kept = (codes != _SPACE) | ((previous != _SPACE) & (previous != _BOUNDARY))
    codes, owners = codes[kept].astype(np.uint64), owners[kept]
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    real = codes != _BOUNDARY
    return keys[real], owners[real]


@dataclass
class _Level:
    """Counts of the n-grams of one length, and totals of their contexts, by sorted key."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    discount: float

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> _Level:
        contexts, starts = np.unique(grams >> np.uint64(16), return_index=True)
        once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        kinds = np.diff(np.append(starts, len(grams)))
        return cls(grams, counts, contexts, np.add.reduceat(counts, starts), kinds, discount)

    def apply(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probabilities at this level, given those of the next shorter context."""
        at = np.searchsorted(self.contexts, grams >> np.uint64(16)).clip(max=len(self.contexts) - 1)
        known = self.contexts[at] == grams >> np.uint64(16)
        own = np.searchsorted(self.grams, grams).clip(max=len(self.grams) - 1)
        counts = np.where(self.grams[own] == grams, self.counts[own], 0)
        seen = np.maximum(counts - self.discount, 0) + self.discount * self.kinds[at] * lower
        return np.where(known, seen / self.totals[at], lower)


@dataclass
class LanguageModel:
    """Models of all languages; see :func:`train`."""

    languages: list[str]
    levels: list[list[_Level]]
    n_characters: int
    rejection: float = np.inf
    _keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64), repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def _log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        out = np.empty((len(self.languages), len(keys)))
        for row, levels in zip(out, self.levels, strict=True):
            p = np.full(len(keys), 1 / self.n_characters)
            for n, level in enumerate(levels, 1):
                p = level.apply(keys & np.uint64(2 ** (16 * n) - 1), p)
            row[:] = np.log(p)
        return out

    def _kept_scores(self, keys: np.ndarray) -> np.ndarray:
        """Log probabilities of distinct n-grams; those seen in earlier batches are looked up."""
        if self._scores is None or len(self._keys) > KEPT_NGRAMS:
            self._keys, self._scores = np.empty(0, np.uint64), np.empty((len(self.languages), 0))
        new = keys[~np.isin(keys, self._keys)]
        if len(new):
            all_keys = np.concatenate((self._keys, new))
            order = np.argsort(all_keys)
            scores = np.concatenate((self._scores, self._log_probabilities(new)), axis=1)
            self._keys, self._scores = all_keys[order], scores[:, order]
        return self._scores[:, np.searchsorted(self._keys, keys)]

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(nats per character by language and text, characters by text); infinite without letters."""
        keys, owners = ngrams(texts)
        positions, distinct = pd.factorize(keys)
        scores = self._kept_scores(distinct)
        n = np.bincount(owners, minlength=len(texts))
        sums = np.stack([np.bincount(owners, row[positions], len(texts)) for row in scores])
        letters = np.bincount(owners, (keys & np.uint64(0xFFFF)) != _SPACE, len(texts))
        return np.where(letters > 0, -sums / np.maximum(n, 1), np.inf), n

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """``lang_pred``, ``score`` and ``accepted`` of each text."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "accepted": False})
        entropies, n = self.cross_entropies(texts)
        best = entropies.argmin(axis=0)
        lowest = entropies.min(axis=0)
        some = np.isfinite(lowest)
        lowest = np.where(some, lowest, 0)
        odds = np.exp(-np.where(some, entropies - lowest, 0) * n).sum(axis=0)
        return pd.DataFrame(
            {
                "lang_pred": np.where(some, np.array(self.languages, object)[best], UNDETERMINED),
                "score": np.where(some, 1 / odds, 0.0),
                "accepted": some & ((lowest - self.rejection) * n <= REJECTION_EVIDENCE),
            }
        )


def _count_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, group in frame.groupby("lang"):
            for texts in text_lists(group["text"]):
                keys, counts = np.unique(ngrams(texts)[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "key": keys.view(np.int64), "n": counts})


def _count(texts: DataFrame) -> pd.DataFrame:
    """How often each language has each n-gram."""
    counts = texts.mapInPandas(_count_batches, "lang string, key long, n long")
    return counts.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()


def _fit(grams: np.ndarray, counts: np.ndarray) -> list[_Level]:
    """Levels from single characters up; lower ones count the kinds of n-gram above that end in theirs."""
    levels = [_Level.of(grams, counts)]
    for n in range(ORDER - 1, 0, -1):
        grams, counts = np.unique(grams & np.uint64(2 ** (16 * n) - 1), return_counts=True)
        levels.append(_Level.of(grams, counts))
    return levels[::-1]


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    seed: int = 7,
) -> LanguageModel:
    """Fit a model on a sample of about ``documents_per_language`` whole texts of each language.

    Rows without a text or language are passed over.  The n-grams are counted by
    Spark; only the sample's distinct n-grams reach the driver.  A fifth of the
    sample is kept aside to find the highest cross-entropy that texts of a known
    language have: the rejection level lies halfway from there to that of
    characters drawn at random.  A language that this would leave without texts is
    learned from all of its sample and has no part in that level.  If no labelled text
    has letters, the model has no languages and accepts nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {k: min(1.0, documents_per_language / n) for k, n in sizes.items()}
    sample = rows.sampleBy("lang", shares, seed) if shares else rows
    aside = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    counts = _count(sample.where(~aside))
    unlearned = sorted(sizes.keys() - set(counts["lang"]))
    if unlearned:
        counts = pd.concat((counts, _count(sample.where(F.col("lang").isin(unlearned)))), ignore_index=True)
    if not len(counts):
        return LanguageModel([], [], 1)
    counts["key"] = counts["key"].to_numpy(np.int64).view(np.uint64)
    counts = counts.sort_values(["lang", "key"])
    groups = [(k, g["key"].to_numpy(), g["n"].to_numpy()) for k, g in counts.groupby("lang")]
    characters = len(np.unique(counts["key"].to_numpy() & np.uint64(0xFFFF))) + 1
    model = LanguageModel([k for k, _, _ in groups], [_fit(g, n) for _, g, n in groups], characters)
    model.rejection = _calibrate(sample.where(aside & ~F.col("lang").isin(unlearned)), model)
    return model


def _calibrate(texts: DataFrame, model: LanguageModel) -> float:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def highest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch in text_lists(frame["text"]):
                entropies, n = shared.value.cross_entropies(batch)
                lowest = entropies.min(axis=0)[n >= 100]
                yield pd.DataFrame({"entropy": lowest[np.isfinite(lowest)]})

    chance = float(np.log(model.n_characters))
    worst = texts.mapInPandas(highest, "entropy double").agg(F.max("entropy")).first()[0]
    return chance if worst is None else (min(worst, chance) + chance) / 2


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of the text's language, ``lang_pred``, its ``score`` and whether it is ``accepted``.

    ``score`` is the language's share of the texts' likelihood under all models.
    A text that is null or has no letters gets ``und``, score 0, and is not accepted.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(batch) for batch in text_lists(texts)]
            yield pd.concat(found, ignore_index=True) if found else shared.value.predict([])

    # As if not deterministic: else Spark runs it again for a filter on one of its fields.
    return identify.asNondeterministic()(text)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text is accepted as one of the model's languages, with unchanged columns."""
    return docs.where(language_of(F.col(text), model)["accepted"])
