"""Language identification by interpolated Kneser-Ney character models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.columns import add_columns
from shopframe.llm.sampling import labelled_sample

ORDER = 4
DISCOUNT = 0.75
#: From so many texts of a language on, only runs of characters that several of them share are learned; a garbled
#: text would otherwise fit the model that counted it.
MANY = 20
#: A text is rejected beyond ``FACTOR`` times the excess that ``QUANTILE`` of its language's texts stay below. That is
#: 20 to 40 for ordinary prose, whose lists, capitals and foreign passages reach about 20; a hundred or more random letters
#: reach 48 at least.
QUANTILE, FACTOR = 0.95, 20
#: Characters scored at once.
PIECE = 1 << 17
_LETTER = np.zeros(0x110000, bool)
_SPACE = 32


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _LETTER[97]:
        _LETTER[:] = [chr(i).isalpha() for i in range(0x110000)]
    return _LETTER[points]


def characters(text: str) -> np.ndarray:
    """Lower-cased letters, with one blank for whatever stands between them and at both ends; empty without
    letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _is_letter(points)
    if not letters.any():
        return np.zeros(0, np.uint64)
    points = np.concatenate([[_SPACE], np.where(letters, points, _SPACE), [_SPACE]]).astype(np.uint64)
    keep = np.concatenate([[True], (points[1:] != _SPACE) | (points[:-1] != _SPACE)])
    return points[keep] & np.uint64(0xFFFF)


def grams(points: np.ndarray) -> np.ndarray:
    """The 64-bit key of every run of ``ORDER`` characters, 16 bits each; the text is led in by blanks."""
    points = np.concatenate([np.full(ORDER - 2, _SPACE, np.uint64), points])
    n = len(points) - ORDER + 1
    return sum(points[i : i + n] << np.uint64(16 * (ORDER - 1 - i)) for i in range(ORDER))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _shorter(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * (order - 1)) - 1)


class KneserNey:
    """One language's interpolated model from its counted runs of characters, in sorted key arrays per order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = {}
        for order in range(ORDER, 0, -1):
            context, index = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(index, counts)
            self.levels[order] = (keys, (counts - DISCOUNT) / total[index], context, DISCOUNT * np.bincount(index) / total)
            keys, counts = np.unique(_shorter(keys, order), return_counts=True)  # how many characters may precede

    def probability(self, wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 0:
            return np.full(len(wanted), 1 / 0xFFFF)
        keys, own, context, rest = self.levels[order]
        at, seen = _find(keys, wanted)
        back, known = _find(context, wanted >> np.uint64(16))
        return np.where(seen, own[at], 0) + np.where(known, rest[back], 1) * self.probability(
            _shorter(wanted, order), order - 1)


@dataclass
class LanguageModels:
    """All languages' models, merged per order: sorted keys with one log-probability column per language.

    A run of characters that no language has backs off to the shorter run, weighted per language by its context.
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    usual: np.ndarray | None = None
    most: np.ndarray | None = None

    @classmethod
    def fit(cls, counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        models = {lang: KneserNey(*counted[lang]) for lang in sorted(counted)}
        levels = []
        for order in range(1, ORDER + 1) if models else ():
            keys = np.unique(np.concatenate([m.levels[order][0] for m in models.values()]))
            context = np.unique(keys >> np.uint64(16))
            weights = []
            for m in models.values():
                _, _, own, rest = m.levels[order]
                at, known = _find(own, context)
                weights.append(np.where(known, rest[at], 1))
            levels.append((keys, np.log([m.probability(keys, order) for m in models.values()]).T.astype(np.float32),
                           context, np.log(weights).T.astype(np.float32)))
        return cls(list(models), levels)

    def _scores(self, wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 0:
            return np.full((len(wanted), len(self.languages)), -np.log(0xFFFF), np.float32)
        keys, scores, context, weights = self.levels[order - 1]
        at, seen = _find(keys, wanted)
        out = scores[at]
        if not seen.all():
            new = wanted[~seen]
            back, known = _find(context, new >> np.uint64(16))
            out[~seen] = np.where(known[:, None], weights[back], 0) + self._scores(_shorter(new, order), order - 1)
        return out

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character (nats) under each language, and the number of characters."""
        wanted = grams(characters(text)) if text else ()
        if not len(wanted) or not self.languages:
            return np.full(len(self.languages), np.inf), 0
        total = sum(self._scores(wanted[i : i + PIECE]).sum(0, dtype=np.float64) for i in range(0, len(wanted), PIECE))
        return -total / len(wanted), len(wanted)

    def excess(self, entropy: float, n: int, language: int) -> float:
        """How far a text's cross-entropy lies above the language's usual one, in a unit that suits any length."""
        return (entropy - self.usual[language]) * min(n, 400) ** 0.5

    def set_limits(self, lang: np.ndarray, entropy: np.ndarray, n: np.ndarray) -> None:
        """Learn each language's usual cross-entropy and largest allowed excess from texts that are known to be in it.
        Languages without such a text take the median of all and the widest limit."""
        self.usual = np.full(len(self.languages), np.median(entropy) if len(entropy) else 0.0)
        self.most = np.full(len(self.languages), np.nan)
        for i, one in enumerate(self.languages):
            if (own := lang == one).any():
                self.usual[i] = np.median(entropy[own])
                high = np.quantile([self.excess(e, m, i) for e, m in zip(entropy[own], n[own])], QUANTILE)
                self.most[i] = FACTOR * max(1.0, high)
        self.most[np.isnan(self.most)] = np.nanmax(self.most) if len(entropy) else np.inf


def train(docs: DataFrame, key: str, text: str, lang: str, learn: Column, each: int = 2000) -> LanguageModels:
    """Fit one model per value of ``lang`` from rows where ``learn`` holds.

    At most about ``each`` texts per language are used, whole; a fifth of them isn't counted. Those of them that are
    identified as labelled set the limit beyond which a text is rejected, by a quantile that a few garbled or wrongly
    labelled texts don't move.
    """
    sample = labelled_sample(docs.where(learn & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")), "key", "lang", each)
    aside = F.pmod(F.xxhash64("key", F.lit("aside")), F.lit(5)) == 0

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for one in set(langs):
                found = [np.unique(grams(p), return_counts=True) for i in np.flatnonzero(langs == one)
                         if len(p := characters(batch.column(0)[int(i)].as_py()))]
                if found:
                    keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([c for _, c in found])).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([one] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts),
                         pa.array(np.bincount(place))], ["lang", "gram", "n", "texts"])

    learned = sample.where(~aside)
    many = [r["lang"] for r in learned.groupBy("lang").count().where(F.col("count") >= MANY).collect()]
    rows = (learned.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint, texts bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
            .where((F.col("texts") > 1) | ~F.col("lang").isin(many)).select("lang", "gram", "n").toPandas())
    counted = {}
    for one, part in rows.groupby("lang"):
        keys = part["gram"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        counted[one] = keys[order], part["n"].to_numpy()[order].astype(float)
    models = LanguageModels.fit(counted)
    tried = identify(sample.where(aside).select("text", "lang"), models).where("n > 0 and lang = lang_pred").select(
        "lang", "entropy", "n").toPandas()
    models.set_limits(*(tried[c].to_numpy() for c in ("lang", "entropy", "n")))
    return models


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The language of every whole text: the one whose model gives the lowest cross-entropy per character.

    Adds ``lang_pred``, ``score`` (its share of the likelihood, 0 to 1), ``entropy``, ``n`` (characters scored) and
    ``rejected`` (the text looks like none of the languages). Null texts and texts without a letter are ``und`` with
    score 0 and are rejected; so is everything when nothing was learned. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge(known: LanguageModels, t: str | None) -> tuple:
        entropy, n = known.entropies(t or "")
        if not n:
            return "und", 0.0, None, 0, True
        best = int(entropy.argmin())
        share = 1 / np.exp(np.maximum((entropy[best] - entropy) * min(n, 100), -50)).sum()
        return (known.languages[best], float(share), float(entropy[best]), n,
                known.most is not None and bool(known.excess(entropy[best], n, best) > known.most[best]))

    return add_columns(docs, text, "string", "lang_pred string, score double, entropy double, n bigint, rejected boolean",
                       lambda texts: [judge(shared.value, t) for t in texts])
