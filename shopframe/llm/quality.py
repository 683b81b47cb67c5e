"""Text quality by a generalised additive model: a lookup table per feature and per pair of features, learned by boosting."""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.columns import add_columns
from shopframe.llm.sampling import labelled_sample

FEATURES = ["words", "word_length", "long_words", "distinct_words", "commonest_word", "repeated_words", "letters", "capitals",
            "capital_words", "digits", "marks", "symbols", "bare_words", "lines", "line_length", "distinct_lines", "ended_lines",
            "sentence_length"]
#: Bins of a single feature, and of each feature of a pair.
BINS, PAIR_BINS = 64, 12
#: Keeps the steps of nearly empty leaves small.
RIDGE = 5.0

_CLASSES = np.full(256, 5, np.uint8)  # 0 small letter, 1 capital, 2 digit, 3 white space, 4 mark, 5 symbol, 6 inside a letter
_CLASSES[ord("a") : ord("z") + 1] = 0
_CLASSES[0xC0:] = 0
_CLASSES[0x80:0xC0] = 6
_CLASSES[ord("A") : ord("Z") + 1] = 1
_CLASSES[ord("0") : ord("9") + 1] = 2
_CLASSES[[9, 10, 11, 12, 13, 32]] = 3
_CLASSES[list(b".,;:!?'\"()-")] = 4
_MARKS = bytes(b for b in range(128) if not chr(b).isalnum())


def measure(text: str | None) -> list[float]:
    """The numbers that ``FEATURES`` names, for a whole text. All are shares, means or logarithms, so that length
    alone changes few of them; an empty text has zeros."""
    body = (text or "").encode()
    words = body.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    small, capital, digit, _, mark, symbol, _ = np.bincount(_CLASSES[np.frombuffer(body, np.uint8)], minlength=7).tolist()
    shown = small + capital + digit + mark + symbol
    counts = Counter(words)
    lines = [line for line in body.splitlines() if line.strip()]
    ends = sum(body.count(end) for end in (b".", b"!", b"?"))
    return [np.log(n), shown / n, sum(len(w) > 20 for w in words) / n, np.log(len(counts)) / np.log(n + 1), max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, (small + capital) / shown, capital / max(1, small + capital),
            sum(map(bytes.isupper, words)) / n, digit / shown, mark / shown, symbol / shown,
            sum(not w.strip(_MARKS) for w in words) / n, np.log(len(lines)), np.log(n / len(lines)), len(set(lines)) / len(lines),
            sum(line.rstrip().endswith((b".", b"!", b"?", b'"', b":")) for line in lines) / len(lines), np.log(n / (ends + 1))]


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Borders that put about equally many values into each bin."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], method="higher"))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of every bin by a shallow tree: split where it helps most, then give each part its Newton step."""
    if depth and len(slope) > 1:
        a, b = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = a ** 2 / (b + RIDGE) + (slope.sum() - a) ** 2 / (weight.sum() - b + RIDGE)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > slope.sum() ** 2 / (weight.sum() + RIDGE) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + RIDGE))


def _cross(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The step of every cell of a pair's grid by a tree that splits both features once, and what it gains."""
    sums = []
    for grid in (slope, weight):
        low = grid.cumsum(0).cumsum(1)
        all_rows, all_columns = low[-1:, :], low[:, -1:]
        sums.append(np.stack([low, all_columns - low, all_rows - low, low[-1, -1] - all_rows - all_columns + low]))
    steps = sums[0] / (sums[1] + RIDGE)
    gain = (sums[0] * steps).sum(0)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    far = np.arange(slope.shape[0])[:, None] > a, np.arange(slope.shape[1])[None, :] > b
    return float(gain[a, b]), steps[:, a, b][2 * far[0] + far[1]]


@dataclass
class QualityModel:
    """``tables[i]`` is added for the bin of feature ``i``, ``grids[i, j]`` for the bins of a pair."""

    bias: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.15) -> QualityModel:
        """Boost the features in turn, one shallow tree each; then, on what they leave unexplained, the ``pairs`` pairs
        whose trees gain most. No feature's table depends on the others' order much, as each step is small."""
        columns = rows.T
        made = cls(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
                   [_cuts(c, BINS) for c in columns], [], [_cuts(c, PAIR_BINS) for c in columns])
        total = np.full(len(labels), made.bias)
        slopes = lambda: ((p := 1 / (1 + np.exp(-total))), labels - p, p * (1 - p))[1:]
        bins = [np.searchsorted(cuts, c, "right") for cuts, c in zip(made.cuts, columns)]
        made.tables = [np.zeros(len(cuts) + 1) for cuts in made.cuts]
        for _ in range(rounds):
            for place, table in zip(bins, made.tables):
                slope, weight = (np.bincount(place, v, len(table)) for v in slopes())
                step = rate * _tree(slope, weight)
                table += step
                total += step[place]
        places = [np.searchsorted(cuts, c, "right") for cuts, c in zip(made.coarse, columns)]
        sizes = [len(cuts) + 1 for cuts in made.coarse]

        def grid(i: int, j: int) -> tuple[float, np.ndarray]:
            cell = places[i] * sizes[j] + places[j]
            return _cross(*(np.bincount(cell, v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for v in slopes()))

        gains = {pair: grid(*pair)[0] for pair in itertools.combinations(range(len(columns)), 2)}
        best = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pairs]
        made.grids = {(i, j): np.zeros((sizes[i], sizes[j])) for i, j in best}
        for _ in range(rounds // 3):
            for (i, j), table in made.grids.items():
                step = rate * grid(i, j)[1]
                table += step
                total += step[places[i], places[j]]
        return made

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for many texts at once: the sum of their bins' values, squashed."""
        total = np.full(len(rows), self.bias)
        for cuts, table, values in zip(self.cuts, self.tables, rows.T):
            total += table[np.searchsorted(cuts, values, "right")]
        for (i, j), table in self.grids.items():
            total += table[np.searchsorted(self.coarse[i], rows[:, i], "right"), np.searchsorted(self.coarse[j], rows[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, learn: Column, each: int = 10_000) -> QualityModel:
    """Train from texts whose ``label`` is 0 or 1 and where ``learn`` holds. Tasks measure the texts; only the features
    of at most about ``each`` texts of either label reach the driver. Without labelled texts all texts score 0.5."""
    known = labels.where(learn & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    picked = labelled_sample(known, "key", "label", each)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
    rows = (add_columns(texts, "text", "string", "features array<double>", lambda batch: [(measure(t),) for t in batch])
            .select("label", "features").orderBy("features", "label").toPandas())
    if rows.empty:
        return QualityModel()
    return QualityModel.fit(np.stack(rows["features"].to_list()), rows["label"].to_numpy(float))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) to every whole text; null texts count as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(texts: list) -> list[tuple]:
        return [(float(s),) for s in shared.value.score(np.array([measure(t) for t in texts]))] if texts else []

    return add_columns(docs, text, "string", "score double", convert)
