"""Toxic spans by a linear-chain conditional random field, trained from document labels."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.columns import add_columns
from shopframe.llm.sampling import labelled_sample

_WORD = re.compile(r"\w+")
#: Tokens that are tagged at once.
PIECE = 1 << 17
#: Letters of a word's stem; a stem counts like a word, so that unseen endings are recognised.
STEM = 4
#: Tokens kept on either side of a labelled one in a training chain.
AROUND = 20


def _features(word: str) -> tuple[str, str]:
    """A word and its stem, which is told from a word by its star."""
    return word, f"{word[:STEM]}*"


def _forward(odds: np.ndarray, first: np.ndarray, steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Forward messages (2 x tokens, each summing to 1) of many chains that stand one after another.

    ``odds`` are the tokens' weights for tag 1 against tag 0; ``first`` marks where chains start. The tokens are
    cut into blocks that run side by side: each block multiplies its steps into 2 x 2 matrices, then the
    messages at the block starts complete them, so the result is exact.
    """
    n = len(odds)
    rows = max(1, int(n ** 0.5))
    columns = -(-n // rows)
    pad = rows * columns - n
    e = np.concatenate([odds, np.ones(pad)]).reshape(columns, rows).T
    s = np.concatenate([first, np.zeros(pad, bool)]).reshape(columns, rows).T
    product = np.empty((rows, 2, 2, columns))
    now = np.zeros((2, 2, columns))
    now[0, 0] = now[1, 1] = 1
    for t in range(rows):
        zero = now[:, 0] * steps[0, 0] + now[:, 1] * steps[1, 0]
        one = now[:, 0] * steps[0, 1] + now[:, 1] * steps[1, 1]
        begin = s[t]
        if begin.any():  # whatever came before, a new chain starts alike
            total = now.sum(1)
            zero = np.where(begin, total * start[0], zero)
            one = np.where(begin, total * start[1], one)
        one = one * e[t]
        now = np.stack([zero, one], 1) / (zero + one).sum(0)
        product[t] = now
    message, starts = np.array([0.5, 0.5]), np.empty((2, columns))
    for c in range(columns):
        starts[:, c] = message
        message = message @ product[-1, :, :, c]
        message /= message.sum()
    full = starts[0] * product[:, 0] + starts[1] * product[:, 1]
    full /= full.sum(1, keepdims=True)
    return full.transpose(1, 2, 0).reshape(2, -1)[:, :n]


@dataclass
class ToxicTagger:
    """Tag 1 marks a toxic token. ``words`` are the weights of words and stems for tag 1; ``steps`` and ``start`` the
    potentials of the chain."""

    words: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    steps: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    start: np.ndarray = field(default_factory=lambda: np.ones(2))

    def marginals(self, weights: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How likely each token is toxic, by the forward-backward algorithm; and its messages, for training."""
        odds = np.exp(np.clip(weights + self.bias, -30, 30))
        ahead = _forward(odds, first, self.steps, self.start)
        last = np.append(first[1:], True)
        behind = _forward(odds[::-1], last[::-1], self.steps.T, np.ones(2))[:, ::-1]
        both = ahead * behind
        both[1] /= odds
        return both[1] / both.sum(0), ahead, behind, odds

    def fit(self, chains: list[list[str]], toxic: set[str], rounds: int = 40) -> None:
        """Maximise the likelihood of the labelled tokens by gradient steps with momentum and per-weight scale.

        ``toxic`` holds the words and stems that label a token toxic. Words of a labelled stem are learned by the
        stem alone, so that it carries the whole weight and unseen endings count as much.
        """
        features = {w: ("" if (f := _features(w))[1] in toxic else f[0], f[1]) for words in chains for w in words}
        names = sorted({"", *itertools.chain(*features.values())})  # the empty feature comes first and keeps weight 0
        index = {w: i for i, w in enumerate(names)}
        ids = np.array([[index[f] for f in features[w]] for words in chains for w in words]).T
        first = np.zeros(ids.shape[1], bool)
        first[np.cumsum([0, *map(len, chains)])[:-1]] = True
        labels = np.array([w in toxic for w in names])[ids].any(0).astype(float)
        inner = np.flatnonzero(~first)
        counts = np.array([[((1 - labels)[inner - 1] * (1 - labels)[inner]).sum(), ((1 - labels)[inner - 1] * labels[inner]).sum()],
                           [(labels[inner - 1] * (1 - labels)[inner]).sum(), (labels[inner - 1] * labels[inner]).sum()]])
        values = np.zeros(len(names) + 5)
        values[len(names)] = self.bias
        momentum, scale = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, rounds + 1):
            self.bias = values[len(names)]
            self.steps = np.exp(values[-4:]).reshape(2, 2)
            p, ahead, behind, _ = self.marginals(values[ids].sum(0), first)
            pairs = ahead[:, None, inner - 1] * self.steps[:, :, None] * behind[None, :, inner]
            pairs = (pairs / pairs.sum((0, 1))).sum(2)
            slope = np.concatenate([sum(np.bincount(i, labels - p, len(names)) for i in ids), [(labels - p).sum()], (counts - pairs).ravel()])
            slope[0] = 0
            slope -= 0.01 * np.append(values[:-5], np.zeros(5))
            momentum = 0.9 * momentum + 0.1 * slope
            scale = 0.99 * scale + 0.01 * slope ** 2
            values += 0.3 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        self.bias, self.steps = float(values[len(names)]), np.exp(values[-4:]).reshape(2, 2)
        self.words = {w: float(v) for w, v in zip(names, values) if v}

    def tag(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """Score and toxic spans of each text."""
        out, held, size, known = [], [], 0, self.words.get
        for text in texts:
            held.append([known(w, 0.0) + known(w[:STEM] + "*", 0.0) for w in _WORD.findall(text.lower())])
            size += len(held[-1])
            if size > PIECE:
                out += self._scores(held)
                held, size = [], 0
        out += self._scores(held)
        return [(_together(p), _spans(text, p)) for text, p in zip(texts, out)]

    def _scores(self, held: list[list[float]]) -> list[np.ndarray]:
        ends = np.cumsum([0, *map(len, held)])
        if not ends[-1]:
            return [np.zeros(0)] * len(held)
        first = np.zeros(ends[-1], bool)
        first[ends[:-1][np.diff(ends) > 0]] = True
        p = self.marginals(np.concatenate([np.asarray(h, float) for h in held]), first)[0]
        return [p[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _together(p: np.ndarray) -> float:
    """Likelihood that any token is toxic. Tokens that are rather not toxic don't add up, however long the text:
    without any other, the likeliest one counts."""
    likely = p[p >= 0.5]
    return float(1 - np.prod(1 - likely)) if len(likely) else float(p.max(initial=0.0))


def _spans(text: str, p: np.ndarray) -> list[dict]:
    if not (p >= 0.5).any():
        return []
    low = text.lower()
    words = list(_WORD.finditer(low if len(low) == len(text) else text))
    return [{"start": m.start(), "end": m.end(), "score": float(x)} for m, x in zip(words, p) if x >= 0.5]


def toxic_words(tokens: list[list[str]], labels: list[int]) -> set[str]:
    """Label words and stems from document labels: again and again the one that explains most toxic texts not yet
    explained.

    It must be rare in the other texts and explain at least two texts.
    """
    clean, having = Counter(), defaultdict(set)
    n_clean, n_toxic = labels.count(0), len(labels) - labels.count(0)
    for i, (words, label) in enumerate(zip(tokens, labels)):
        for f in {f for w in set(words) for f in _features(w)}:
            if label:
                having[f].add(i)
            else:
                clean[f] += 1
    having = {w: ids for w, ids in having.items()
              if len(ids) > 1 and clean[w] / max(1, n_clean) <= 0.02 * len(ids) / max(1, n_toxic)}
    found: set[str] = set()
    while having:
        word = max(sorted(having), key=lambda w: len(having[w]))
        ids = having.pop(word)
        if len(ids) < max(2, 0.002 * n_toxic):
            break
        found.add(word)
        having = {w: rest for w, old in having.items() if len(rest := old - ids) > 1}
    return found


def _chains(words: list[str], toxic: set[str]) -> list[list[str]]:
    """Stretches around the labelled tokens of a text; the whole text if it has none."""
    at = [i for i, w in enumerate(words) if not toxic.isdisjoint(_features(w))]
    out, end = [], 0
    for i in at:
        if i - AROUND > end or not out:
            out.append(words[max(0, i - AROUND) : i + AROUND])
        else:
            out[-1] += words[end : i + AROUND]
        end = i + AROUND
    return out or [words]


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, learn: Column, each: int = 1500) -> ToxicTagger:
    """Train from texts whose ``label`` is 0 or 1 and where ``learn`` holds; at most about ``each`` whole texts of
    either label, distinct ones, are brought to the driver. The tagger
    learns from all of the clean ones and from the surroundings of toxic words in the others."""
    known = labels.where(learn & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    picked = labelled_sample(known, "key", "label", each)
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
            .where("text is not null").select("text", "label").distinct().orderBy("text", "label").toPandas())
    tokens = [_WORD.findall(t.lower()) for t in rows["text"]]
    tagger = ToxicTagger()
    if words := toxic_words(tokens, rows["label"].tolist()):
        clean = [t for t, label in zip(tokens, rows["label"]) if t and not label]
        stretches = [c for t, label in zip(tokens, rows["label"]) if t and label for c in _chains(t, words)]
        tagger.fit(stretches + clean, words)
    return tagger


def score(docs: DataFrame, tagger: ToxicTagger, text: str = "text") -> DataFrame:
    """Score every whole text: the likelihood, from the tokens' marginals, that it has a toxic token.

    Adds ``score`` (0 to 1) and ``spans`` (start, end, score of toxic words in code points, end exclusive). Null and
    empty texts score 0; without toxic training texts every text scores low.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return add_columns(docs, text, "string", "score double, spans array<struct<start:bigint,end:bigint,score:double>>",
                       lambda texts: shared.value.tag([t or "" for t in texts]))
