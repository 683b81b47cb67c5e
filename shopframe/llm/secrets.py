"""Secrets in text: known shapes, and random-looking strings found by a battery of randomness tests."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from shopframe.llm.columns import add_columns

#: Kinds of finding, in the order in which findings of the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Shortest string that is tested for randomness.
SHORTEST = 16
#: '=' only counts as padding at the end; elsewhere it stands between a name and its value.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{%d,}+)(?:=++(?![A-Za-z0-9+/_-]))?" % SHORTEST)
#: Parts of a run that keep to one of the two base64 alphabets.
_PARTS = [re.compile(f"[{chars}]{{{SHORTEST},}}+") for chars in ("A-Za-z0-9_-", "A-Za-z0-9+/")]
#: Encodings from the smallest alphabet up; a string is taken to use the first that has all its characters.
ENCODINGS = {"decimal": "0-9", "hex": "0-9a-f", "HEX": "0-9A-F", "base32": "A-Z2-7", "alphanumeric": "0-9A-Za-z",
             "base64": "0-9A-Za-z+/", "base64url": "0-9A-Za-z_-"}
_ALPHABETS = [(name, re.compile(f"[{chars}]+"), [c for c in map(chr, range(128)) if re.match(f"[{chars}]", c)])
              for name, chars in ENCODINGS.items()]
#: Written words use few characters often: their squared frequencies sum to about this, against 1 / alphabet
#: size for random strings.
WORD_CONCENTRATION = 0.075
#: Share of neighbouring characters of different class (lower, upper, digit, sign) in compound words and names.
WORD_TURNS = 0.12


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(string: str) -> float | None:
    """How likely a written word or name of this length would look at least as random as ``string``.

    None if no encoding fits. Three tests, each a z-score against written text, are summed: the chi-squared
    statistic of alphabet uniformity (non-central for words, so it tells more the longer the string), the
    number of runs of one character class, and the serial correlation of character positions in the alphabet.
    A string that fails any test of being uniformly random at the 0.1 % level scores 1.
    """
    for name, fits, alphabet in _ALPHABETS:
        if fits.fullmatch(string):
            break
    else:
        return None
    n, k = len(string), len(alphabet)
    place = np.searchsorted(np.frombuffer("".join(alphabet).encode(), np.uint8), np.frombuffer(string.encode(), np.uint8))
    chi = float((np.bincount(place, minlength=k) ** 2).sum()) * k / n - n
    shift = n * max(k * WORD_CONCENTRATION - 1, 0.2)
    uniform = (chi - (k - 1)) / math.sqrt(2 * (k - 1))
    worded = (k - 1 + shift - chi) / math.sqrt(2 * (k - 1) + 4 * shift)

    kinds = np.array([0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in alphabet])
    shares = np.bincount(kinds) / k
    turns, expected = int((np.diff(kinds[place]) != 0).sum()), (n - 1) * (1 - float((shares ** 2).sum()))
    scores = [worded]
    if expected:
        few = (expected - turns) / math.sqrt(max(expected * (1 - expected / (n - 1)), 1))
        usual = (n - 1) * WORD_TURNS
        scores.append((turns - usual) / math.sqrt(usual * (1 - WORD_TURNS)))
    else:
        few = 0.0

    spread = place - place.mean()
    total = float((spread ** 2).sum())
    serial = float((spread[1:] * spread[:-1]).sum()) / total * math.sqrt(n) if total else math.inf
    if max(uniform, few, abs(serial)) > 3.1:
        return 1.0
    return _tail(sum(scores) / math.sqrt(len(scores)))


def _candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end with padding, string without it) of every string to test: whole runs, and their parts between
    '+' and '/' and between '_' and '-', so that a key is also found behind the path or name it is joined to."""
    for run in _CANDIDATE.finditer(text):
        start, stop = run.span(1)
        for a, b in {(start, stop), *(part.span() for kind in _PARTS for part in kind.finditer(text, start, stop))}:
            yield a, run.end() if b == stop else b, text[a:b]


def random_strings(text: str, rate: float) -> Iterator[tuple[int, int]]:
    """Strings called random, so that at most a share ``rate`` of them is expected to be written words: the
    Benjamini-Hochberg rule over all candidate strings of the text. Overlapping ones are joined."""
    found = [(p, start, end) for start, end, string in _candidates(text) if (p := randomness(string)) is not None]
    found.sort()
    passed = max((i for i, (p, _, _) in enumerate(found, 1) if p <= rate * i / len(found)), default=0)
    first = last = 0
    for _, start, end in sorted(found[:passed], key=lambda f: f[1:]):
        if start >= last:
            if last:
                yield first, last
            first = start
        last = max(last, end)
    if last:
        yield first, last


def secrets_in(text: str, rate: float) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every finding in code points, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(start, 3, end) for start, end in random_strings(text, rate)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.001) -> DataFrame:
    """Add ``secrets``: values assigned to a password, token or key, access key ids, long lower-case hexadecimal
    strings, and other strings that pass the randomness tests at false discovery rate ``rate``.

    Each has ``start``, ``kind`` and ``end``, in code points with the end exclusive, by start and then kind.
    Findings of different kinds may overlap. Null and empty texts have none.
    """
    return add_columns(docs, text, "string", "secrets array<struct<start:bigint,kind:string,end:bigint>>",
                       lambda texts: [([dict(zip(("start", "kind", "end"), f)) for f in secrets_in(t or "", rate)],)
                                      for t in texts])


def masked(text: str, found: list[tuple[int, str, int]], mask: str) -> str:
    out, end = [], 0
    for start, _, stop in found:
        if start >= end:
            out += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def mask_secrets(docs: DataFrame, text: str = "text", rate: float = 0.001, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones by one mask. Null texts stay null."""
    made = add_columns(docs, text, "string", f"`{text}` string", lambda texts: [
        (t and masked(t, secrets_in(t, rate), mask),) for t in texts])
    return made.select(*(f"`{c}`" for c in docs.columns))
