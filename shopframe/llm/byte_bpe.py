"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import regex
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from shopframe.llm.columns import add_columns
from shopframe.llm.workers import once_per_worker

#: Pre-tokens are encoded apart from each other: contractions, words, numbers, other signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Characters of the texts that are encoded together, about.
GROUP = 1 << 20
#: Each byte is written as one character of a range without spaces or combining marks, which starts here.
FIRST_CHARACTER = 0x4E00
_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}


def read_ranks(lines: list[bytes]) -> list[bytes]:
    """The byte strings of a vocabulary by rank, from lines of base64 text and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the vocabulary's ranks must run from 0 without a gap")
    return [ranks[i] for i in range(len(ranks))]


def _mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTERS)


def _mapped_all(parts: list[str]) -> list[str]:
    """``_mapped`` for many texts at once; no UTF-8 text has the byte 255 that parts them here."""
    codes = np.frombuffer(b"\xff".join(map(str.encode, parts)), np.uint8).astype("<u2") + FIRST_CHARACTER
    return codes.tobytes().decode("utf-16-le").split(_CHARACTERS[255])


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
        return True
    except UnicodeDecodeError:
        return False


def serialised_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks: lower ranks merge first, text is taken as it is."""
    model = model_format.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_mapped(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_format.ModelProto.SentencePiece.UNKNOWN)
    trainer, normal = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_format.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(vocabulary), -1, -1, -1
    normal.name = "identity"
    normal.add_dummy_prefix = normal.remove_extra_whitespaces = normal.escape_whitespaces = False
    return model.SerializeToString()


class Coder:
    """Encodes and decodes with one model; ids are packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(vocabulary))
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        self.whole = {token.decode(): rank for rank, token in enumerate(vocabulary) if _is_text(token)}

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of pre-tokens. One that is in the vocabulary is one id, whatever its merges give."""
        rest = []
        for part in parts:
            rank = self.whole.get(part)
            if rank is None:
                rest.append(part)
            else:
                self.known[part] = rank.to_bytes(4, "little")
        if rest:
            ids = self.pieces.encode(_mapped_all(rest), num_threads=1)
            packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = list(accumulate(map(len, ids), initial=0))
            self.known.update((part, packed[4 * a : 4 * b]) for part, a, b in zip(rest, ends, ends[1:]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text. Texts are taken in groups, so that new pre-tokens are encoded together."""
        low = 0
        for high, size in enumerate(accumulate(map(len, texts)), 1):
            if high == len(texts) or size // GROUP > (size - len(texts[high - 1])) // GROUP:
                split = [self.split.findall(text) for text in texts[low:high]]
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                if new := set().union(*split).difference(self.known):
                    self._learn(new)
                yield from (b"".join(map(self.known.__getitem__, parts)) for parts in split)
                low = high

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _coded(df: DataFrame, source: str, kind: str, targets: list[str],
           convert: Callable[[Coder, list], Iterable[tuple]], vocabulary: list[bytes]) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    name = f"bpe {xxhash.xxh128_hexdigest(b' '.join(map(base64.b64encode, vocabulary)))}"

    def apply(values: list) -> Iterable[tuple]:
        return convert(once_per_worker(name, lambda: Coder(shared.value)), values)

    return add_columns(df, source, kind, ", ".join(f"`{t}` binary" for t in targets), apply)


def encode(docs: DataFrame, vocabulary: list[bytes], text: str = "text", target: str = "token_ids") -> DataFrame:
    """Add ``target``: the token ids of ``text`` without special tokens, packed as little-endian unsigned 32-bit
    numbers. A null text counts as empty and gives no ids. An existing column ``target`` is replaced."""
    return _coded(docs, text, "string", [target],
                  lambda coder, texts: ((ids,) for ids in coder.encode([t or "" for t in texts])), vocabulary)


def decode(tokens: DataFrame, vocabulary: list[bytes], ids: str = "token_ids", target: str = "decoded") -> DataFrame:
    """Add ``target``: the bytes that the packed ids stand for; null ids give no bytes. An existing column
    ``target`` is replaced."""
    return _coded(tokens, ids, "binary", [target],
                  lambda coder, packed: ((coder.decode(p or b""),) for p in packed), vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: list[bytes], text: str = "text", target: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one pass, to check that the ids give the text back."""
    return _coded(docs, text, "string", [target, decoded],
                  lambda coder, texts: ((ids, coder.decode(ids)) for ids in coder.encode([t or "" for t in texts])),
                  vocabulary)
