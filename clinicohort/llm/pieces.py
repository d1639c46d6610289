"""Byte-pair encoding and decoding with a SentencePiece model, exact and in linear time.

Merging is replaced by a search from left to right. An Aho-Corasick automaton gives all vocabulary
pieces in a text; the longest at each position is tried first. Two adjacent pieces are accepted only if
merging their joined text gives just these two back. When no piece fits, the search goes back, and a
bit field remembers positions from which no encoding exists. A sequence in which all neighbours are
compatible is the one that merging would give.

No piece has a word start mark after another character, so a text is encoded word by word, and
the encodings of words are remembered in a bounded table in each Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clinicohort.llm.common import Memo

MARK = "▁"
#: Longer words are encoded anew each time, so that remembered words stay small.
REMEMBERED_CHARS = 64
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceCodec:
    """Encoder and decoder for a byte-fallback BPE model without text normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = pieces
        self.ids = {pieces[i]: i for i in plain}
        self.score = {pieces[i]: model.get_score(i) for i in plain}
        self.byte_of = {i: int(pieces[i][3:5], 16) for i in range(len(pieces)) if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.byte_of.items()}
        self.hidden = {i for i in range(len(pieces)) if model.is_control(i)}
        self.known = {p for p in self.ids if len(p) == 1}
        self.surfaces = {i: pieces[i].replace(MARK, " ") for i in plain}
        self.inner = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.compatible = Memo(lambda pair: self.merged(pair[0] + pair[1]) == list(pair), 500_000)
        self.words = Memo(self._word, 600_000)

    def merged(self, text: str) -> list[str]:
        """The pieces that repeated merging gives: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def search(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all in the vocabulary."""
        longest = [0] * len(text)
        for end, length in self.matches.iter(text):
            longest[end - length + 1] = length
        found, at, size = [], 0, len(text)
        failed = bytearray(size // 8 + 1)
        length = longest[0]
        while at < size:
            while length:
                piece = text[at : at + length]
                end = at + length
                if piece in self.ids and not failed[end >> 3] >> (end & 7) & 1:
                    if not found or self.compatible[found[-1], piece]:
                        break
                length -= 1
            if length:
                found.append(piece)
                at += length
                length = longest[at] if at < size else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                length = len(found.pop())
                at -= length
                length -= 1
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; characters outside the vocabulary become the ids of their bytes."""
        if self.known.issuperset(word):
            return [self.ids[p] for p in self.search(word)]
        ids: list[int] = []
        start = 0
        for at, char in enumerate(word):
            if char not in self.ids:
                ids += [self.ids[p] for p in self.search(word[start:at])] if at > start else []
                ids += [self.byte_ids[b] for b in char.encode("utf-8", "replace")]
                start = at + 1
        return ids + ([self.ids[p] for p in self.search(word[start:])] if start < len(word) else [])

    def _word(self, word: str) -> tuple[int, str, str]:
        """Token count, joined ids and surface of a word.

        Where two characters are never neighbours inside a piece, nothing merges across them, so a word
        such as ``end.``, or a sentence without spaces, is put together from its parts.
        """
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.inner]
        if cuts:
            counts, ids, surfaces = zip(*[self.word(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)])])
            return sum(counts), "".join(ids), "".join(surfaces)
        found = self.encode_word(word)
        return len(found), ",".join(map(str, found)) + ",", self._surface(found)

    def word(self, word: str) -> tuple[int, str, str]:
        """``_word``, remembered for words of up to ``REMEMBERED_CHARS`` characters."""
        return self.words[word] if len(word) <= REMEMBERED_CHARS else self._word(word)

    def split(self, text: str) -> list[str]:
        """Words with their start marks; joined they give the marked text."""
        if not text:
            return []
        if "  " in text or text[0] == " " or MARK in text:
            return WORD.findall(MARK + text.replace(" ", MARK))
        return [MARK + w for w in text.split(" ")]

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.encode_word(word)]

    def _surface(self, ids: list[int]) -> str:
        """Text of the ids with every start mark as a space; undecodable bytes become U+FFFD one by one."""
        if self.surfaces.keys() >= set(ids):
            return "".join([self.surfaces[i] for i in ids])
        out, pending = [], bytearray()
        for i in [*ids, -1]:
            if i in self.byte_of:
                pending.append(self.byte_of[i])
                continue
            while pending:
                for size in (1, 2, 3, 4):
                    try:
                        out.append(pending[:size].decode("utf-8"))
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    out.append("�")
                    size = 1
                del pending[:size]
            if i >= 0 and i not in self.hidden:
                out.append(self.pieces[i].replace(MARK, " "))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts before the first word."""
        return self._surface(ids).removeprefix(" ")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Token count, SHA-256 of the comma-joined ids, SHA-256 of the decoded text."""
        parts = [self.word(w) for w in self.split(text)]
        ids = "".join([p[1] for p in parts])[:-1]
        decoded = "".join([p[2] for p in parts]).removeprefix(" ")
        return (
            sum([p[0] for p in parts]),
            sha256(ids.encode()).hexdigest(),
            sha256(decoded.encode("utf-8", "replace")).hexdigest(),
        )


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    return PieceCodec(model_file)


def encoded(text: Column, model_file: str) -> Column:
    """Array of piece ids of each text; null counts as the empty text."""

    @F.pandas_udf("array<int>")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([codec(model_file).encode(t or "") for t in part])

    return batch(text)


def decoded(ids: Column, model_file: str) -> Column:
    """Text of each array of piece ids; null counts as no ids."""

    @F.pandas_udf("string")
    def batch(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in arrays:
            yield pd.Series([codec(model_file).decode([] if a is None else list(a)) for a in part])

    return batch(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """Struct of token count and digests of ids and decoded text, without sending the ids to the JVM."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = [codec(model_file).digest(t or "") for t in part]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return batch(text)
