"""Exact SentencePiece byte-pair encoding and decoding in time linear in the text.

Byte-pair encoding has a useful property: the encoding of every prefix of a word ends in exactly
one token, and a sequence of tokens is the encoding of its text when each neighbouring pair is.
So one pass over a word's automaton matches fills a table with the last token of each prefix: of
the pieces that end at a position, the one that is compatible with the last token of the prefix
before it. Walking that table backwards gives the ids.

No piece holds a space mark after another character, so words are encoded one by one and the
ids of frequent words are kept in a bounded cache of each Python worker.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN = 0
LETTER = r"[^\W\d_]"
CACHED_WORDS = 200_000
CACHED_PAIRS = 500_000
CACHED_LENGTH = 64
#: Characters whose ids and decoded text are held at once, unless one text is longer.
CHARACTERS_AT_ONCE = 2_000_000


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece model of the merge (BPE) type."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bos, self.eos = processor.bos_id(), processor.eos_id()
        ids = range(processor.get_piece_size())
        self.surface = [processor.id_to_piece(i) for i in ids]
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        self.byte_ids = {int(self.surface[i][3:5], 16): i for i in ids if processor.is_byte(i)}
        self.ids = {self.surface[i]: i for i in ids if i not in special}
        by_score = sorted(self.ids.values(), key=lambda i: (-processor.get_score(i), i))
        self.rank = dict(zip(by_score, range(len(by_score))))
        self.runs = {len(s): i for s, i in self.ids.items() if not s.strip(SPACE)}
        self.text_bytes = [b"" if i in special else self.surface[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in self.byte_ids.items():
            self.text_bytes[i] = bytes([value])
        self.text_bytes[processor.unk_id()] = " ⁇ ".encode()
        self.chunk = self._chunk_pattern()
        self._learn_merges()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = _WordIds(self)

    def _chunk_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before space marks, around line breaks,
        and between a letter and a sign that follows a letter in no piece."""
        joined = set(re.findall(f"(?<={LETTER})[^\\w{SPACE}]", "\n".join(self.ids)))
        signs = "".join(re.escape(c) for c in ".,;:!?|" if c not in joined) or SPACE
        return re.compile(f"{SPACE}*{LETTER}+(?=[{signs}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def _learn_merges(self) -> None:
        """For each piece that encodes to itself: its last merge, and its entry in the automaton."""
        self.left, self.right, self.made = {}, {}, {}
        self.automaton = ahocorasick.Automaton()
        for surface, i in self.ids.items():
            if len(surface) > 1 and i in self.runs.values():
                continue
            halves = self._last_merge(surface)
            if halves is None:
                continue
            self.left[i], self.right[i] = halves
            self.made[i] = self.rank[i] if len(surface) > 1 else -1
            self.automaton.add_word(surface, (i, len(surface)))
        self.automaton.make_automaton()

    def _last_merge(self, surface: str) -> tuple[int, int] | None:
        """The two pieces whose merge completes `surface`, or None if merging never does."""
        parts = list(surface)
        if len(parts) == 1:
            return self.ids[surface], self.ids[surface]
        while True:
            merges = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not merges:
                return None
            k = min(merges)[1]
            if len(parts) == 2:
                return self.ids[parts[0]], self.ids[parts[1]]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def compatible(self, a: int, b: int) -> bool:
        """Whether the text of `a` followed by `b` encodes to exactly these two pieces.

        Undo the merges of both sides, latest first. At each state a merge across the border
        would have come first if its piece ranks before the merge just undone; between equal
        pieces the one further left is merged first.
        """
        x, y, limit = a, b, len(self.rank) + 1
        while True:
            across = self.ids.get(self.surface[x] + self.surface[y])
            if across is not None and self.rank[across] < limit:
                answer = False
                break
            if self.made[x] > self.made[y]:
                limit, x = self.made[x], self.right[x]
            elif self.made[y] >= 0:
                limit, y = self.made[y] + 1, self.left[y]
            else:
                answer = True
                break
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[a, b] = answer
        return answer

    def word_ids(self, word: str) -> list[int]:
        """The ids of a text that holds a space mark at its start at most."""
        last, known = [UNKNOWN] * (len(word) + 1), self.pairs
        for end, (piece, length) in self.automaton.iter(word):
            end += 1
            if not last[end]:
                before = last[end - length]
                if before:
                    fits = known.get((before, piece))
                    if fits is None:
                        fits = self.compatible(before, piece)
                    if not fits:
                        continue
                last[end] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            if piece == UNKNOWN:
                ids.extend(self.byte_ids.get(x, UNKNOWN) for x in reversed(word[at - 1].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= len(self.surface[piece])
        return ids[::-1]

    def run_ids(self, length: int) -> list[int]:
        """The ids of a run of space marks: such pieces rank equal, so the leftmost merge comes first."""
        sizes: list[int] = []
        for _ in range(length):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.runs:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return [self.runs[n] for n in sizes]

    def chunk_ids(self, chunk: str) -> list[int]:
        """The ids of one chunk; word pieces take the last space mark of a run before runs are merged."""
        extra = len(chunk) - len(chunk.lstrip(SPACE)) - 1
        if extra < 1:
            return self.word_ids(chunk)
        ids = self.word_ids(chunk[extra:])
        if ids[0] == self.runs[1]:
            return self.run_ids(extra + 1) + ids[1:]
        return self.run_ids(extra) + ids

    def encode(self, text: str) -> bytes:
        """The ids of a text with begin and end ids, as little-endian unsigned 32-bit integers."""
        chunks = self.chunk.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([_pack([self.bos]), *map(self.words.__getitem__, chunks), _pack([self.eos])])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; the space mark that encoding puts before the text is taken off."""
        data = b"".join(map(self.text_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", errors="replace")


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """Packed ids by chunk, filled on demand and emptied when full."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, chunk: str) -> bytes:
        ids = _pack(self.codec.chunk_ids(chunk))
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[chunk] = ids
        return ids


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> PieceCodec:
    """One codec for each Python worker, kept from task to task."""
    return PieceCodec(model)


def _slices(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in order, cut into parts of bounded size."""
    for _, part in texts.groupby((texts.str.len().cumsum() // CHARACTERS_AT_ONCE).to_numpy()):
        yield part


def encode_and_decode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `pieces`: a struct of `ids` (packed little-endian 32-bit ids) and `decoded` text.

    The model file is read where this is called and sent along (half a megabyte for 32,000
    pieces). A null text counts as empty and gives the begin and end ids alone; other columns,
    repeated rows and their order are left as they are. An existing `pieces` column is replaced.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("ids binary, decoded string")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_for(model.value)
        for texts in (part for batch in batches for part in _slices(batch)):
            ids = [codec.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.withColumn("pieces", pieces(F.coalesce(F.col(text), F.lit(""))))
