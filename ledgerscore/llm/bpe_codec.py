"""Byte-pair encoding and decoding that encodes content shared by documents once.

A rolling hash of the last characters cuts texts where their content says so, so the same passage
gives the same chunks in every document. Each worker encodes a chunk once and keeps its ids. The
words that a cut divides are wrong at both chunk ends: such a join is repaired by encoding the text
around it again, over as many chunks as it takes until it begins and ends at white space. No token
of the supported tokenizers reaches across white space, so from there on the ids of both sides
agree with those of the whole text.

Texts never leave their partition. Moving them so that equal chunks meet in one worker would cost
more than encoding a chunk once in each worker that meets it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: A cut depends on this many characters before it, and comes after one in `CUT_EVERY` on average.
HASHED_CHARACTERS = 8
CUT_EVERY = 128
CACHED_CHUNKS = 50_000
CACHED_WORDS = 400_000
#: Longer chunks and words are encoded every time.
CACHED_LENGTH = 2_000
#: Characters whose ids and decoded text are held at once, unless one text is longer.
CHARACTERS_AT_ONCE = 2_000_000

#: Words of these letters and signs look the same in every normal form and always split in two there.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([,.;:!?]*)")


def content_cuts(text: str) -> list[int]:
    """Where a text is cut, first and last place included."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes, reach, factor = (codes + np.uint32(1)) * np.uint32(0x9E3779B1), 1, 0x85EBCA6B
    while reach < HASHED_CHARACTERS:
        longer = hashes.copy()
        longer[reach:] += hashes[:-reach] * np.uint32(factor)
        hashes, reach, factor = longer, 2 * reach, factor * factor % 2**32
    mixed = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    cuts = np.flatnonzero(mixed < np.uint32(2**32 // CUT_EVERY)) + 1
    return [0, *cuts[cuts < len(codes)].tolist(), len(codes)]


class _Cache(dict):
    """Answers of a function by text, filled on demand and emptied when full."""

    def __init__(self, answer, size: int):
        super().__init__()
        self.answer, self.size = answer, size

    def __missing__(self, text: str):
        found = self.answer(text)
        if len(text) <= CACHED_LENGTH:
            if len(self) >= self.size:
                self.clear()
            self[text] = found
        return found


class ChunkCodec:
    """Encodes and decodes texts with a tokenizer that drops white space, chunk by chunk."""

    def __init__(self, definition: str):
        # Spark runs one task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        if self.library_ids("a \n a") != 2 * self.library_ids("a") or any(" " in t.content for t in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("only tokenizers that drop white space are supported")
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        letters = [c for c in map(chr, range(256)) if re.match(f"[{LETTERS}]", c)]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.lower = {ord(c): as_bytes.pre_tokenize_str(c.lower())[0][0] for c in letters}
        self.plain = all(self._plain_ids("a" + c, "?!") == self.library_ids(f"a{c}?!") for c in letters)
        self.words = _Cache(self._word, CACHED_WORDS)
        self.chunks = _Cache(self._chunk, CACHED_CHUNKS)

    def library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_ids(self, letters: str, signs: str) -> list[int]:
        """The ids of a plain word, without the tokenizer's costly analysis of texts in general."""
        merged = self.tokenizer.model.tokenize(letters.translate(self.lower))
        return [t.id for t in (merged + self.tokenizer.model.tokenize(signs) if signs else merged)]

    def _word(self, word: str) -> bytes:
        plain = self.plain and PLAIN_WORD.fullmatch(word)
        return array("I", self._plain_ids(*plain.groups()) if plain else self.library_ids(word)).tobytes()

    def _chunk(self, chunk: str) -> tuple[str, bytes | None, str]:
        """The text before the first white space, the ids up to the last, and the text behind it.

        Without white space the whole chunk belongs to the joins around it.
        """
        words = chunk.replace("\n", " ").split(" ")
        if len(words) == 1:
            return chunk, None, ""
        return words[0], b"".join(map(self.words.__getitem__, words[1:-1])), words[-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the tokenizer gives them without special tokens around it."""
        cuts = content_cuts(text)
        ids, join = [], []
        for start, end in zip(cuts, cuts[1:]):
            before, inner, after = self.chunks[text[start:end]]
            join.append(before)
            if inner is not None:
                ids += self.words["".join(join)], inner
                join = [after]
        ids.append(self.words["".join(join)])
        return np.frombuffer(b"".join(ids), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizer gives for ids, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def codec_for(definition: str) -> ChunkCodec:
    """One codec for each Python worker, kept from task to task."""
    return ChunkCodec(definition)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `tokens`: a struct of `ids` and the `decoded` text.

    The tokenizer's definition is read where this is called and sent along (1.7 MB for 49,000
    tokens). Null and empty texts give no ids and an empty text. All rows are kept, repeated ones
    too, with their other columns; an existing `tokens` column is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("ids array<int>, decoded string")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_for(definition.value)
        for batch in batches:
            for _, texts in batch.groupby((batch.str.len().cumsum() // CHARACTERS_AT_ONCE).to_numpy()):
                ids = [codec.encode(t) for t in texts]
                yield pd.DataFrame({"ids": [i.astype(np.int32) for i in ids], "decoded": [codec.decode(i) for i in ids]})

    return docs.withColumn("tokens", tokens(F.coalesce(F.col(text), F.lit(""))))
