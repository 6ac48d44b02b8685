import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerscore.llm import bpe_codec

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as f:
        return bpe_codec.ChunkCodec(f.read())


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("alphabet", [
    " \n\t\x1c\x85  aeE'stT", "éä ̈́İΣσ ǅ1²٣", "中文字 é€😀‍", ["<|endoftext|>", "<|", "startoftext", "|>", " ", "a", "<|startoftext|>"],
])
def test_equals_the_library_on_random_texts(codec, library, alphabet):
    draw = random.Random(str(alphabet))
    for _ in range(1500):
        text = "".join(draw.choices(alphabet, k=draw.choice([3, 20, 300])))
        ids = codec.encode(text)
        assert (ids.tolist(), codec.decode(ids)) == expected(library, text), repr(text)


def test_shared_passages_are_encoded_once(codec):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(1, 9))) for _ in range(4000)]
    passage = " ".join(words)
    codec.encode("Before it. " + passage)
    known = set(codec.chunks)
    codec.encode("Something else stands here! " + passage + " And after.")
    new = set(codec.chunks) - known
    assert len(known) > 50 and len(new) <= 4


def test_table_with_odd_rows(spark, library):
    rows = [(1, "Ein Text.", "x"), (1, "Ein Text.", "x"), (None, None, None), (2, "", "y"), (3, "long\n" * 50_000, "z"), (4, "無" * 30_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = bpe_codec.encode_and_decode(docs, PATH).select("doc_id", "tokens.*").collect()
    assert [(r.doc_id, r.ids, r.decoded) for r in got] == [(i, *expected(library, t)) for i, t, _ in rows]
    assert bpe_codec.encode_and_decode(docs.limit(0), PATH).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        bpe_codec.ChunkCodec(f.read())
