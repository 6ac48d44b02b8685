import os
import random

import numpy as np
import pytest
import sentencepiece

from ledgerscore.llm import sentencepiece_codec as sc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as f:
        return sc.PieceCodec(f.read())


@pytest.mark.parametrize("alphabet", [" \n\t▁aeiourstnlé€😀中文xÀ<s>0123\x00 '.,!", "th ean  ", "St. .,;: "])
def test_equals_the_library_on_random_texts(codec, library, alphabet):
    draw = random.Random(alphabet)
    for _ in range(3000):
        text = "".join(draw.choices(alphabet, k=draw.randint(0, 60)))
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, repr(text)
        assert codec.decode(packed) == library.decode(ids), repr(text)


@pytest.mark.parametrize("n", [1, 2, 3, 10, 11, 12, 16, 17, 45, 3000])
def test_runs_of_spaces(codec, library, n):
    for text in (" " * n, "a" + " " * n + "b", " " * n + "€"):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_table_with_odd_rows(spark, library):
    rows = [(1, "Ein Text.", "x"), (1, "Ein Text.", "x"), (None, None, None), (2, "", "y"), (3, "long " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = sc.encode_and_decode(docs, MODEL).select("doc_id", "pieces.*").collect()
    assert len(got) == len(rows)
    for (_, text, _), row in zip(rows, got):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text or "", add_bos=True, add_eos=True)
        assert row.decoded == (text or "")
    assert sc.encode_and_decode(docs.limit(0), MODEL).count() == 0
