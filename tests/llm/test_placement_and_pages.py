from collections import Counter

import numpy as np
import pytest

from ledgerscore.llm import html_extraction, language_id, sharding, token_files


def test_lookup_table_is_balanced_and_stable():
    names = [f"s{i}" for i in range(50)]
    table = sharding.lookup_table(names)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.lookup_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 49)
    assert moved < 0.1 * len(table)
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(bad)


def test_placement_of_odd_keys(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string")
    got = sharding.place_on_shards(rows, ["a", "b"]).collect()
    assert len(got) == 3 and all(r.shard in "ab" for r in got)
    assert len({r.shard for r in got if r.doc_id == 1}) == 1
    assert sharding.place_on_shards(rows.limit(0), ["a"]).count() == 0


# A page made up for this test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Our site</p></header>
<nav><ul><li><a href="/">Home</a><li><a href='/b>c'>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Fish &amp; chips</h1></header><p>First   <b>bold</b>\n part.<p>Second.</p><div class="ad">Buy now</div>
<section id="comments"><p>{long}</p></section></article><aside><p>{long}</p></aside><form><p>Sign in</p></form>
<footer>&copy; us</footer><script>var x = "<p>no</p>";""".replace("{long}", "reader words " * 40)


def test_main_text():
    assert html_extraction.main_text(PAGE) == "Fish & chips\nFirst bold part.\nSecond."
    assert html_extraction.main_text(None) == html_extraction.main_text("") == html_extraction.main_text("<p>") == ""
    plain = "<body><div><a href=/>Home</a></div><div>{0}</div><div>{0}</div><div><a href=/x>More</a></div>".format("many words of text " * 12)
    assert html_extraction.main_text(plain).count("\n") == 1


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (2, None, None), (3, "<a href='" * 50_000, "")], "page_id long, html string, text string")
    got = [r.text for r in html_extraction.extract_main_text(pages).collect()]
    assert got[0] == got[1] and got[0].startswith("Fish") and got[2] == ""


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = docs.where("doc_id % 4 = 0")
    model = language_id.fit_language_model(docs.where("doc_id % 4 != 0"), rows_per_language=100)
    wrong = language_id.predict_language(held_out, model).where("lang is not null and lang != language.lang").count()
    assert wrong <= 0.02 * held_out.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("и" * 200,), ("the and of the " * 30_000,)], "text string")
    got = [r.language for r in language_id.predict_language(odd, model).collect()]
    assert [g.lang for g in got[:3]] == ["und"] * 3 and got[3].rejected and got[4].lang == "en"
    with pytest.raises(ValueError):
        language_id.fit_language_model(docs.limit(0))


@pytest.mark.parametrize("block", [1, 2, 3, 7, 1000])
def test_document_lengths(spark, tmp_path, block):
    end = 9
    files = {"a.bin": [1, 2, 9, 9, 3, 9], "b.bin": [1] * 20 + [9, 4, 4], "c.bin": [], "d.bin": [9], "e.bin": [5, 5, 5]}
    want = []
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
        docs = "".join(map(str, ids)).split(str(end))
        docs = docs[:-1] if not docs[-1] else docs
        want += [(name, i, len(d)) for i, d in enumerate(docs)]
    got = token_files.document_lengths(spark.read.format("binaryFile").load(str(tmp_path)), end, block_tokens=block)
    assert sorted((r.path.rsplit("/", 1)[1], r.ordinal, r.n_tokens) for r in got.collect()) == sorted(want)


def test_names_of_articles_do_not_rule_them_out():
    """Made-up pages: class names that speak of the page around the article, and plain blocks up to the page's end."""
    words = " ".join(["word"] * 65)
    for opening in ('<main class="has-sidebar">', '<article class="post comments-open">'):
        assert html_extraction.main_text(f"<body>{opening}<p>{words}</p>") == words
    assert html_extraction.main_text("<body>" + f"<div>{words}</div>" * 5) == "\n".join([words] * 5)


def test_the_tree_weighs_links_and_word_counts():
    words = " ".join(["word"] * 30)
    assert html_extraction.main_text(f"<div>{words}</div>" * 3) == "\n".join([words] * 3)
    assert html_extraction.main_text(f"<div><a>{words}</a></div>" * 3) == ""
    assert html_extraction.main_text("<div>two words</div>" * 3) == ""


def test_texts_without_letters_have_no_language():
    model = language_id.LanguageModel(np.ones(language_id.DIMENSIONS), np.ones((1, language_id.DIMENSIONS)), ["en"], np.zeros(1))
    assert model.predict([None, "", "½ ² 12 !", "½ a", "中"])["lang"].tolist() == ["und", "und", "und", "en", "en"]
