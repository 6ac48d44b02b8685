import random

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd).checkpoint()
        assert 0 < result.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == columns
            docs = result
    assert docs.count() < before
    assert result.columns == ["doc_id", "lang", "source", "ids", "n_tokens"] and result.where("n_tokens < 3").count() == 0


def test_one_of_each_group_stays(spark):
    rows = [(i, t, "en", "s", len(t)) for i, t in [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other text stands here"), (None, "other text stands here"), (1, "not at all the same")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = sorted(((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()), key=str)
    assert got == [(1, "a b c d"), (1, "not at all the same"), (None, "other text stands here")]


def test_other_columns_and_one_word_items_do_no_harm(spark, tmp_path):
    """Made-up clean texts with columns named like those of the stages, and a common word as benchmark item."""
    draw = random.Random(12)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(3, 9))) for _ in range(3000)]
    rows = [(i, " ".join(["the", *draw.choices(words, k=120)]), "en", "web", 0, i, f"r{i}", -i, "x", "y") for i in range(60)]
    names = ("m0", "_row", "n_words", "leaks", "lines_removed")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, m0 long, _row string, n_words long, leaks string, lines_removed string")
    spark.createDataFrame([(1, "the"), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert len(found) >= 55
    assert all([r[n] for n in names] == list(rows[i][5:]) for i, r in found.items())


def test_texts_lose_their_repeated_lines_in_one_pass(spark, odd):
    """A filter on the shortened texts must not shorten them a second time, in further Python workers."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    plan = corpus_pipeline.drop_repeated_lines(spark, docs, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("ArrowEvalPython [rest(" in line for line in plan.splitlines()) == 1
