import random

from ledgerscore.llm import line_dedup


def distance(a, b):
    """Word edit distance by the full table."""
    a, b = a.split(), b.split()
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def plain_result(rows):
    """Compare each line with all earlier ones."""
    seen, out = [], []
    for key, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            n = len(line.split())
            old = any(line.split() == s.split() or min(n, len(s.split())) >= line_dedup.NEAR_WORDS and distance(line, s) <= 1 for s in seen)
            if n < line_dedup.MIN_WORDS or not old:
                kept.append(line)
            seen.append(line)
        out.append((key, "\n".join(kept)))
    return out


def test_equals_comparing_all_lines(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(30)]
    pool = [draw.choices(vocabulary, k=draw.choice([1, 2, 3, 6, 9, 10, 11, 12, 13, 25])) for _ in range(25)]
    rows = []
    for key in range(40):
        lines = []
        for _ in range(draw.randint(0, 8)):
            line = list(draw.choice(pool))
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                at = draw.randrange(len(line) + 1)
                line[at:at + draw.randint(0, 1)] = draw.choices(vocabulary, k=draw.randint(0, 1))
            lines.append((" " if draw.random() < 0.8 else "  ").join(line))
        rows.append((key, "\n".join(lines)))
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    result = sorted((r.doc_id, r.text) for r in got.collect())
    assert result == plain_result(rows)
    assert sum(len(t) for _, t in result) < 0.8 * sum(len(t) for _, t in rows)


def test_short_lines_go_as_exact_repeats(spark):
    docs = spark.createDataFrame([(1, "yes\nread more\n\nyes"), (2, "read  more\nread\n\n \nno")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert got == [(1, "yes\nread more\n", 1), (2, "read\n\n \nno", 1)]


def test_within_one_word():
    for a, b in [("a b c", "a b c"), ("a b c", "a c"), ("b c", "a b c"), ("a b c", "a x c"), ("a b", "b a"), ("a b c d", "a d"), ("", "x"), ("x y x", "y x y")]:
        assert line_dedup.within_one_word(a, b) == line_dedup.within_one_word(b, a) == (distance(a, b) <= 1)


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(30_000))
    rows = [(1, None, 1), (None, "one two three", 2), (None, None, 3), (5, "one two three\n\nx", 4), (5, "one two three\n\nx", 5), (6, "", 6), (7, long, 7), (8, long + " more", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_removed int")
    got = sorted(((r.doc_id, r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(docs).collect()), key=str)
    want = [(1, None, 0), (None, "", 1), (None, None, 0), (5, "one two three\n\nx", 0), (5, "one two three\n\nx", 0), (6, "", 0), (7, long, 0), (8, "", 1)]
    assert got == sorted(want, key=str)
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b\nc", "x", "y", "z"), (2, "a b\nd", "x", "y", "z")], "doc_id long, text string, _row string, _gone string, _doc string")
    got = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "a b\nc", "x", "y", "z", 0), (2, "d", "x", "y", "z", 1)]


def test_near_lines_share_one_of_three_halves():
    for n in range(line_dedup.NEAR_WORDS, line_dedup.NEAR_WORDS + 8):
        line = [f"w{i}" for i in range(n)]
        for at in range(n):
            others = [line[:at] + line[at + 1:], line[:at] + ["x"] + line[at + 1:], line[:at] + ["x"] + line[at:]]
            keys = line_dedup.HashedLines([" ".join(words) for words in (line, *others)]).half_keys()
            assert keys.shape == (3, 4)
            assert all(set(keys[:, 0]) & set(keys[:, i]) for i in (1, 2, 3))
