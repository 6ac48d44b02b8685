import math
import random

import numpy as np
import pytest

from ledgerscore.llm import whitening


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


def test_counts_equal_the_eigenvalues_below_a_shift():
    draw = np.random.default_rng(1)
    for n in (1, 2, 7, 40):
        matrix = draw.standard_normal((n, n))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in [*(values[1:] + values[:-1]) / 2, values[0] - 1, values[-1] + 1, 0.0]:
            assert whitening.count_below(matrix, shift) == (values < shift).sum()
    assert whitening.count_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1, 0.5], [4, 4, 4, 2, 2, 1], [5, 5 - 1e-9, 3, 2, 1, 0], [1e6, 1, 1e-3, 1e-4, 0, 0], [3, 0, 0, 0, 0, 0], [0] * 6, [2] * 6,
])
def test_leading_eigenpairs(values):
    matrix = symmetric(values)
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    want = [v for v in sorted(values, reverse=True)[:4] if v > 0]
    assert found == pytest.approx(want, rel=1e-9, abs=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values))


def test_table_with_odd_rows(spark):
    draw = random.Random(5)
    good = [(i, [draw.gauss(0, 1 + d) for d in range(5)], "x") for i in range(300)]
    good += [good[7], (None, good[8][1], "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 0.0, 0.0, 0.0], "x"), (903, [math.nan] * 5, "x"), (904, [math.inf] * 5, "x"), (905, [1.0, 2.0], "x")]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, whitened string")
    rows = whitening.whiten(table, k=3).collect()

    steps = np.floor(1024 * np.array([g[1] for g in good], np.float32).astype(float)).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(rows) == 3 * len(good)
    by_key = {(r.vec_id, r.component): r for r in rows}
    for number in (1, 2, 3):
        value, vector = values[-number], vectors[:, -number]
        want = (steps - steps.mean(axis=0)) @ vector / np.sqrt(value)
        sign = np.sign(want[0] * by_key[0, number].whitened)
        for (key, _, _), w, x in zip(good, want, steps):
            row = by_key[key, number]
            assert row.whitened == pytest.approx(sign * w, abs=1e-7)
            assert int(row.deviation) == sum((len(good) * int(a) - int(s)) ** 2 for a, s in zip(x, steps.sum(axis=0)))
            assert (row.n, row.explained) == (len(good), pytest.approx(value / values.sum(), rel=1e-9))
    assert rows[0].identity_error < 1e-9


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0


def test_deviations_beyond_64_bits_stay_exact(spark):
    table = spark.createDataFrame([(1, [3e12, 0.0]), (2, [-3e12, 1.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(table, k=1).collect()}
    assert found[1] == (3 * 3072 * 10**12) ** 2 + 1024**2
