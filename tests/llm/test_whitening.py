"""Whitening of small made-up vectors, against exact sums in Python and a plain decomposition."""

import math

import numpy as np
import pytest

from shoplake.llm import whitening


@pytest.mark.parametrize("largest", [3, 300, 2 ** 40, 2 ** 63 - 1])
def test_bit_planes_give_exact_products(largest):
    x = np.random.default_rng(1).integers(-largest, largest, (131, 5))
    x[:, 2] = 7
    assert whitening.products(x).tolist() == [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]


def _vectors():
    values = np.random.default_rng(2).normal(0, [0.5, 2, 1, 3, 0.1, 1], (300, 6)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [None] + [0.0] * 5]  # left out
    return values + values[:1] * 200 + odd


def test_whitened_vectors(spark):
    rows = list(enumerate(_vectors()))
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, x string").repartition(5)
    got = {(r["vec_id"], r["component"]): r for r in whitening.whiten(docs).collect()}
    x = {i: [math.floor(256 * v) for v in vector] for i, vector in rows[:500]}
    assert set(got) == {(i, k) for i in x for k in range(1, 5)}

    fit = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.astype(float).T, bias=True))
    for (i, k), row in got.items():
        apart = n * np.array(x[i], object) - sums
        white = (apart / n).astype(float) @ directions[:, -k] / math.sqrt(values[-k])
        assert (row["n"], int(row["deviation"])) == (n, (apart ** 2).sum())
        assert math.isclose(abs(row["whitened"]), abs(white), abs_tol=1e-9)
        assert math.isclose(row["explained"], values[-k] / values.sum(), rel_tol=1e-9) and row["identity_error"] < 1e-9
    spread = np.array([[got[i, k]["whitened"] for k in range(1, 5)] for i in range(300)])  # each distinct vector once
    assert np.allclose(np.cov(spread.T, bias=True), np.eye(4), atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.5, 2.0]], [[1.0, 0.0], [2.0, 0.0]], [[3e38, -3e38], [0.0, 1e38]]])
def test_few_or_flat_vectors(spark, vectors):
    got = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert len(got) == 2 * sum(v is not None for v in vectors)
    assert [r for r in got if r["component"] == 2 and r["whitened"] is not None] == []


def test_vectors_of_the_tables(spark, data_dir):
    found = whitening.whitened_embeddings(spark, f"{data_dir}/odd")
    assert dict(found.dtypes)["deviation"] == "bigint" and found.where("deviation is null or identity_error > 0.0001").count() == 0
