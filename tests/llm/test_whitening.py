import numpy as np
import pytest

from encore.llm.whitening import deviations, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string"


def direct(vectors):
    """Coded vectors, distinct ones, and eigenvalues and unit eigenvectors of their covariance, largest first."""
    x = np.floor(256 * np.float32(vectors).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    return x, fit, values[::-1], directions[:, ::-1].T


def test_equals_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    sound = (rng.normal(size=(150, 9)) * np.linspace(1, 2, 9)).tolist()
    rows = [(i, v) for i, v in enumerate(sound)] + [(500, sound[0]), (501, sound[0]), (3, sound[3])]
    odd = [None, [None, *sound[0][1:]], [float("nan"), *sound[0][1:]], [float("-inf"), *sound[0][1:]], []]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows + [(600 + i, v) for i, v in enumerate(odd)]], SCHEMA)
    got = sorted(map(tuple, whiten(table).collect()))
    rows = sorted(rows)
    x, fit, values, directions = direct([v for _, v in rows])
    assert [g[:2] for g in got] == sorted((i, c) for i, _ in rows for c in (1, 2, 3, 4))
    assert {g[2] for g in got} == {len(fit)}
    assert max(g[6] for g in got) < 1e-12
    by_id = dict(zip((i for i, _ in rows), x))
    n, sums = len(fit), fit.sum(axis=0)
    assert all(g[3] == ((n * by_id[g[0]] - sums) ** 2).sum() for g in got)
    for c in range(4):
        mine = [g for g in got if g[1] == c + 1]
        expected = np.array([(by_id[g[0]] - sums / n) @ directions[c] for g in mine]) / np.sqrt(values[c])
        whitened = np.array([g[4] for g in mine])
        assert np.allclose(whitened * np.sign(whitened @ expected), expected, atol=1e-10)
        assert mine[0][5] == pytest.approx(values[c] / values.sum(), rel=1e-12)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        (np.vstack([np.diag([5] * 6 + [1] * 9), -np.diag([5] * 6 + [1] * 9)]), 4),  # six equal variances
        (np.outer(np.arange(9), [1, 2, 3]), 1),  # all on one line
        (np.hstack([np.arange(20)[:, None] ** 2, np.arange(20)[:, None], np.zeros((20, 3), int)]), 2),
        (np.full((5, 3), 7), 0),  # no variation
    ],
)
def test_equal_and_missing_variances(spark, vectors, n_components):
    model = fit_whitening(spark.createDataFrame([(v.tolist(),) for v in vectors], "x array<long>"))
    expected = np.linalg.eigvalsh(np.cov(np.unique(vectors, axis=0).T, bias=True).reshape(vectors.shape[1], -1))[::-1]
    assert np.allclose(model.variances, expected[:n_components]) and len(model.variances) == n_components
    assert model.identity_error < 1e-10


def test_deviations_beyond_64_bits():
    x = np.array([[3, -1], [2**31, 0]])
    assert deviations(x, 5, np.array([1, 1])) == [14**2 + 6**2, None]
    assert deviations(x[:1], 5, np.array([1, 1])) == [232]


def test_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, 1, "x", "y"), (2, [1.0, 2.0], 1, "x", "y")], SCHEMA)).collect() == []
