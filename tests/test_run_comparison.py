import numpy as np
import pytest

from adoptly.functions import run_comparison


def test_kappa_of_known_tables():
    perfect, constant = np.diag([3.0, 4.0, 5.0]), np.zeros((3, 3))
    constant[1, 1] = 9
    off = np.array([[1.0, 1, 0], [0, 2, 0], [0, 0, 1]])
    got = run_comparison.kappas(np.stack([perfect, constant, off]), 3)
    assert got[0] == 1 and np.isnan(got[1]) and got[2] == pytest.approx(0.8)


def made_up_runs():
    """Two runs over listings of many rescuers; the second is right more often."""
    rng = np.random.default_rng(9)
    rows = []
    for r in range(150):
        easy = rng.random()
        for _ in range(rng.integers(1, 12)):
            y = int(rng.integers(0, 5))
            a, b = (y if rng.random() < easy * p else int(rng.integers(0, 5)) for p in (0.5, 0.8))
            rows.append((f"p{len(rows)}", y, a, b, 1, f"r{r}"))
    return rows


def test_interval_matches_drawing_rescuers_with_replacement(spark):
    rows = made_up_runs()
    df = spark.createDataFrame(rows, "PetID string, label int, a int, b int, g int, rescuer string").repartition(5)

    def compare(first, second, table=df):
        return run_comparison.compare_runs(table.withColumnRenamed(first, "prediction"), table.selectExpr("PetID", f"{second} as prediction"), "g", "rescuer").first()

    got, turned = compare("a", "b"), compare("b", "a", df.repartition(2))
    who = np.array([int(r[5][1:]) for r in rows])
    tables = np.zeros((2, 150, 5, 5))
    for run in (0, 1):
        np.add.at(tables[run], (who, [r[1] for r in rows], [r[2 + run] for r in rows]), 1)
    rng, differences = np.random.default_rng(1), []
    for _ in range(3000):
        drawn = rng.integers(0, 150, 150)
        a, b = run_comparison.kappas(tables[:, drawn].sum(axis=1), 5)
        differences.append(b - a)
    low, high = np.percentile(differences, [2.5, 97.5])
    assert abs(got.low - low) < 0.15 * (high - low) and abs(got.high - high) < 0.15 * (high - low)
    assert (turned.difference, turned.low, turned.high) == pytest.approx((-got.difference, -got.high, -got.low))
