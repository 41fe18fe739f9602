"""Constants for every player, year and club, against least squares with all indicators written out."""

import numpy as np
import pandas as pd
import pytest
from datasets import sf
from marketlens.operators.fixed_effects import products_within_groups, slopes
from marketlens.plans import effects
from marketlens.plans.features import LABEL, MEASURES


def brute_force(t: pd.DataFrame, levels: list[str], measures: list[str], label: str) -> np.ndarray:
    constants = pd.get_dummies(t[levels].astype("string").fillna("none")).to_numpy(float)
    X, y = t[measures].to_numpy(float), t[label].to_numpy(float)
    off = lambda a: a - constants @ np.linalg.lstsq(constants, a, rcond=1e-10)[0]
    X, y = off(X), off(y)
    size = np.abs(X).max(axis=0)
    return np.linalg.lstsq(X / size, y, rcond=1e-10)[0] / size


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_within_player_effects(spark, name):
    t = effects.valued_seasons(spark, sf(name)).toPandas()
    assert not t.duplicated(["player_id", "year"]).any()
    found = {row["term"]: row["coefficient"] for row in effects.within_player_effects(spark, sf(name)).collect()}
    assert list(found) == MEASURES
    want = brute_force(t, ["player_id", "year", "club_id"], MEASURES, LABEL)
    assert np.allclose(list(found.values()), want, rtol=1e-5)


def fit(spark, t: pd.DataFrame, codes: dict[str, int], measures: list[str]) -> np.ndarray:
    return slopes(products_within_groups(spark.createDataFrame(t), "who", codes, measures), sum(codes.values()))


def test_equal_fits_share_the_effect(spark):
    """A measure and its double: the smallest coefficients that add up, (1, 2) / 5 of the effect."""
    rng = np.random.default_rng(0)
    t = pd.DataFrame({"who": np.arange(400) // 4, "at": np.arange(400) % 4, "a": rng.normal(size=400)})
    t["b"], t["constant"] = 2 * t["a"], t["who"]
    t["y"] = 5 * t["a"] + 100 * t["who"] - 7 * t["at"]
    assert np.allclose(fit(spark, t, {"at": 4}, ["a", "b", "constant", "y"]), [1, 2, 0])


def test_many_groups(spark):
    """100,000 constants, and single rows that can't tell anything."""
    rng = np.random.default_rng(1)
    who = np.concatenate([np.repeat(np.arange(100_000), 2), np.arange(100_000, 110_000)])
    t = pd.DataFrame({"who": who, "at": np.arange(len(who)) % 3, "a": rng.normal(size=len(who))})
    t["y"] = 3 * t["a"] + rng.normal(size=110_000)[who] + t["at"]
    assert np.allclose(fit(spark, t, {"at": 3}, ["a", "y"]), [3])
    assert np.allclose(fit(spark, t[200_000:], {"at": 3}, ["a", "y"]), [0])
