"""Entropy, modes and both gain formulas against hand-computed values."""

import pytest

from canopy.operators import stats
from canopy.operators.features import ATTRIBUTES, FEATURES, TARGET

from fixtures import sample_features


def _gains(spark, rows):
    df = spark.createDataFrame(rows, "a string, t string")
    combos = stats.combo_counts(df, ["a", "t"])
    g = stats.gains_of(stats.cell_counts(combos, ["a"], "t"), "t").first()
    return g["label_entropy"], g["gain_joint"], g["gain_shannon"]


@pytest.mark.parametrize(
    "rows, h, joint, shannon",
    [
        ([("a", "x")] * 2 + [("b", "y")] * 2, 1.0, 0.5, 1.0),
        ([("a", "x")] * 3 + [("a", "y")] + [("b", "x")] * 3 + [("b", "y")], 0.811278, -0.094361, 0.0),
        ([(a, t) for a in "abcd" for t in "xy"], 1.0, 0.25, 0.0),
        ([("a", "x")] * 3 + [("a", "y")], 0.811278, 0.0, 0.0),
    ],
)
def test_small_gain_cases(spark, rows, h, joint, shannon):
    got = _gains(spark, rows)
    assert got == pytest.approx((h, joint, shannon), abs=1e-6)


def test_sample_entropies_modes_and_gains(spark):
    f = sample_features(spark)
    combos = stats.combo_counts(f, ATTRIBUTES)
    vals = stats.value_counts_of(combos, ATTRIBUTES)
    ent = {r["attribute"]: r["entropy"] for r in stats.entropy_of(vals).collect()}
    assert ent == pytest.approx(
        {"star_rating": 0.591673, "review_length": 0.863121, "vine": 0.143726,
         "verified_purchase": 0.536360, "helpful_vote": 0.803091}, abs=1e-6)
    modes = {r["attribute"]: (r["mode"], r["n_rows"]) for r in stats.mode_of(vals).collect()}
    assert modes == {"star_rating": ("high", 42), "review_length": ("short", 35), "vine": ("false", 48),
                     "verified_purchase": ("true", 43), "helpful_vote": ("Not Helpful", 37)}
    g = {r["attribute"]: (r["gain_joint"], r["gain_shannon"])
         for r in stats.gains_of(stats.cell_counts(combos, FEATURES, TARGET), TARGET).collect()}
    want = {"star_rating": (0.011578, 0.019834), "review_length": (-0.037204, 0.018775),
            "vine": (-0.006296, 0.008370), "verified_purchase": (0.027565, 0.031125)}
    for a, (j, s) in want.items():
        assert g[a] == pytest.approx((j, s), abs=1e-6)


def test_mode_ties_take_the_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "v string")
    vals = stats.value_counts_of(stats.combo_counts(df, ["v"]), ["v"])
    assert stats.mode_of(vals).first()["mode"] == "a"
