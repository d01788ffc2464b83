"""Column rules: integer reading, UTF-16 length, bins, flags, labels, hash split."""

from pyspark.sql import functions as F

from canopy.functions import columns as C


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_parse_int_accepts_signed_trimmed_digits(spark):
    for text, want in [("5", 5), (" 5", 5), ("+7", 7), ("-2", -2), ("007", 7), ("2147483647", 2147483647)]:
        assert _one(spark, C.parse_int, text) == want


def test_parse_int_rejects_other_text(spark):
    for text in ["5.0", "x", "", None, "n/a", "2147483648", "1e3", "5\n", "\t5"]:
        assert _one(spark, C.parse_int, text) is None


def test_utf16_length_counts_supplementary_characters_twice(spark):
    assert _one(spark, C.utf16_length, "aé😀") == 4
    assert _one(spark, C.utf16_length, None) == 0
    assert _one(spark, C.utf16_length, "") == 0
    assert _one(spark, C.utf16_length, "<br />&#34;") == 11
    assert _one(spark, C.utf16_length, "😀" * 100) == 200


def test_bins_at_their_cutoffs(spark):
    assert _one(spark, C.bin_star, 2, "x int") == "low"
    assert _one(spark, C.bin_star, 3, "x int") == "high"
    assert _one(spark, C.bin_star, 0, "x int") == "low"
    assert _one(spark, C.bin_star, 7, "x int") == "high"
    assert _one(spark, C.bin_length, 199, "x int") == "short"
    assert _one(spark, C.bin_length, 200, "x int") == "long"


def test_flags_true_only_for_exact_y(spark):
    for text, want in [("Y", True), ("y", False), ("N", False), ("", False), (None, False)]:
        assert _one(spark, C.yn_flag, text) is want


def test_helpful_label(spark):
    assert _one(spark, C.helpful_label, 0, "x int") == "Not Helpful"
    assert _one(spark, C.helpful_label, 1, "x int") == "Helpful"
    assert _one(spark, C.helpful_label, None, "x int") is None


def test_category_key_ignores_case_and_surrounding_space(spark):
    for text in ["Toys", "toys", "Toys ", " TOYS"]:
        assert _one(spark, C.category_key, text) == "toys"


def test_split_cutoff_and_hash_rule(spark):
    import hashlib

    assert C.split_cutoff(0.8) == "cccccccd"
    ids = [f"R{i:05d}" for i in range(300)]
    df = spark.createDataFrame([(i,) for i in ids], "x string")
    got = {r["x"]: r["t"] for r in df.select("x", C.is_train_key("x").alias("t")).collect()}
    for i in ids:
        want = hashlib.md5(f"12345:{i}".encode()).hexdigest()[:8] < "cccccccd"
        assert got[i] == want
