import math
import re
from collections import Counter

from pyspark.sql import functions as F

from canopy.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_counts_equal_plain_python(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("words", F.lit("own"))
    extra = spark.createDataFrame(
        [(-1, "", None), (-2, "a b c d e a b c d e", None), (-3, " \x0b\n\f x#\n x#\r\n|", "xx"), (-4, "é " * 30000, "fr")],
        "doc_id long, text string, lang string",
    )
    out = q.measured(docs.unionByName(extra, allowMissingColumns=True)).collect()
    assert len(out) == docs.count() + 4
    for r in out:
        assert tuple(r[c] for c in q.COUNTS) == plain_counts(r.text), r.doc_id
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 50, 0.05), (20, 4000, 0.01), (7, 7, 0.3)]
    for k, n, rate in cases:
        got = spark.range(1).select(q._chance_of_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), rate)).first()[0]
        want = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert math.isclose(math.exp(got), want, rel_tol=1e-9)


def texts_with(spark, n, share_bad):
    """Invented measures: good documents, of which some reach a high symbol share."""
    df = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(False).alias("base_failed"))
    high = F.col("doc_id") < int(n * share_bad)
    return df.withColumns({m: F.lit(0.0) for m in q.MEASURES} | {"symbols": F.when(high, 0.5).otherwise(0.01)})


def test_cutoffs_keep_the_promised_share(spark):
    texts = texts_with(spark, 5000, 0.1)
    labels = texts.select("doc_id", F.lit(1).alias("quality"))
    cuts = q.safe_cutoffs(texts, labels).first()
    assert cuts["symbols"] == 26  # a cutoff at 0.5 would lose a tenth of the good documents
    assert q.judged(texts, q.safe_cutoffs(texts, labels)).where("NOT kept").count() == 0


def test_few_labels_reject_nothing(spark):
    texts = texts_with(spark, 100, 0)
    cutoffs = q.safe_cutoffs(texts, texts.select("doc_id", F.lit(1).alias("quality")))
    assert cutoffs.count() == 0
    assert q.judged(texts, cutoffs).where("kept").count() == 100


def test_a_few_hundred_labels_suffice_for_the_symbol_rule(spark):
    """Invented measures: 300 good documents in each language, and one full of symbols."""
    texts = texts_with(spark, 1200, 0).withColumn("lang", F.element_at(F.array(*map(F.lit, q.LANGUAGES)), (F.col("doc_id") % 4 + 1).cast("int")))
    labels = texts.select("doc_id", F.lit(1).alias("quality"))
    junk = texts.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "lang": F.lit("es"), "symbols": F.lit(0.1)})
    cutoffs = q.safe_cutoffs(texts, labels)
    assert {r.stratum: (r.symbols, r.dup_lines) for r in cutoffs.collect()} == {lang: (1, None) for lang in q.LANGUAGES}
    assert [r.doc_id for r in q.judged(texts.union(junk), cutoffs).where("NOT kept").collect()] == [-1]
