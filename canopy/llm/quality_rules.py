"""Quality rules whose cutoffs carry a statistical guarantee for good documents.

Each rule measures one thing about a text, such as the share of repeated words,
and rejects texts at or above a cutoff. Cutoffs aren't set by hand. A labelled
holdout shows how many good documents of a stratum (a language) each cutoff would
lose. A cutoff is *safe* if an exact binomial test rules out, at the chosen
confidence, that it loses more than the rule's share of the allowed loss.

The rules have a fixed order, and a stratum tests as many of them as its number of
labels can ever show to be safe. Only these share the allowed loss, and the allowed
error is divided among them and the strata that test any. Both follow from the
number of labels alone, never from what was measured, so the tests stay exact.
Inside one rule and stratum the cutoffs are tested from the mildest on, up to the
first that fails, which needs no further correction. So all choices hold together,
and the rules' losses add up to ``max_loss`` at most. The strictest safe cutoff is
used. With none, the rule rejects nothing in that stratum. By default a lone
stratum needs 149 labelled good documents for the first rule, and each of five 228.

All of it is Spark SQL: word windows are compared inside each row's own arrays,
and only labelled counts are grouped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.columns import free_name, without

WHITE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
LANGUAGES = ("en", "de", "fr", "es")
OTHER = "other"
MAX_LOSS = 0.02
CONFIDENCE = 0.95
STEPS = 50  # cutoffs lie 1 / STEPS apart
MEASURES = ("symbols", "dup_lines", "repeats", "capitals")  # in the order in which few labels are spent on them
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in a regular expression's character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of ``COUNTS`` and ``base_failed``, for whole texts.

    n_repeat_words counts the words in five-word windows that occur twice or more
    in the text. Texts with fewer than ten words, or with over 20 % of such words,
    fail the base rule. A null text counts as empty. Own columns with the names of
    the results are replaced.
    """
    docs = without(docs, [*COUNTS, "base_failed", *MEASURES])
    words, lines, windows, starts = (free_name(docs, n) for n in ("words", "lines", "windows", "starts"))
    text = F.coalesce(docs[text_col], F.lit(""))
    split = docs.withColumns(
        {
            words: F.array_remove(F.split(text, f"[{WHITE}]+"), ""),
            lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]")),
        }
    )
    n = F.size(words)
    # A window is known by its hash; (hash, place) pairs sort equal windows side by side.
    hashed = split.withColumn(
        windows,
        F.when(n >= 5, F.transform(F.sequence(F.lit(1), n - 4), lambda i: F.xxhash64(F.slice(words, i, 5)))).otherwise(
            F.array().cast("array<long>")
        ),
    )
    w = F.col(windows)
    pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs_col = free_name(docs, "pairs")
    repeated = hashed.withColumn(pairs_col, F.when(F.size(F.array_distinct(w)) < F.size(w), pairs))
    p = F.col(pairs_col)
    same = lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
        F.get(p, k + 1)["h"] == x["h"], F.lit(False)
    )
    found = repeated.withColumn(starts, F.sort_array(F.transform(F.filter(p, same), lambda x: x["i"])))
    s = F.col(starts)
    covered = _sum(F.transform(s, lambda at, k: F.least(F.coalesce(F.get(s, k + 1) - at, F.lit(5)), F.lit(5))))
    counted = found.withColumns(
        {
            "n_words": n.cast("long"),
            "word_chars": (F.length(text) - _count_of(text, WHITE)).cast("long"),
            "n_symbols": _count_of(text, SYMBOLS).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))) / F.greatest(F.size(lines), F.lit(1)),
        }
    ).drop(words, lines, windows, pairs_col, starts)
    return counted.withColumns(
        {
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
            "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "capitals": _count_of(text, r"\p{Lu}") / F.greatest("word_chars", F.lit(1)),
            "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        }
    )


def _chance_of_at_most(k: Column, n: Column, rate: Column | float) -> Column:
    """ln P(X <= k) for X ~ Binomial(n, rate), adding up the exact terms."""
    rate = F.lit(rate)
    first = n * F.log1p(-rate)
    odds = F.log(rate) - F.log1p(-rate)

    def add(sums: Column, i: Column) -> Column:
        term = sums["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(sums["total"], term), F.least(sums["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    return F.when(k == 0, first).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add)["total"])


def _rules_tested(n: Column, strata: Column | int, max_loss: float, confidence: float) -> Column:
    """How many rules ``n`` labels can show to be safe if none of the labelled documents is lost."""
    tested = F.lit(0)
    for rules in range(1, len(MEASURES) + 1):
        error = F.log((1 - confidence) / (rules * F.lit(strata)))
        tested = F.when(n * math.log1p(-max_loss / rules) <= error, rules).otherwise(tested)
    return tested


def _step(measure: str) -> Column:
    return F.floor(F.col(measure) * STEPS)


def stratum(lang_col: str, languages: tuple[str, ...] = LANGUAGES) -> Column:
    """The document's language, or ``other``: a closed set, whatever the data hold."""
    return F.when(F.col(lang_col).isin(*languages), F.col(lang_col)).otherwise(OTHER)


def safe_cutoffs(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    max_loss: float = MAX_LOSS,
    confidence: float = CONFIDENCE,
    languages: tuple[str, ...] = LANGUAGES,
) -> DataFrame:
    """One row per stratum with labelled good documents: its strictest safe step per rule.

    ``texts`` comes from ``measured``; ``labels`` has the id and ``quality``. An id
    labelled both good and bad counts as bad. An id with several rows is one label: each
    rule sees the highest of their measures. A rule without a safe step has null.
    """
    good = labels.groupBy(id_col).agg(F.min("quality").alias("quality")).where("quality = 1").select(id_col)
    held = (
        texts.where("NOT base_failed")
        .join(good, id_col)
        .groupBy(id_col)
        .agg(F.min(stratum(lang_col, languages)).alias("stratum"), *[F.max(_step(m)).alias(f"{m}_step") for m in MEASURES])
    )
    rule = F.explode(F.array(*[F.struct(F.lit(m).alias("rule"), F.col(f"{m}_step").alias("step")) for m in MEASURES]))
    counts = (
        held.select("stratum", rule.alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.count("*").alias("n"))
    )
    # At most strata x rules x STEPS rows from here on.
    alone = _rules_tested(F.col("n"), 1, max_loss, confidence) > 0
    strata = F.size(F.collect_set(F.when(alone, F.col("stratum"))).over(Window.partitionBy(F.lit(0))))
    tries = (
        counts.groupBy("stratum", "rule")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("step", "n")).alias("at"))
        .withColumn("strata", F.greatest(strata, F.lit(1)))
        .withColumn("tested", _rules_tested(F.col("n"), F.col("strata"), max_loss, confidence))
        .where(F.array_position(F.array(*map(F.lit, MEASURES)), F.col("rule")) <= F.col("tested"))
        .select("stratum", "rule", "n", "at", "strata", "tested", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("cut"))
        .withColumn("lost", F.aggregate("at", F.lit(0).cast("long"), lambda t, x: t + F.when(x["step"] >= F.col("cut"), x["n"]).otherwise(0)))
    )
    rate = max_loss / F.col("tested")
    error = (1 - confidence) / (F.col("tested") * F.col("strata"))
    possible = F.col("lost") <= F.col("n") * rate
    safe = F.when(possible, _chance_of_at_most(F.col("lost"), F.col("n"), rate) <= F.log(error)).otherwise(False)
    return (
        tries.withColumn("safe", safe)
        .groupBy("stratum", "rule")
        .agg((F.coalesce(F.max(F.when(~F.col("safe"), F.col("cut"))), F.lit(0)) + 1).alias("cut"))
        .where(F.col("cut") <= STEPS)
        .groupBy("stratum")
        .pivot("rule", list(MEASURES))
        .agg(F.min("cut"))
    )


def judged(texts: DataFrame, cutoffs: DataFrame, lang_col: str = "lang", languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``texts`` with ``kept``: false if the base rule failed or a measure reaches its cutoff.

    An own column named kept is replaced.
    """
    key = free_name(texts, "stratum")
    names = {m: free_name(texts, f"{m}_cut") for m in MEASURES}
    cuts = cutoffs.select(F.col("stratum").alias(key), *[F.col(m).alias(c) for m, c in names.items()])
    joined = texts.join(F.broadcast(cuts), stratum(lang_col, languages) == cuts[key], "left")  # a row per stratum
    rejected = F.lit(False)
    for measure, cut in names.items():
        rejected = rejected | F.coalesce(_step(measure) >= F.col(cut), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected).drop(key, *names.values())
