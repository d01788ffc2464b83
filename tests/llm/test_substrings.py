import random
import re

from canopy.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Kept words and number removed per row, by looking every window up."""
    owner = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            if doc is not None:
                key = tuple(words[i : i + window])
                owner[key] = min(owner.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and owner[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, " ".join(x for i, x in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(out, key=str)


def actual(spark, rows, **how):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = remove_repeats(df, **how).collect()
    return sorted(
        ((r.doc_id, " ".join(WORD.findall(r.text or "")), r.n_words, r.n_removed) for r in out), key=str
    )


def made_up_rows(seed, n_docs, window):
    """Invented texts that share passages, whole copies and near copies."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(60)]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(window - 2, 3 * window))] for _ in range(6)]
    rows = []
    for i in range(n_docs):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared)[rng.randint(0, 3) :] if rng.random() < 0.5 else rng.choices(vocabulary, k=rng.randint(1, 2 * window))
        rows.append((rng.randint(0, 10**6) if rng.random() < 0.95 else None, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(rows[3][0], rows[3][1]), (rows[4][0], rows[5][1]), (7, None), (8, ""), (9, "   \n ")]
    return rows


def test_equals_lookup_of_every_window(spark):
    rows = made_up_rows(1, 120, 50)
    assert actual(spark, rows) == expected(rows, 50)


def test_small_sketch_loses_nothing(spark):
    rows = made_up_rows(2, 120, 12)
    assert actual(spark, rows, window=12, anchor=4, cells=64) == expected(rows, 12)


def test_untouched_text_keeps_its_layout_and_other_columns(spark):
    df = spark.createDataFrame([(1, "a  b\n\nc ", "x", 5), (2, None, "y", 6)], "doc_id long, text string, version string, n_words int")
    out = {r.doc_id: r for r in remove_repeats(df).collect()}
    assert out[1].text == "a  b\n\nc " and out[1].version == "x" and out[1].n_words == 3
    assert out[2].text is None and out[2].n_words == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).count() == 0
