import hashlib
import random
import re
from collections import Counter

from canopy.llm import jobs
from canopy.llm import personal_data as p

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The first four kinds by searching the whole text with each pattern."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(d[::-1])) % 10 == 0

    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def base(text):
    return [s for s in p.spans_of(text, p._anchors()) if s[0] in p.KINDS[:4]]


def test_equals_searching_with_patterns():
    rng = random.Random(4)
    # Made-up fragments, glued together at random.
    parts = ["a@b.c", "@", "x.y+z", ".", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "+1 (555) 123-4567", "+", " ", "-", "é", "0", "12", "..", "()", "b.co", "\n", "+4930 901820"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert base(text) == plain_spans(text), text


def test_equals_patterns_on_documents(spark, odd):
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect():
        assert base(r.text or "") == plain_spans(r.text or "")


def test_masks_all_kinds_and_leaves_the_rest(spark):
    # All of these are made up for the test.
    secret = "9f" * 10
    text = f'é mail me.x@mail.example.org or DE89 3704 0044 0532 0130 00, db://bob:pw1@host.example TOKEN = "{secret}"'
    docs = spark.createDataFrame([(1, text, 7), (2, None, 8), (3, "", 9), (4, "10 of 12 tokens", 9)], "doc_id long, text string, spans int")
    out = {r.doc_id: r for r in p.mask_personal_data(docs).collect()}
    assert out[1].text == 'é mail [EMAIL] or [IBAN], db://[LOGIN] TOKEN = "[SECRET]"'
    assert text[out[1].spans[0].start : out[1].spans[0].end] == "me.x@mail.example.org"
    assert out[2].text is None and out[2].spans == [] and out[3].text == ""
    assert out[4].text == "10 of 12 tokens" and out[4].spans == []


def test_job_counts_and_lists_the_spans(spark, rows_by_id, odd):
    want = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        spans = plain_spans(r.text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        n = Counter(kind for kind, *_ in spans)
        want[r.doc_id] = *(n[k] for k in p.KINDS[:4]), hashlib.sha256(listed.encode()).hexdigest()
    assert rows_by_id(jobs.personal_data(spark, odd).drop("spans")) == want
