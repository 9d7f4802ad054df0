"""Texts that are long, full of finds or repeated many times. All values are made up for the tests."""

import functools
import random
import re
import time

from cargolens.llm import jaccard, personal_data, secret_scan

DOCS = "doc_id long, text string"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def counts(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            twice = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if counts(kind, m[0])]


def test_certain_spans_equal_the_plain_patterns():
    rnd = random.Random(8)
    parts = ["4111 1111 1111 1111", "1", "23", "0", "255", "256", ".", ".", "@", "a", "b-c", "+", " ", "-", "(", ")", "é", "00007", "%"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 25)))
        assert personal_data.certain_spans(text) == plain_spans(text), text


def number_model():
    texts = [f"In the morning they call +1 (555) 010-{1000 + i} and left the harbour" for i in range(60)]
    return personal_data.train([x for t in texts for x in personal_data.lessons(t)])


def test_long_numbers_are_read_in_time():
    model, start = number_model(), time.perf_counter()
    assert personal_data.find_spans("9" * 5000 + ".1.1.1", model) == ([], [])
    assert personal_data.find_spans("0" * 5000 + "1.1.1.1", model)[0] == [("ip", 0, 5007)]
    for text in ("7" * 1_000_000, "12 " * 20_000, "a@" * 500_000):
        personal_data.find_spans(text, model)
    assert time.perf_counter() - start < 60


def test_numbers_on_one_line_are_found_once():
    text = "call " + " or ".join(f"(555) 010-{1000 + i}" for i in range(400))
    spans = sorted(s[1:] for s in personal_data.find_spans(text, number_model())[1])
    assert len(spans) == 400
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    # A filter this small lets every row through, as a full one does.
    monkeypatch.setattr(jaccard, "bit_filter", functools.partial(jaccard.bit_filter, log2_bits=6))
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(words[::-1])]
    rows = [(i % 3, texts[i % 3]) for i in range(6000)] + [(3 + i, texts[i % 3]) for i in range(3000)]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCS), 3, 90).collect()
    assert len(got) == 9000
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 2 * (i % 3 == 2)) for i in range(3003)}


def test_long_lists_of_hashes(spark, tmp_path):
    rnd = random.Random(2)
    text = "é\n".join(f"{rnd.getrandbits(128):032x}" for _ in range(60_000))
    ledger = f"{tmp_path}/ledger"
    secret_scan.open_ledger(spark, ledger)
    start = time.perf_counter()
    secret_scan.update_ledger(spark.createDataFrame([(1, text)], DOCS), ledger)
    spans = secret_scan.read_ledger(spark, ledger).where("rule = 'hex'").first().spans
    assert [tuple(s) for s in spans] == [m.span() for m in re.finditer("[0-9a-f]{32,}", text)]
    assert time.perf_counter() - start < 60
