"""All addresses and numbers here are made up for the tests."""

import random
import re

from stridelake.llm import pii as op
from tests.llm.corpora import frame, odd_rows, prose

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def fits(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(op.KINDS)
                  for m in re.finditer(PLAIN[kind], text or "") if fits(kind, m[0]))


def card(r):
    start = "4" + "".join(r.choice("0123456789") for _ in range(14))
    return next(start + c for c in "0123456789" if luhn(start + c))


def made_up(seed, n=12):
    r = random.Random(seed)
    parts = []
    for _ in range(n):
        parts += [prose(r.randint(0, 10**6), r.randint(0, 5)), r.choice([
            "a.b+c@mail.example.com", "x@y", "a@b.c_d@e.f", "q@r..s", "é@ex.org.", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1",
            "007.08.9.255", "1.2.3", card(r), " ".join(re.findall("....", card(r))), card(r) + " " + card(r), "4111 1111  1111 1111",
            "+1 (555) 010-9999", "+49-30-1234567", "+12", "++123456789", "+1 2 3", "12-34-56", "9" * 20, "- 5 5 -5"])]
        parts.append(r.choice([" ", "", "\n", ", ", "ñ"]))
    return "".join(parts)


def test_base_spans_equal_plain_regular_expressions(spark):
    rows = odd_rows() + [(1000 + i, made_up(i)) for i in range(300)]
    rows += [(5000, "1" * 50_000), (5001, "1 " * 30_000), (5002, "a@b" + ".c" * 30_000), (5003, "a" * 50_000 + "@"), (5004, "1." * 30_000),
             (5005, "123, " * 100_000)]
    model = op.SpanModel([], [], [])
    got = {r.doc_id: [tuple(s) for s in r.base] for r in op.find_personal_data(frame(spark, rows), model).collect()}
    texts = dict(rows)
    for i in texts:
        if i is not None and i != 5003:
            assert got[i] == brute(texts[i]), texts[i][:300]
    assert got[5003] == []


def test_trees_add_spans_and_leave_clean_text_alone(spark):
    r = random.Random(2)
    rows = [(i, prose(i, 20) + " " + r.choice([card(r), "+1 (555) 010-" + str(1000 + i), "10.0.0." + str(i % 250), str(i), "12-34-56", "v1.2", str(i) * 4])
             + " " + prose(i + 1, 20)) for i in range(900)]
    rows += [(5000, prose(5, 4) + " " + card(r) + " " + card(r) + " " + prose(6, 4)), (5001, prose(4, 500)),
             (5002, prose(7, 4) + " call (555) 010-9999 " + prose(8, 4)), (5003, prose(9, 5) + " name (at) host.example.org " + prose(3, 4))]
    rows += [(6000 + i, f"{prose(i, 9)} {prose(i, 1)}@{prose(i + 5, 1)}.example.org {prose(i + 3, 9)}") for i in range(200)]
    docs = frame(spark, rows + odd_rows())
    model = op.train_span_model(docs)
    assert model.trees
    got = {x.doc_id: x for x in op.find_personal_data(docs, model).collect()}
    assert len(got[5000].base) == 0 and len(got[5000].added) == 2
    texts = dict(rows)
    assert ["(555) 010-9999"] == [texts[5002][a.start:a.end] for a in got[5002].added]
    assert ["name (at) host.example.org"] == [texts[5003][a.start:a.end] for a in got[5003].added]
    assert not got[5001].base and not got[5001].added
    for x in got.values():
        assert all(a.end <= b.start or b.end <= a.start for a in x.added for b in x.base)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert op.find_personal_data(docs, op.train_span_model(docs)).count() == 0


def test_trees_learn_from_every_document(spark, monkeypatch):
    seen, find = [], op.find_candidates
    monkeypatch.setattr(op, "find_candidates", lambda docs, raw=False: seen.append(docs.count()) or find(docs, raw))
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'no numbers' AS text")
    assert not op.train_span_model(docs).trees and seen == [30_000]
