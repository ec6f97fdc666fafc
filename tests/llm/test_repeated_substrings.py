import hashlib
import random

from stridelake.llm import repeated_substrings as op
from tests.llm.corpora import frame, odd_rows, prose


def brute(rows):
    first = {}
    for i, t in rows:
        raw = (t or "").encode()
        if i is not None:
            for p in range(len(raw) - 49):
                first[raw[p:p + 50]] = min(i, first.get(raw[p:p + 50], i))
    out = []
    for i, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        if i is not None:
            for p in range(len(raw) - 49):
                if first[raw[p:p + 50]] < i:
                    gone[p:p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        out.append((i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, parts=5):
    df = op.remove_repeated_strings(frame(spark, rows).repartition(parts))
    return sorted((tuple(r)[:5] for r in df.collect()), key=str)


def test_equals_brute_force_on_odd_rows(spark, monkeypatch):
    rows = [(i, t if t is None else t[:9000]) for i, t in odd_rows()]
    assert found(spark, rows) == brute(rows)
    monkeypatch.setattr(op, "PARTITION_BYTES", 4000)
    assert found(spark, rows) == brute(rows)


def test_shared_passages_at_and_around_the_minimum(spark):
    r = random.Random(4)
    passages = [prose(i, 60)[:n] for i, n in enumerate([48, 49, 50, 51, 52, 70, 120, 300])]
    passages += ["ab" * 60, "a" * 200, "é" * 40, "the same words again and again " * 6]
    rows = []
    for i in range(80):
        chosen = [prose(1000 + i, r.randint(0, 12))]
        for _ in range(r.randint(0, 4)):
            p = r.choice(passages)
            cut = r.randint(0, 10)
            chosen += [p[cut:], prose(r.randint(0, 10**6), r.randint(0, 6))]
        rows.append((r.randint(0, 10**12), "".join(chosen)))
    assert found(spark, rows) == brute(rows)


def test_empty_table(spark):
    assert op.remove_repeated_strings(frame(spark, [])).count() == 0
