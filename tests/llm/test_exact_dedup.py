import hashlib
import re

from stridelake.llm import exact_dedup as op
from tests.llm.corpora import frame, odd_rows, prose


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    out = []
    for i, t in rows:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
        ids = groups[text]
        keep = min((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex())
                   for r in op.exact_duplicates(df).collect()), key=str)


def test_equals_brute_force_on_odd_rows(spark):
    rows = odd_rows()
    assert found(frame(spark, rows)) == expected(rows)


def test_frequent_digests_and_the_rest_agree(spark, monkeypatch):
    monkeypatch.setattr(op, "COUNTERS", 4)
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 40}") for i in range(600)]
    df = frame(spark, rows).repartition(7)
    digests = df.select("doc_id", op.text_digest(df["text"]).alias("digest"))
    hot = op.frequent_digests(digests).collect()
    assert [(r.keep_id, r.group_size) for r in hot] == [(0, 200)]
    assert found(df) == expected(rows)


def test_empty_table(spark):
    assert op.exact_duplicates(frame(spark, [])).count() == 0
    assert op.drop_exact_duplicates(frame(spark, [])).count() == 0


def test_one_row_of_each_text_stays_with_all_columns(spark):
    rows = odd_rows()
    df = frame(spark, rows)
    kept = op.drop_exact_duplicates(df)
    assert kept.schema == df.schema
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept.collect()]
    assert sorted(texts) == sorted({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows})


def test_repeated_row_is_kept_once(spark):
    text = prose(9, 12)
    kept = op.drop_exact_duplicates(frame(spark, [(5, text), (5, text), (6, text), (5, "other")]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(5, text), (5, "other")])
