"""Source divergence against a restatement of its definition in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from stridelake.llm import source_divergence as sd
from tests.llm.corpora import SCHEMA, odd_rows, prose

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def restated(rows, least=3, top=200):
    """Every rule of the operator over (lang, source, text) rows, one group at a time."""
    pattern = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in pattern.findall(text or "")]
        documents[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    out = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        in_lang = {s: c for (la, s), c in groups.items() if la == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        def excess(p, q):
            return (p - q) * (p - q) // q

        mine, whole = shares(counts), shares(sum(in_lang.values(), Counter()))
        pairs = [(other, sum(excess(mine[t], theirs[t]) for t in kept))
                 for other, theirs in ((s, shares(c)) for s, c in in_lang.items() if s != source)]
        terms = [(t, excess(mine[t], whole[t])) for t in kept if counts[t] and mine[t] > whole[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda r: (-r[1], r[0].encode()))[:limit]
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def result(docs, **options):
    rows = [tuple(r) for r in sd.source_divergence(docs, **options).select(*COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_the_definition_on_odd_rows(spark):
    texts = [t for _, t in odd_rows()] + ["Straße STRASSE straße ÄÖ äö", "naïve\x00naïve x1y2z" * 3, "a" * 300, "a" * 300,
                                          "a" * 300 + " b", "[zeta]^_`eta{theta}~", *[prose(i % 9, 80) for i in range(60)]]
    rows = [(["en", "de", None, ""][i % 4], ["s1", "s2", None, "ß", "S1"][i % 5], t) for i, t in enumerate(texts)]
    rows += [("fr", "only", "rare words alone"), ("fr", "none", None)]
    docs = spark.createDataFrame([(i, t, la, s, 0, 1, 2, 3) for i, (la, s, t) in enumerate(rows)], SCHEMA)
    assert result(docs) == restated(rows)
    assert result(docs, least=2, top=3) == restated(rows, 2, 3)


def test_partial_counts_and_blocks_add_up(spark, monkeypatch):
    rows = [("en", f"s{i % 7}", prose(i % 11, 60)) for i in range(80)]
    monkeypatch.setattr(sd, "COUNTED_AT_ONCE", 50)
    monkeypatch.setattr(sd, "SHARES_AT_ONCE", 20)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert result(docs) == restated(rows)


def test_empty_table(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == set()


@pytest.mark.parametrize("text,terms", [("Don't", [b"don", b"t"]), ("É1é", ["É".encode(), "é".encode()]), ("", [])])
def test_terms(text, terms):
    assert sd.terms_of(text.encode()) == terms


def test_document_table(spark, sf_medium):
    docs = sd.read_corpus(spark, sf_medium)
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    found = sd.audit_source_divergence(spark, sf_medium)
    assert found.columns == COLUMNS
    assert {tuple(r) for r in found.collect()} == restated(rows)
