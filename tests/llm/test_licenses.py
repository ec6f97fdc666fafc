from stridelake.llm import licenses as op
from tests.llm.corpora import frame, odd_rows, prose


def test_alignment_is_a_rising_match_of_equal_words():
    text = "x a b c the d y e f the g".split()
    template = "a b the c d e the f g".split()
    pairs = op.patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert len(pairs) >= 7


def test_each_notice_is_found_inside_long_text(spark):
    rows, want = [], set()
    for i, (license_id, notices) in enumerate(op.NOTICES.items()):
        for k, notice in enumerate(notices):
            doc_id = 100 * i + k
            text = prose(doc_id, 3000) + "\n" + notice.upper().replace(", ", ",\n") + "\n" + prose(doc_id + 1, 40)
            rows.append((doc_id, text))
            want.add((doc_id, license_id))
    found = op.find_notices(frame(spark, rows)).collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(found) == len(want)
    for r in found:
        part = dict(rows)[r.doc_id][r.start:r.end]
        assert r.coverage == 1.0 and part == part.upper()


def test_changed_repeated_and_missing_notices():
    templates = [op.Template(k, n) for k, all_of in op.NOTICES.items() for n in all_of]
    notice = op.NOTICES["BSD"][0]
    words = notice.split()
    words[4] = "whatever"
    twice = " ".join(words) + " and once more " + notice
    assert [n[0] for n in op.license_notices(twice, templates)] == ["BSD", "BSD"]
    assert op.license_notices(" ".join(words[:12]), templates) == []
    assert [n[0] for n in op.license_notices("Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.", templates)] == [
        "CC-BY-NC-4.0", "CC-BY-4.0"]


def test_kindred_licenses_keep_their_own_names(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = [(gnu.format("General Public License", "2"), "GPL-2.0"), (gnu.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
             (gnu.format("Affero General Public License", "3"), "AGPL-3.0"), (gnu.format("General Public License", "3"), "GPL-3.0"),
             ("Licensed under the BSD License", "BSD"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
             ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Released under the ISC License.", "ISC"),
             ("Licensed under CC BY 9.0.", None), ("Licensed under the Foo License.", None),
             (gnu.format("General Public License", "7"), None)]
    found = op.find_notices(frame(spark, [(i, prose(i, 50) + " " + text) for i, (text, _) in enumerate(cases)])).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, want) for i, (_, want) in enumerate(cases) if want}
    assert len(found) == sum(want is not None for _, want in cases)


def test_whole_license_texts_are_one_notice_each(spark):
    texts = op.full_texts()
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0", "MIT", "ISC", "CC0-1.0", "Unlicense"} <= set(texts)
    rows = []
    for i, text in enumerate(t for some in texts.values() for t in some):
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        rows.append((i, prose(i, 300) + "\n" + " ".join(words) + "\n" + prose(i + 1, 300)))
    found = op.find_notices(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))
    assert all(r.coverage > 0.95 for r in found)


def test_odd_rows_have_no_notice(spark):
    assert op.find_notices(frame(spark, odd_rows())).count() == 0
    assert op.find_notices(frame(spark, [])).count() == 0
