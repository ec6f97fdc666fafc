import random

import numpy as np

from stridelake.llm import language_id as op
from tests.llm.corpora import frame, odd_rows

#: Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": "ka ro mi ten sul", "bb": "éa ou çi eau lle", "cc": "sch ung ein ßer ö", "dd": "ción ñ ado ie rra",
             "ee": "wo vik ska jor dt", "ff": "ppo zza gli che no", "gg": "яр до ка мы лу"}


def text(lang, seed, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randint(1, 4))) for _ in range(n))


def corpus(spark, langs, n=60):
    rows = [(i * len(langs) + k, text(lang, i * 100 + k), lang) for i in range(n) for k, lang in enumerate(langs)]
    return spark.createDataFrame([*rows, (None, None, "aa"), (-1, "x", None)], "doc_id long, text string, lang string")


def test_held_out_accuracy_with_few_and_many_languages(spark):
    for langs in (["aa"], ["aa", "bb"], ["aa", "bb", "cc", "dd"], list(SYLLABLES)):
        docs = corpus(spark, langs)
        model = op.train_language_model(docs.where("doc_id % 3 <> 0"))
        assert model.languages == langs
        got = op.identify_languages(docs, model).where("doc_id % 3 = 0").join(docs.select("doc_id", "lang"), "doc_id").collect()
        assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
        assert all(0 <= r.score <= 1 for r in got)


def test_mixed_text_is_ambiguous_and_wrong_bits_are_corrected(spark):
    model = op.train_language_model(corpus(spark, ["aa", "bb", "cc", "dd"]))
    got = op.identify_languages(frame(spark, [(1, text("aa", 1)), (2, text("aa", 1) + " " + text("bb", 2))]), model)
    flags = {r.doc_id: r.score for r in got.collect()}
    assert flags[2] < flags[1]
    bits = model.code[2].copy()
    bits[0] *= -0.3
    fixed = op.LanguageModel(model.languages, model.code, np.vstack([np.zeros((op.FEATURES, len(bits))), bits]))
    assert op.decode(fixed, np.zeros((1, op.FEATURES)))[0][0] == 2


def test_codewords_differ_in_several_bits():
    for n in (3, 6, 40):
        code = op.codewords(n)
        assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= (2 if n == 3 else 3)


def test_odd_rows(spark):
    model = op.train_language_model(corpus(spark, ["aa", "bb"]))
    got = op.identify_languages(frame(spark, odd_rows() + [(77, "123 ... 456")]), model).collect()
    assert len(got) == len(odd_rows()) + 1
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3, 77}
    empty = op.train_language_model(frame(spark, []))
    assert op.identify_languages(frame(spark, [(1, "abc")]), empty).first().lang_pred == "und"
    assert op.identify_languages(frame(spark, []), model).count() == 0


def test_texts_of_signs_have_no_language(spark):
    texts = ["² ½ ①", "１２", "_", "42", "ª", "² a"] + [""] * 3000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = op.LanguageModel(["en"], op.codewords(1), np.zeros((op.FEATURES + 1, 1)))
    found = {r.doc_id: r.lang_pred for r in op.identify_languages(docs, model).collect()}
    assert [i for i in found if found[i] == "en"] == [4, 5] and len(found) == len(texts)
