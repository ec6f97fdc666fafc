import pytest

from stridelake.llm import quality as op
from tests.llm.corpora import frame, odd_rows, prose


def labelled(spark, n=240):
    """Made-up good prose, and bad text that shouts, repeats itself or is full of symbols."""
    rows, labels = odd_rows(), []
    for i in range(n):
        text = prose(i, 60 + i % 90)
        if i % 3 == 0:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), " ".join(text.split()[:2] * 60)][i // 3 % 3]
        rows.append((1000 + i, text))
        labels.append((1000 + i, int(i % 3 > 0)))
    return frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")


def test_accuracy_on_texts_not_learnt_from(spark):
    docs, labels = labelled(spark)
    model = op.train_quality_model(docs, labels.where("doc_id % 2 = 0"))
    scores = {r.doc_id: r.score for r in op.score_quality(docs, model).collect()}
    held = [(scores[r.doc_id] >= 0.5) == (r.quality == 1) for r in labels.where("doc_id % 2 = 1").collect()]
    assert sum(held) / len(held) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_and_columns(spark):
    docs, labels = labelled(spark)
    noisy = labels.unionByName(spark.createDataFrame([(None, 1), (1000, None), (7, 5), (99999, 0)], labels.schema))
    kept = op.drop_low_quality(docs, noisy)
    assert kept.schema == docs.schema
    assert {6, 9} <= {r.doc_id for r in kept.collect()}
    assert op.score_quality(docs, op.train_quality_model(docs, noisy)).count() == docs.count()


@pytest.mark.parametrize("quality, score", [(1, 1.0), (0, 0.0)])
def test_one_class_or_no_labels(spark, quality, score):
    docs, labels = labelled(spark)
    model = op.train_quality_model(docs, labels.where(f"quality = {quality}"))
    assert op.score_quality(docs, model).first().score == pytest.approx(score, abs=1e-6)
    assert op.score_quality(docs, op.train_quality_model(docs, labels.limit(0))).first().score == 0.5
    assert op.score_quality(frame(spark, []), model).count() == 0
