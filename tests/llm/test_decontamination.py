from stridelake.llm import decontamination as op
from tests.llm.corpora import frame, odd_rows, prose


def brute(rows, items):
    known = {}
    for k, t in items:
        words = tuple(op.words_of(t or ""))
        if words and k is not None:
            known[words] = min(k, known.get(words, k))
    out = []
    for i, t in rows:
        words = op.words_of(t or "")
        for item, k in known.items():
            w = min(5, len(item))
            have = {tuple(words[j:j + w]) for j in range(len(words) - w + 1)}
            want = {item[j:j + w] for j in range(len(item) - w + 1)}
            if len(want & have) >= 0.8 * len(want):
                out.append((i, k, len(want & have), len(want)))
    return sorted(out, key=str)


def cases():
    items = [(k, prose(100 + k, n)) for k, n in enumerate([3, 5, 8, 20, 40, 90, 200])]
    items += [(50, prose(103, 20).upper() + "!"), (51, None), (52, ""), (None, prose(7, 9)), (53, "...")]
    rows = odd_rows()
    for k, (_, text) in enumerate(items[:7]):
        words = text.split()
        rows.append((200 + k, prose(300 + k, 5000) + " " + text.title().replace(" ", ",\n", 1) + " " + prose(400 + k, 50)))
        for share in (8, 25):  # changed words: fewer or more shingles than the limit allows are lost
            changed = [f"x{j}" if j % share == share - 1 else w for j, w in enumerate(words)]
            rows.append((1000 * share + k, prose(500 + k, 100) + " " + " ".join(changed)))
        rows.append((300 + k, " ".join(words[:len(words) * 17 // 20])))
    rows.append((400, items[4][1]))
    rows.append((401, items[4][1] + " " + items[5][1]))
    return rows, items


def found(spark, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, op.contained_items(frame(spark, rows), benchmark).collect()), key=str)


def test_equals_brute_force(spark):
    rows, items = cases()
    want = brute(rows, items)
    assert len(want) > 15
    assert found(spark, rows, items) == want


def test_blocks_and_small_slices_change_nothing(spark, monkeypatch):
    rows, items = cases()
    monkeypatch.setattr(op, "BLOCK_BYTES", 1500)
    assert found(spark, rows, items) == brute(rows, items)


def test_words_do_not_join_across_texts(spark):
    rows = [(1, "alpha beta gamma"), (2, "delta epsilon"), (3, "alpha beta gamma delta epsilon")]
    assert found(spark, rows, [(9, "alpha beta gamma delta epsilon")]) == [(3, 9, 1, 1)]


def test_stage_keeps_clean_documents(spark):
    rows, items = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = frame(spark, rows)
    kept = op.drop_contaminated(df, benchmark)
    leaked = {r[0] for r in brute(rows, items)}
    assert kept.schema == df.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, _ in rows if i not in leaked)
    assert op.drop_contaminated(frame(spark, []), benchmark).count() == 0
    assert op.drop_contaminated(df, benchmark.limit(0)).count() == len(rows)
