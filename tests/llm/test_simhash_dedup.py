import random
import re

import numpy as np
import xxhash

from stridelake.llm import simhash_dedup as op
from stridelake.llm.components import connected_components
from tests.llm.corpora import frame, odd_rows, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def components(nodes, near):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_fingerprints_and_components_equal_brute_force(spark):
    base = prose(1, 300).split()
    rows = [r for r in odd_rows() if r[0] is not None]
    for i in range(60):  # copies with a few words changed, some of them chained
        words = list(base)
        for j in range(i % 7):
            words[(i * 31 + j * 17) % 300] = f"w{i}"
        rows.append((100 + i, " ".join(words)))
    prints = {}
    for i, t in rows:
        prints.setdefault(plain_fingerprint(t), []).append(i)
    roots = components(list(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    lowest = {}
    for p, r in roots.items():
        lowest[r] = min([lowest.get(r, 10**9), *prints[p]])
    got = op.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.print % 2**64, r.component_id) for r in got) == sorted(
        (i, plain_fingerprint(t), lowest[roots[plain_fingerprint(t)]]) for i, t in rows)


def test_bit_sliced_pairs_equal_all_pairs():
    r = random.Random(5)
    seeds = [r.getrandbits(64) for _ in range(40)]
    prints = np.array([s ^ sum(1 << r.randrange(64) for _ in range(r.randint(0, 3))) & (2**64 - 1)
                       for s in seeds for _ in range(12)], dtype=np.uint64)
    groups = np.repeat([0, 1, 2, 3], [200, 150, 100, 30])
    got = {(int(a), int(b)) for x, y in op.close_pairs(prints, groups, list(range(64))) for a, b in zip(x, y)}
    want = {(i, j) for i in range(480) for j in range(i + 1, 480) if groups[i] == groups[j]
            and (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}
    assert got == want and want


def test_large_groups_are_tiled_without_losing_links(spark, monkeypatch):
    r = random.Random(3)
    base = r.getrandbits(62)
    prints = sorted({base ^ (1 << r.randrange(32)) ^ (1 << r.randrange(32)) for _ in range(300)})
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    for size in (4096, 16):
        monkeypatch.setattr(op, "PART_ROWS", size)
        got = {x.node: x.component for x in connected_components(op.near_links(df)).collect()}
        assert {p: got.get(p, p) for p in prints} == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_stage_keeps_one_of_each_group_and_all_columns(spark):
    df = frame(spark, odd_rows())
    kept = op.drop_near_duplicates(df)
    assert kept.schema == df.schema
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 4, 6, 9, 11, 13} <= set(ids) and not {2, 3, 7, 8, 10} & set(ids)
    assert op.drop_near_duplicates(frame(spark, [])).count() == 0
