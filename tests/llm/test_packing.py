import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm import packing as op
from tests.llm.corpora import frame, odd_rows, prose


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 60)))
@settings(max_examples=60, deadline=None)
def test_plan_holds_exactly_the_pieces(histogram):
    plan = op.packing_plan(histogram, 64)
    held = Counter()
    for run, lengths in plan:
        assert run > 0 and sum(lengths) <= 64
        for n in lengths:
            held[n] += run
    assert held == +Counter(histogram)


def test_plan_comes_near_the_lower_bound():
    r = random.Random(1)
    histogram = Counter(min(1024, max(1, int(r.lognormvariate(5.5, 1)))) for _ in range(20_000))
    total = sum(n * c for n, c in histogram.items())
    assert sum(run for run, _ in op.packing_plan(histogram)) < 1.01 * total / 1024 + 1


@pytest.mark.parametrize("blank", [" ", "\n", " \u2003"])
def test_long_runs_of_white_space(blank):
    path = op.tokenizer_file()
    encode = op.encoder(op.load_vocabulary(path))
    for text in ("one" + blank * 1_500_000 + "two", blank * (op.LONG_BLANK // len(blank) - 1) + "x"):
        assert encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizer(spark):
    path = op.tokenizer_file()
    plain = Tokenizer.from_file(path)
    texts = [t or "" for _, t in odd_rows()][:8] + [
        "It's  two   spaces\n\n and\ttabs ", "naïve café ½ ²³ ٣٤ 中文字", "a<|endoftext|>b", "  \xa0x", prose(5, 200)]
    encode = op.encoder(op.load_vocabulary(path))
    for text in texts:
        assert list(encode(text)) == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("keep_ids", [False, True])
def test_sequences_are_gapless_and_give_the_texts_back(spark, keep_ids):
    rows = odd_rows() + [(100 + i, prose(i, 5 + 13 * i)) for i in range(60)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = op.pack_documents(frame(spark, rows), op.tokenizer_file(), keep_ids=keep_ids).collect()
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows if i is not None}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
        if r.doc_id is not None:
            own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
            assert len(own) == r.length and zlib.crc32(own.tobytes()) == r.ids_crc32
            if keep_ids:
                assert r.ids == own.tolist()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    for i, own in ids.items():
        times = sum(1 for k, _ in rows if k == i)
        assert sum(r.length for r in pieces[i]) == times * len(own)
        assert len(pieces[i]) == times * -(-len(own) // 1024)


def test_empty_table(spark):
    assert op.pack_documents(frame(spark, []), op.tokenizer_file()).count() == 0
