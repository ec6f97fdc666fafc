"""Small corpora made up for the tests, with odd rows and clashing column names."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, print int, length int"


def frame(spark, rows):
    """A documents table of (doc_id, text) rows with extra columns that operators use inside."""
    full = [(i, t, "en", "made-up", None if t is None else len(t), 1, 2, 3) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, n: int) -> str:
    """``n`` random words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 8))) for _ in range(n))


def odd_rows():
    """Nulls, empty and blank texts, repeated rows, copies and one very long text."""
    long = prose(1, 30_000)
    near = prose(2, 400)
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "two words"), (6, prose(3, 50)),
            (7, prose(3, 50)), (7, prose(3, 50)), (8, prose(3, 50).replace(" ", "\n\t")), (9, long), (10, long),
            (11, near), (12, near + " more"), (None, prose(4, 20)), (None, prose(3, 50)), (13, "ÄÖÜ 中文 \U0001f600")]
