"""The radix sort against a plain sort, and drawn documents against a calculation by hand."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from churnlens.llm import resampling
from churnlens.llm.radix import radix_rank


@pytest.mark.parametrize("bits", [4, 12])
def test_radix_rank_matches_a_plain_sort(spark, bits):
    rng = np.random.default_rng(bits)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(-5, 5, 400), rng.integers(-(1 << 20), 1 << 20, 400))] + [(None, 1), (9, None), (9, -(1 << 63) + 1), (9, (1 << 63) - 1)]
    ranked = radix_rank(spark.createDataFrame(rows, "a long, b long").repartition(7), [("a", True), ("b", False)], digit_bits=bits)
    got = [tuple(r)[:2] for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    low = -(1 << 63)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, len(rows) + 1))
    assert got == sorted(rows, key=lambda r: (-(low if r[0] is None else r[0]), low if r[1] is None else r[1]))


def test_radix_rank_of_equal_rows_and_none(spark):
    table = spark.createDataFrame([(1,)] * 5, "a long")
    assert sorted(r["rank"] for r in radix_rank(table, [("a", False)]).collect()) == [1, 2, 3, 4, 5]
    assert radix_rank(table.limit(0), [("a", False)]).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents(spark, longest):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(list("abcdefgh"), int(n))) for n in rng.integers(0, 60, 300)] + [None, "", "É É, x", "Z " * 300_000]
    target = ["A b a b c", None, "a a b"]
    docs = [(i if i != 7 else None, t, 1, "s") for i, t in enumerate(texts)] + [(3, texts[3], 1, "s")]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in group for b in features(text)[1]) for group in ([d[1] for d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for i, text, *_ in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        expected.append((n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(found), weight))
    drawn = sorted((e for e in expected if e[0]), key=lambda e: (-e[1], -1 if e[2] is None else e[2]))[: sum(e[0] for e in expected) * 10 // 100]
    rows = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string, weight int, rank string"), spark.createDataFrame([(x,) for x in target], "text string"), longest=longest, buckets=50).collect()
    assert sorted((str(r["doc_id"]), r["n_features"], r["weight"], r["score"]) for r in rows) == sorted((str(e[2]), e[3], e[4], e[1]) for e in expected)
    assert [(r["score"], r["doc_id"]) for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == [(e[1], e[2]) for e in drawn]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
