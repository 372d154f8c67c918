"""Phrase mining against plain counting."""

import re
from collections import Counter, defaultdict

import pytest

from kpiwatch.llm import phrases
from kpiwatch.llm.phrases import collocations
from tests.conftest import sf_dir


def plain_collocations(rows, longest=3, least=10, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p))
                   for i in range(len(p) - n + 1) if 100 * a >= 50 * count[p[i:i + n]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((10 ** 6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_plain_counting(spark, folder):
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet")
    expected = plain_collocations(docs.select("lang", "text").collect())
    assert expected and sorted(map(tuple, collocations(docs).collect())) == expected


@pytest.mark.parametrize("longest, least, top", [(4, 2, 9), (2, 1, 50), (3, 3, 2000)])
def test_odd_texts_in_small_parts(spark, monkeypatch, longest, least, top):
    # Made up for the test: separators of all kinds, one language named like the null one.
    texts = ["New York City. new york\tcity, New York!", "a a a a a a", None, "", " . ;", "\x0bab\x0c ab ab",
             "É é x\xa0y É é", "new york city " * 40, "x " * 300 + ".\n" + "y z " * 200]
    rows = [(lang, t, i) for i, t in enumerate(texts) for lang in ("en", None, "und", "")]
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 64)
    monkeypatch.setattr(phrases, "COUNTED_AT_ONCE", 16)
    docs = spark.createDataFrame(rows, "lang string, text string, score int")
    got = collocations(docs, longest, least, top=top).collect()
    assert sorted(map(tuple, got)) == plain_collocations([r[:2] for r in rows], longest, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
