import os
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from docflat.llm import collocations as co

SCHEMA = "lang string, text string, n string"


def brute_force(docs, min_count, top):
    """Counts of all phrases in dictionaries; exact Python integers."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        held = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i:i + size]] = max(held[p[i:i + size]], a)
        rows = []
        for p, a in phrases.items():
            if 100 * held[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@cache
def invented_texts():
    """Made-up words with phrases that repeat, odd white space and characters, and one long text."""
    rng = np.random.default_rng(5)
    words = ["A", "b", "Éa", "éa", "c\x85d", " ", "x\x00", "zu", "-", "ß", *(f"w{i}" for i in range(40))]
    gaps = np.array([" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "!", " : "])
    texts = []
    for i in range(400):
        picked = np.array(words)[np.minimum(rng.zipf(1.4, rng.integers(0, 60) if i else 30_000), len(words)) - 1]
        spaces = rng.choice(gaps, len(picked), p=[.8, .02, .03, .05, .03, .02, .02, .01, .01, .01])
        text = "".join(w + s for w, s in zip(picked, spaces))
        texts.append(text + " New York City council" * int(rng.integers(0, 3)) + rng.choice(["", "hot dog", "hot dog. dog"]))
    langs = [None, "und", "en", "de", ""]
    return [(langs[i % 5], text, "x") for i, text in enumerate(texts)] + [("en", None, "x"), (None, "", "x"), ("fr", "one", None)]


@pytest.mark.parametrize("chunk_bytes,tile,dense", [(8 << 20, 1024, 1 << 16), (3000, 16, 50)])
def test_equals_brute_force(spark, monkeypatch, chunk_bytes, tile, dense):
    for name, value in (("CHUNK_BYTES", chunk_bytes), ("TILE", tile), ("DENSE_PAIRS", dense)):
        monkeypatch.setattr(co, name, value)
    docs = invented_texts()
    expected = brute_force(docs, 6, 90)
    found = co.collocations(spark.createDataFrame(docs, SCHEMA).repartition(4), min_count=6, top=90)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert co.collocations(spark.createDataFrame([(None, None, None)], SCHEMA)).collect() == []


def test_pairs_are_counted_alike_in_dense_and_sorted_tiles(monkeypatch):
    rng = np.random.default_rng(2)
    first, second = rng.zipf(1.3, 20_000) % 5000, rng.zipf(1.2, 20_000) % 9000
    expected = Counter(zip(first.tolist(), second.tolist()))
    for dense in (10, 1 << 40):
        monkeypatch.setattr(co, "DENSE_PAIRS", dense)
        a, b, n, at = co.count_pairs(first, second)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == expected and len(a) == len(expected)
        assert (a[at] == first).all() and (b[at] == second).all()


def test_documents_of_the_test_tables(spark, data_root):
    for tables in ("sf0.01", "odd"):
        base = os.path.join(data_root, tables)
        docs = spark.read.parquet(f"{base}/documents.parquet").select("lang", "text").collect()
        found = co.document_collocations(spark, base)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == brute_force(docs, 30, 2000)
