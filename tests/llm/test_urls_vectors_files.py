"""URL rules, vector links and token files on small invented tables."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docflat.llm import token_files
from docflat.llm.id_coder import decode_blocks, encode_blocks
from docflat.llm.token_files import (
    TOKENIZER,
    document_token_files,
    joined_crc32,
    read_token_files,
    token_ids,
    write_token_files,
)
from docflat.llm.url_filter import BLOCKED_WORDS, RULES, filter_urls, page_url_verdicts
from docflat.llm.vector_duplicates import vector_links


def test_url_rules(spark):
    cases = {
        "http://A.Com/x": ("a.com", "/x", "com/", "allow"),
        "https://blog.example.com/en/1?q=/fr/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com": ("com", "", None, "allow"),
        "http://x.bad.org#a": ("x.bad.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), (
        "www.example.com", "/en/", "allow")], "host string, path string, verdict string")
    hosts = spark.createDataFrame([("bad.org",)], "host string")
    urls = [(u, 1) for u in [*cases, *cases]]
    pages = spark.createDataFrame(urls, "url string, rule int")
    found = filter_urls(pages, rules, hosts).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert filter_urls(pages.limit(0), rules, hosts).collect() == []
    assert filter_urls(pages, rules.limit(0), hosts.limit(0)).where("verdict = 'block'").count() == 0


def expected_verdict(url):
    """Brute force: host, path, rule and verdict of one url."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], max(fits)[3]
    return host, path, None, "block" if set(re.split("[^a-z]+", host)) & set(BLOCKED_WORDS) else "allow"


def test_every_page_gets_the_verdict_of_its_url(spark, data_root, scratch):
    # Invented urls: very long ones, ties between rules, odd schemes and hosts that only look blocked.
    urls = ["http://free-bets.example.org/" + "x" * 100_000, "http://" + "a." * 5000 + "com/", "http://alphabet.org", "http://casino7.org?/",
            "://bet.org/es/", "http://x.net/es/", "http://net/fr/", "http://NET/fr", "http://a://casino.org/", "", None, "http://", "http://\n/en/"]
    os.makedirs(f"{scratch}/own")
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/own/pages.parquet")
    for base in (f"{scratch}/own", os.path.join(data_root, "odd"), os.path.join(data_root, "sf0.1")):
        url = dict(map(tuple, spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect()))
        found = page_url_verdicts(spark, base).collect()
        assert len(found) >= len(url)
        for r in found:
            assert (r.host, r.path, r.rule, r.verdict) == expected_verdict(url[r.page_id]), url[r.page_id]


def test_repeated_vectors_count_once_each(spark):
    rows = [(1, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 1), (3, [1.0, 0.5], 1), (4, [1.0, 0.51], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = vector_links(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 4, 1) for i in (1, 1, 2, 3, 4)]
    assert vector_links(spark.createDataFrame([], schema)).collect() == []


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 8))
    rows = [(i, (base[i % 20] + rng.normal(size=8) * 0.08).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, [0.0] * 8, 0), (202, None, 0), (203, rows[0][1], None),
             (204, [float("nan")] * 8, 0), (205, [1.0, 2.0], 0), (206, [2.0, 4.0], 0), (207, [], 1)]
    found = {r.vec_id: r for r in vector_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float))
            for i, v, label in rows if v and label is not None and 0 < np.abs(v).sum() < 1e9}
    label = {i: x for i, _, x in rows}
    links = {i: {j for j in unit if j != i and label[i] == label[j] and len(unit[i]) == len(unit[j])
                 and unit[i] @ unit[j] >= 0.98} for i in unit}
    for i, _, _ in rows:
        reach, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (
            len(links.get(i, ())), min(reach), min(reach) == i)


def test_vectors_of_many_cells_lose_no_link(spark):
    # Invented vectors in few dimensions, so that many links cross the borders of several cells.
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 4)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(6000, vectors[0].tolist(), 1)]
    found = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.99).collect()
    unit = np.vstack([vectors, vectors[:1]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.99).sum(axis=1) - 1
    assert links.sum() > 10_000
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.tolist()))


@pytest.mark.parametrize("top", [2, 300, 65536])
def test_coded_blocks_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, (3, 5000)).astype(np.uint16)
    assert (decode_blocks(encode_blocks(ids), 5000) == ids).all()


def test_token_files_round_trip(spark, scratch):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice(["Alpha", "beta,", "it's", "№7"]) for _ in range(rng.randrange(9)))
             for i in range(50)} | {50: None, 51: "", 52: "long text " * 20000}
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    write_token_files(docs, f"{scratch}/ids", file)
    found = {}
    for r in read_token_files(spark, f"{scratch}/ids").orderBy("part", "row", "block").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    assert list(found) == sorted(texts)
    library = Tokenizer.from_file(file)
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == np.array(ids, "<u4").tobytes()


def test_words_are_encoded_once_and_as_in_their_text(monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = Tokenizer.from_file(file)
    library.encode_special_tokens = True
    # Made-up texts of characters that lower-casing, accents or the split pattern treat in their own way.
    parts = ["a", "B", "H", "s", "RE", "É", "e", "\u0301", "\u0331", "\u0338", "=", "×", "÷", "ß", "İ", "'", "'s", "’", ".", ",", "7",
             "42", "²", "\xa0", "\x85", "\t", "\r", "\n", " ", " ", "\x00", "Σ", "字", "😀", "<|endoftext|>", "|"]
    rng = random.Random(3)
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(20_000)]
    for text, ids in zip(texts, token_ids(pa.array(texts), file), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text or "", add_special_tokens=False).ids, text

    monkeypatch.setattr(token_files, "MAX_CACHED", 1 << 40)
    token_files._load.cache_clear()
    token_ids(pa.array(["Zebra zebra, (ZEBRA) zebra.\n\"zebra\" été. (été)"]), file)
    assert {word for word in token_files._load(file).known if word[-1:].isalpha() or len(word) > 2} == {b"zebra", "été".encode()}


def test_documents_are_described_from_their_files(spark, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    # Invented texts: null, empty, repeated rows, a null id, special tokens as text and a long one.
    texts = [(5, "Hello world"), (2, None), (9, ""), (2, "a\n\nb"), (7, "<|endoftext|> é"), (7, "<|endoftext|> é"), (None, "x"),
             (1, " ".join(f"w{i % 997}" for i in range(60_000)))]
    expected, start = [], 0
    for doc, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for name, rows in (("some", texts), ("none", [])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/{name}/documents.parquet")
    found = document_token_files(spark, f"{scratch}/some").orderBy("start").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(expected, key=str)
    assert [r.doc_id for r in found] == [None, 1, 2, 2, 5, 7, 7, 9]
    for r in found:
        assert r.start == start
        start += r.n_tokens
    assert document_token_files(spark, f"{scratch}/none").collect() == []


def test_joined_checksums():
    a, b = b"first" * 9, b"second" * 1000
    assert joined_crc32(zlib.crc32(a), zlib.crc32(b), len(b)) == zlib.crc32(a + b)
