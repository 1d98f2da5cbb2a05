"""Corpus operators on small invented documents, with odd rows in every table."""

import base64
import hashlib
import os
import random
import re
import struct

import numpy as np
import pytest

from docflat.llm import shared_passages
from docflat.llm.byte_pairs import RANK_FILE, encode_and_decode
from docflat.llm.line_alignment import patience_matches, remove_common_lines
from docflat.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from docflat.llm.quality_rules import judge_quality, keep_good_documents
from docflat.llm.secret_scan import find_secrets, scan_secrets
from docflat.llm.shared_passages import remove_shared_passages
from docflat.llm.source_mixing import allocate_copies, mix_sources
from docflat.llm.suffix_merge import common_prefix, front_code, front_decode, merge_runs

# "kept", "size" and "n_lines" clash with columns that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, n_lines int"
OPERATORS = [encode_and_decode, remove_common_lines, near_duplicate_classes, keep_one_per_class,
             judge_quality, keep_good_documents, scan_secrets, remove_shared_passages,
             allocate_copies, mix_sources]


def prose(seed, words=80):
    rng = random.Random(seed)
    picked = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]
    return "\n".join(" ".join(picked[i:i + 10]) for i in range(0, words, 10))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, "x", "y", 1) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, prose(1), "a"), (2, prose(1), "b"), (3, None, None), (4, "", "a"), (5, " \n\t ", None),
            (None, prose(2), "a"), (None, None, None), (7, prose(7, 30000), "b"), (7, prose(8), "b"),
            (8, prose(9), None), (8, prose(9), None), (9, "é" * 500 + "\x00 ß", "a")]
    return table(spark, rows).cache()


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_rows_and_empty_table(spark, odd, operator):
    result = operator(odd).collect()
    if operator not in (keep_one_per_class, keep_good_documents, mix_sources):
        assert len(result) == odd.count()
    assert operator(table(spark, [])).collect() == []


def test_near_duplicates_form_one_class(spark):
    words = prose(3, 300).split()
    near = [w if i % 100 else "changed" for i, w in enumerate(words)]
    rows = [(5, " ".join(words), "a"), (2, " ".join(near).upper(), "a"), (9, " ".join(words), "a"),
            (3, prose(4, 300), "a"), (4, None, "a"), (6, None, "a")]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, rows)).collect()}
    assert found == {5: 2, 2: 2, 9: 2, 3: 3, 4: 4, 6: 6}
    assert {r.doc_id for r in keep_one_per_class(table(spark, rows)).collect()} == {2, 3, 4, 6}


def test_near_duplicates_among_texts_of_one_template(spark):
    template = prose(50, 250)
    texts = [f"{template} {prose(60 + i, 50)}" for i in range(60)]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    rows += [(100 + i, f"{texts[i]} {prose(200 + i, 50)}", "a") for i in range(0, 60, 3)]
    # Most texts don't use the template, so its shingles keep their full weight.
    rows += [(1000 + i, prose(1000 + i, 20), "a") for i in range(200)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, rows)).collect()}
    assert found == {i: i - 100 if 100 <= i < 1000 else i for i, _, _ in rows}


def test_near_duplicate_pairs_among_many_texts_of_one_template(spark):
    template = prose(50, 257)
    rows = []
    for i in range(300):
        own = prose(5000 + i, 17)
        rows += [(2 * i + k, f"{template} {own} {prose(6000 + 2 * i + k, 25)}", "a") for k in range(2)]
    # Most texts don't use the template, so its shingles keep their full weight.
    rows += [(10000 + i, prose(10000 + i, 20), "a") for i in range(1500)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, rows)).collect()}
    assert found == {i: i - i % 2 if i < 10000 else i for i, _, _ in rows}


def test_common_lines_leave_the_later_document(spark):
    a, b = prose(5).split("\n"), prose(6).split("\n")
    rows = [(1, "\n".join(a), "a"), (2, "\n".join([b[0], a[2], a[3], "", b[1]]), "a"), (3, b[1], "a")]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_common_lines(table(spark, rows)).collect()}
    assert found == {1: ("\n".join(a), 0), 2: (f"{b[0]}\n\n{b[1]}", 2), 3: ("", 1)}


def test_repeated_moved_and_short_common_lines_leave_too(spark):
    a, b, verse = prose(5).split("\n"), prose(6).split("\n"), prose(7).split()[:9]
    rows = [(1, "\n".join([*a, *verse]), "a"), (2, "\n".join([a[3], b[0], a[2], a[3], a[2], a[2]]), "a"),
            (3, "\n".join([b[1], *verse[2:8], b[2], *verse[:4]]), "a")]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_common_lines(table(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (b[0], 5), 3: ("\n".join([b[1], b[2], *verse[:4]]), 6)}


def test_patience_matches_rise_in_both():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = sorted(patience_matches(a, b))
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_merge_of_front_coded_runs():
    rng = random.Random(2)
    for n in (1, 2, 7):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(30)))
                for _ in range(n)]
        merged = list(merge_runs([front_decode(*front_code(r)) for r in runs]))
        assert [m[1] for m in merged] == sorted(sum(runs, []))
        assert all(m[0] == common_prefix(p[1], m[1]) for p, m in zip(merged, merged[1:]))


def test_texts_hashed_together_keep_their_own_anchors():
    texts = [prose(k, n).encode() for k, n in enumerate([40, 1, 0, 9, 80, 12])] + [b"x" * 49, b"x" * 50, b""]
    together, alone = list(shared_passages.anchors(texts)), [next(shared_passages.anchors([t])) for t in texts]
    assert len(together) == len(texts)
    assert all(np.array_equal(a, b) for x, y in zip(together, alone) for a, b in zip(x, y, strict=True))
    for text, (_, _, first, last) in zip(texts, together):
        starts = [at for lo, hi in zip(first.tolist(), last.tolist()) for at in range(lo, hi + 1)]
        assert starts == list(range(len(text) - 49))


def test_filter_of_shared_anchors_grows_with_their_number():
    assert all(shared_passages.filter_slots(n) >= 8 * n for n in (0, 10**4, 10**6, 3 * 10**7))
    assert shared_passages.filter_slots(10**9) == shared_passages.MAX_SLOTS


@pytest.mark.parametrize("crowd", [shared_passages.CROWD, 3])
def test_shared_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(shared_passages, "CROWD", crowd)
    rng = random.Random(3)
    base = [prose(20 + k, 60) for k in range(4)]
    texts = {}
    for i in range(40):
        cuts = [rng.choice(base) for _ in range(3)]
        texts[i] = "".join(t[rng.randrange(len(t)):][:rng.randrange(40, 200)] for t in cuts)
    texts[40], texts[41], texts[42] = "a" * 120, "a" * 51, "ab" * 30
    first = {}
    for i, text in texts.items():
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    for r in remove_shared_passages(table(spark, [(i, t, "a") for i, t in texts.items()])).collect():
        text, gone = texts[r.doc_id], set()
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < r.doc_id:
                gone |= set(range(p, p + 50))
        assert bytes(r.kept).decode() == "".join(c for p, c in enumerate(text) if p not in gone)
        assert r.n_spans == sum(p - 1 not in gone for p in gone)


def test_quality_statistics_and_outliers(spark):
    rows = [(i, prose(i, 100 + i % 7), "a") for i in range(80)]
    rows += [(100, " ".join(w + "$#&" for w in prose(100, 100).split()), "a"),
             (101, "one two three four " * 30, "a"), (102, "few words", "a")]
    found = {r.doc_id: r for r in judge_quality(table(spark, rows)).collect()}
    assert {i for i, r in found.items() if not r.kept} == {100, 101, 102}
    assert [found[i].base_failed for i in (100, 101, 102)] == [False, True, True]
    assert found[100].n_symbols == 300
    assert found[101].n_repeat_words == found[101].n_words == 120


def test_small_groups_are_judged_by_wider_ones(spark):
    symbols = " ".join(w + "$#&" for w in prose(100, 100).split())
    rows = [(i, prose(i, 100 + i % 7), "en", f"s{i % 20}") for i in range(80)]
    rows += [(100, symbols, "en", "s1"), (101, symbols, "fr", "s1"), (102, prose(102, 100), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = judge_quality(docs.selectExpr("*", "1 as level")).collect()
    assert {r.doc_id for r in found if not r.kept} == {100, 101}
    assert {(r.doc_id, r.lang, r.source) for r in found} == {(i, a, b) for i, _, a, b in rows}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, rng.randrange(1, 90)), rng.choice(["a", "b", "c", None])) for i in range(400)]
    rows += [(1000 + i, "word", "tiny") for i in range(3)]
    result = allocate_copies(table(spark, rows)).collect()
    taken, target, size = {}, {}, {}
    for r in result:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.taken <= 3 * int(r["size"])
    assert target["tiny"] == 9
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["b"] == pytest.approx(2 * target["a"])
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 3 for s in target)
    again = allocate_copies(table(spark, rows[::-1]).repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in result}


def test_byte_pairs_match_the_library(spark):
    import tiktoken

    texts = ["", "it's 'S We'LL  go\n\n x", "a" * 3000, "日本 ९९ x² 😀👩‍👩‍👧", "\x1c\x85  end  ", prose(1)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in encode_and_decode(table(spark, list(zip(range(9), texts, "aaaaaaaaa")))).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_secrets():
    # All credentials here are made up for the test.
    value = hashlib.sha256(b"made up").hexdigest()[:30]
    text = f'x = "Zk93hfQ0pLm2"\nclient_credential = x\nAPI_KEY: abc123x\npassword = "short"\nid AKIA{"A1" * 9} {value}'
    found = [(kind, text[a:b]) for kind, a, b in find_secrets(text)]
    assert found == [("named", "Zk93hfQ0pLm2"), ("assign", "API_KEY: abc123x"),
                     ("access", f"AKIA{'A1' * 9}"), ("hex", value)]
    assert find_secrets("secret:token =abcdefg") == []
    assert not re.search("password", "".join(t for _, t in found))


@pytest.mark.parametrize("form", [
    'db_pwd: str = "{}"', 'const signingKey: string = "{}"', 'let api_secret: &str = "{}"',
    "static DB_PWD: &'static str = \"{}\"", 'db_pwd: Optional[str] = "{}"', 'cfg["db_pwd"] = "{}"',
    "os.environ['DB_PWD'] = '{}'", "<password>{}</password>", '<db:pwd id="1">\n {} </db:pwd>',
    '// old: db_pwd = "{}"', 'db_pwd = f"{}"', "db_pwd = b'{}'", "db_pwd = '''{}'''", 'db_pwd = x if y else "{}"',
    'client_credential = x\nx = "{}"', 'a = "{}"\nb = a\nc = b\ndb_pwd = c', 'db_pwd = (\n  "{}"\n)',
    'db_pwd = os.environ.get("DB", "{}")', 'db_pwd = process.env.DB_PWD || "{}"', "DB_PWD={}", "db_pwd: {}",
    "'pwd' => '{}',", 'connect(user="x", pwd="{}")', 'std::string db_pwd = "{}";'])
def test_secrets_in_many_forms_of_assignment(form):
    # The credential is made up for the test.
    text = form.format("Zk93hfQ0pLm2")
    assert [text[a:b] for kind, a, b in find_secrets(text) if kind == "named"] == ["Zk93hfQ0pLm2"]


def test_joined_secrets_and_harmless_assignments():
    # Made up for the test, too.
    text = 'db_pwd = "Zk93hf" + \\\n "Q0pLm2"'
    assert [text[a:b] for _, a, b in find_secrets(text)] == ['Zk93hf" + \\\n "Q0pLm2']
    for text in ('primary_key = "customer_id_2024"', 'auth_url = "https://idp.example.com/v2/a1"', "pwd = None",
                 'db_pwd = os.environ.get("DB")', "db_pwd = settings.db_pwd_2", 'name: string = "abc123defghi"',
                 'token_type = "bearer12"', "pwd =", "= x", '"""', "pwd = '''x", "pwd = (((", ":" * 1000, "a = b\nb = a"):
        assert find_secrets(text) == []
