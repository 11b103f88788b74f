"""Corpus operators against brute force, round trips and held-out rows, on small tables built here."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edpulse.llm import (bpe_codec, language_id, packing, quality_classifier, quality_rules, secret_scan, simhash_dedup,
                         substring_dedup, topk_search, url_reputation)

SCHEMA = "doc_id bigint, text string, row_key string, n_words int"  # the last two clash with names used inside


def prose(seed, words):
    """Made-up sentences of made-up words."""
    r = random.Random(seed)
    out = ["".join(r.choice(["th", "er", "on", "an", "re", "st"]) for _ in range(r.randint(1, 5))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(out))


ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "Ünïcode ſ İ Σας 你好 👍🏽 a\u0301 x\u00a0y\x1cz"), (5, "one"), (5, "one"),
       (6, "<|endoftext|> it's 12²  \n\n  don't<|startoftext|>!!"), (7, "same " * 300), (None, "a null id"), (8, prose(0, 9000))]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "k", 0) for i, t in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage = prose("p", 60)
    rows = [(i, f"{prose(i, 40)}.\n{passage}\n{prose(i + 100, 40)}") for i in range(1, 9)] + [(20, prose(20, 80)), (20, prose(20, 80))]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], SCHEMA).repartition(4)
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, removed_col="gone").collect()}
    assert passage in out[1].text and out[1].gone == 0
    assert all(out[i].gone == 60 and prose(i, 40) in out[i].text and prose(i + 100, 40) in out[i].text for i in range(2, 9))
    assert out[20].text == prose(20, 80)


@pytest.mark.parametrize("marks", [".", ""])
def test_passages_in_the_middle_of_sentences_are_found(spark, marks):
    def say(seed, words):
        return prose(seed, words).replace(".", marks)
    rows = [(i, f"{say(i, 30 + i)} {say(f'p{i // 2}', 60)} {say(i + 100, 40)}", "k", 0) for i in range(40)]
    out = {r.doc_id: r.gone for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), removed_col="gone").collect()}
    assert all(out[i] == 0 for i in range(0, 40, 2)) and all(25 <= out[i] <= 60 for i in range(1, 40, 2))


def test_short_notices_are_removed(spark):
    notice = "All rights reserved. Do not copy. Ask us first."
    rows = [(i, f"{prose(i, 40)}.\n{notice}\n{prose(i + 100, 40)}", "k", 0) for i in range(6)]
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), removed_col="gone").collect()}
    assert notice in out[0].text and all(out[i].gone == 9 and notice not in out[i].text for i in range(1, 6))


def test_sentences_cover_the_text():
    for _, text in ODD:
        data = (text or "").encode()
        _, begins, sizes = substring_dedup.sentences(data)
        pieces = [data[a:b].split() for a, b in zip(begins, [*begins[1:], len(data)])]
        assert [len(p) for p in pieces] == sizes.tolist() and sum(pieces, []) == data.split()


def test_texts_are_cut_once_if_the_result_is_filtered(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    substring_dedup.remove_repeats(docs).filter("text rlike 'a'").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_repeats_of_odd_rows(odd, empty):
    out = substring_dedup.remove_repeats(odd).collect()
    assert Counter(r.doc_id for r in out) == Counter(i for i, _ in ODD)
    assert {r.doc_id: r.text for r in out if r.doc_id in (1, 2, 3, 4, 5)} == dict(ODD[:5])
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_url_parts_and_rules(spark):
    urls = [(1, "http://WWW.Example.net/en/a?x=1#y"), (2, "https://a.example.com/de/b"), (3, "http://b.org/fr/"), (4, None),
            (5, "no url"), (6, "http://net"), (7, "http://notexample.com/de/"), (8, "x://h?u=http://z.net/")]
    pages = spark.createDataFrame(urls, "page_id bigint, url string")
    outcomes = spark.createDataFrame([("notexample.com", True)] * 50 + [("b.org", False)] * 50, "host string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert got == {1: ("www.example.net", "/en/a", "example.net/en/", "allow"), 2: ("a.example.com", "/de/b", "example.com/de/", "block"),
                   3: ("b.org", "/fr/", "org/fr/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("net", "", None, "allow"), 7: ("notexample.com", "/de/", None, "block"), 8: ("h", "", None, "allow")}
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_small_hosts_lean_on_their_domain(spark):
    rows = [(f"h{i}.bad.com", True) for i in range(40)] + [(f"h{i}.good.com", False) for i in range(40)] + [("new.bad.com", None), ("new.good.com", None)]
    rated = {r.host: r["mean"] for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert rated["new.bad.com"] > 0.8 and rated["new.good.com"] < 0.2


def brute_measures(text):
    words, seen = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list)
    for i in range(len(words) - 2):
        seen[tuple(words[i:i + 3])].append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(odd, empty):
    got = quality_rules.judge_quality(odd).collect()
    assert sorted(tuple(r)[1:6] for r in got) == sorted(brute_measures(t) for _, t in ODD)
    assert quality_rules.judge_quality(odd).filter("kept and doc_id = 1").count() == 0
    assert quality_rules.judge_quality(empty).count() == 0


def test_classifier_on_held_out_rows(spark, odd, empty):
    rows = [(i, prose(i, 80) if i % 2 else " ".join(w + "###" for w in prose(i, 80).split()), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    weights = quality_classifier.fit(docs.filter("doc_id < 200"))
    scores = quality_classifier.score(docs.filter("doc_id >= 200"), weights).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scores]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(odd, weights).collect())
    assert quality_classifier.score(empty, weights).count() == 0


def test_classifier_tells_shuffled_words():
    r, words, rows = random.Random(6), [f"{a}{b}" for a in "bdfgklmn" for b in "aeiou"], []
    for i in range(400):
        at = r.randrange(40)
        text = words[at:] + words[:at] if i % 2 else r.sample(words, 40)
        rows.append((*quality_classifier.features(" ".join(text), quality_classifier._Codes()), i % 2))
    weights = quality_classifier.train(rows[:200])
    assert np.mean([(weights[b] @ v + weights[-1] > 0) == y for b, v, y in rows[200:]]) > 0.95


def test_codec_equals_the_tokenizer(odd, empty):
    reference = tokenizer("byte_bpe_50k.json")
    encoded = bpe_codec.encode(odd)
    want = [(i, np.array(reference.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()) for i, t in ODD]
    assert Counter((r.doc_id, bytes(r.ids)) for r in encoded.collect()) == Counter(want)
    assert Counter((r.doc_id, r.text) for r in bpe_codec.decode(encoded).collect()) == Counter((i, t or "") for i, t in ODD)
    assert bpe_codec.encode(empty).count() == 0


# Made-up credentials for the test.
CONFIG = "login = maria\nhost = db.example.org:5432\npwd = hunter2!\n"


def test_secrets_strong_and_linked(spark, odd, empty):
    key, digest = "AKIA" + "B" * 16, "0123456789abcdef" * 2
    rows = [(1, f"é {digest} x PASSWORD: 'abcdefgh' {key}"), (2, "token=secret=abcdefgh"), (3, "token: token: abcdefgh"), (4, CONFIG),
            (5, "login = maria"), (6, "pwd = hunter2! " + "x " * 300 + "login = maria")]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.b, r.l) for r in secret_scan.find_secrets(docs).select(
        "doc_id", secret_scan.span_list(F.col("base")).alias("b"), secret_scan.span_list(F.col("linked")).alias("l")).collect()}
    assert got[1][0] == "hex:2:34,assign:37:56,access:58:78"
    assert got[2][0] == "assign:0:21" and got[3] == ("", "") and got[5] == got[6] == ("", "")
    assert [s.split(":")[0] for s in got[4][1].split(",")] == ["identifier", "endpoint", "weak_secret"]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] == "é [SECRET] x [SECRET]' [SECRET]" and "hunter2" not in clean[4] and clean[5] == rows[4][1]
    assert Counter(r.text for r in secret_scan.redact_secrets(odd).collect()) == Counter(t for _, t in ODD)
    assert secret_scan.redact_secrets(empty).count() == 0


# Made-up credentials for the test, each with what must go and what must stay.
LOGINS = [
    ("username: admin / password: hunter2", ["admin", "hunter2"], []),
    ("login=maria, password: P@ssw0rd123!", ["maria", "ssw0rd", "123!"], []),
    ("user=maria;password=a,b&c<d;database=sales", ["maria", "a,b", "c<d"], ["database=sales"]),
    ("AKIA" + "B" * 16 + "\naws_secret_access_key = " + "aB3/" * 10, ["BBBB", "aB3/"], []),
    ("DB_USER=maria\nDB_PASS=hunter2\nDB_HOST=db.example.org", ["maria", "hunter2"], ["db.example.org"]),
    ("DB_HOST=db.example.org\nDB_PASS=hunter2", ["hunter2"], ["db.example.org"]),
    ("see postgres://user:password@db.example.org/sales", ["user", "password"], ["postgres://", "@db.example.org/sales"]),
    ("redis://:hunter2@db.example.org:6379", ["hunter2"], ["@db.example.org:6379"]),
    ("user=maria\npassword=" + "x&" * 30 + "END!", ["&x", "END"], []),
    ("postgres://" + "u" * 130 + ":hunter2@db.example.org", ["uu", "hunter2"], ["@db.example.org"]),
    ("password: hunter2", [], ["hunter2"]),
    ("http://db.example.org:8080/a@b is up", [], ["http://db.example.org:8080/a@b is up"]),
]


def test_parts_of_common_logins_are_linked(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(LOGINS)], "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    for i, (text, gone, kept) in enumerate(LOGINS):
        assert not [x for x in gone if x in clean[i]] and all(x in clean[i] for x in kept), (text, clean[i])


def test_long_secrets_are_replaced_to_their_end(spark):
    secrets = ["x&" * 500_000 + "END!", "," * 1_000_000 + "END!"]  # made up for the test
    docs = spark.createDataFrame([(i, f"user=maria\npwd=a{s} is old") for i, s in enumerate(secrets)], "doc_id bigint, text string")
    assert {r.text for r in secret_scan.redact_secrets(docs).collect()} == {"[SECRET]\n[SECRET] is old"}


def plain_links(text, scope=200):
    """Weak parts with complementary ones near them, comparing every part with every other."""
    parts = [(m.start(), m.end(), "identifier") for m in regex.finditer(secret_scan.ACCESS, text) if len(m[0]) >= 16]
    parts += [(m.start(), m.end(), "secret") for m in regex.finditer(secret_scan.HEX, text)]
    parts += [(m.start(), m.end(), "secret") for m in regex.finditer(secret_scan.ASSIGN, text) if len(m[2]) >= 8]
    weak = []
    for kind, pattern in secret_scan.WEAK.items():
        for m in regex.finditer(pattern.replace(r"\z", r"\Z"), text):
            skipped = text.index(":", m.start() + 3) + 1 - m.start() if m[0].startswith("://") else 0
            weak.append((m.start() + skipped, m.end(), kind.removeprefix("weak_")))
    parts += weak

    def near(part, role):
        return any(p[2] == role and p is not part and max(p[0] - part[1], part[0] - p[1]) <= scope for p in parts)

    needs = {"identifier": lambda p: near(p, "secret"), "secret": lambda p: near(p, "identifier") or near(p, "endpoint"),
             "endpoint": lambda p: near(p, "identifier") and near(p, "secret")}
    return sorted(p for p in weak if needs[p[2]](p))


def test_links_equal_comparing_all_parts(spark):
    r = random.Random(8)
    texts = ["".join(r.choice([*(t for t, _, _ in LOGINS), "é plain words ", "x" * 150]) + r.choice(["\n", " ", " " * 90])
                     for _ in range(r.randint(1, 9))) for _ in range(150)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in found:
        got = sorted((s.start, s.end, s.kind.removeprefix("weak_")) for s in row.linked)
        assert got == plain_links(texts[row.doc_id]), texts[row.doc_id]


def test_top_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = np.round(r.normal(size=(400, 6)), 1).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (920, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole, want = np.floor(64 * vectors.astype(float)), []
    for q in range(0, 400, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)]
    got = topk_search.top_inner_products(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want
    assert topk_search.top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_language_of_switching_text():
    r = random.Random(3)
    parts = {"xx": ["sch", "ung", "keit", "ein"], "yy": ["cion", "ado", "que", "mente"]}
    def say(lang, n):
        return " ".join("".join(r.choice(parts[lang]) for _ in range(r.randint(1, 3))) for _ in range(n))
    langs = ["xx", "yy"] * 40
    model = language_id.train([say(x, 100) for x in langs], langs, rounds=15)
    names, scores = language_id.identify([say("xx", 30), say("yy", 30), "", "12 !?", say("xx", 10) + " " + say("yy", 40)], model)
    assert names == ["xx", "yy", "und", "und", "yy"] and scores[2] == 0 and scores[0] > 0.9 and 0.6 < scores[4] < 0.95


def test_rare_languages_are_learned(spark):
    rows = [(f"{prose(i, 5)} {i}", "xx") for i in range(3000)] + [(f"mu lo ki {i}", "yy") for i in range(2)]
    assert language_id.fit(spark.createDataFrame(rows, "text string, lang string"), most_texts=20).languages == ["xx", "yy"]


def test_languages_of_long_texts_are_learned(spark):
    rows = [(prose(1, 3000), "xx"), ("mulo kimu " * 3000, "yy")]
    assert language_id.fit(spark.createDataFrame(rows, "text string, lang string")).languages == ["xx", "yy"]


def test_without_known_languages_nothing_is_told(odd, empty):
    for docs in (odd, empty):
        model = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
        assert {(r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()} <= {("und", 0.0)}
        assert language_id.keep_recognised(docs, model).count() == docs.filter("doc_id is null or doc_id > 3").count()
    digits = odd.sparkSession.createDataFrame([("12 34", "xx")], "text string, lang string")
    assert language_id.fit(digits).languages == []


def test_forward_backward_equals_enumeration():
    scores, move = np.random.default_rng(2).normal(size=(2, 4, 3)), np.random.default_rng(3).normal(size=(3, 3))
    got, _ = language_id.forward_backward(scores[0], move, np.zeros(4, int), np.arange(4))
    total = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0][t, k] for t, k in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            total[t, k] += weight
    assert np.allclose(got, total / total.sum(1, keepdims=True), atol=1e-5)


def test_odd_rows_have_a_language(odd, empty):
    model = language_id.train(["abc def " * 20, "xyz uvw " * 20], ["a", "b"], rounds=2)
    got = {r.doc_id: r.lang_pred for r in language_id.predict(odd, model).collect()}
    assert got[1] == got[2] == got[3] == "und" and len(got) == len(set(i for i, _ in ODD))
    assert language_id.keep_recognised(empty, model).count() == 0


def test_packing_places_every_id_once(odd, empty):
    reference, pieces, sequences = tokenizer("word_bpe_49k.json"), defaultdict(list), defaultdict(list)
    for r in packing.pack(odd.filter("doc_id <> 5")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in ODD:
        if i in pieces:
            ids, at = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
            for r in sorted(pieces[i], key=lambda r: r.start):
                assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
                at += r.length
            assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packing.pack(empty).count() == 0


def test_window_plan_is_the_cheapest():
    r = random.Random(5)
    for _ in range(50):
        cuts = [0]
        while len(cuts) < 12:
            cuts.append(cuts[-1] + r.randint(1, 6))
        costs = [0] + [r.randint(0, 3) for _ in cuts[1:]]
        best = [0] + [10 ** 9] * 11
        for j in range(1, 12):
            best[j] = min(best[i] + 10 - (cuts[j] - cuts[i]) + costs[j] for i in range(j) if cuts[j] - cuts[i] <= 10)
        ends = packing.plan_windows(cuts, costs, 10)
        assert sum(10 - (cuts[b] - cuts[a]) + costs[b] for a, b in zip([0, *ends], ends)) == best[-1]


def test_near_copies_equal_brute_force(spark, odd, empty):
    r = random.Random(4)
    texts = []
    for i in range(60):
        words = prose(i % 12, 200).split()
        words[r.randrange(200)] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, "k", 0) for i, t in enumerate([*texts, None, "", texts[0]])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    prints = [simhash_dedup.fingerprint(t) for _, t, _, _ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            root[a] = min(root[b] for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in range(len(rows))}
    kept = simhash_dedup.keep_first_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns
    assert simhash_dedup.near_duplicates(odd).count() == len(ODD) and simhash_dedup.near_duplicates(empty).count() == 0


def test_fingerprint_bits_are_majorities():
    import xxhash
    text = "One two THREE four\tfive  six É"
    words = ["one", "two", "three", "four", "five", "six", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert simhash_dedup.fingerprint(text) == want and simhash_dedup.fingerprint(None) == 0


def test_paths_become_stars(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = dict(map(tuple, simhash_dedup.connected(links).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
