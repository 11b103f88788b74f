"""Collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np

from edpulse.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def plain(rows, max_words, min_count, pct, top):
    out = []
    for lang in {lang or "und" for _, _, lang in rows}:
        f, n = Counter(), 0
        for _, text, own in rows:
            if (own or "und") != lang:
                continue
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= pct * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items())
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    r = random.Random(seed)
    words = ["New", "york", "new", "Éa", "ſt", "a", "b", "c", "你好", "x y", "z\x1c", "\x00q"]
    return "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", " , ", ". ", "\n", " \r\n "]) for _ in range(n))


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rows = [(i, made_up(i, 120), ["en", "en", "fr", None, "und", "en\nx"][i % 6]) for i in range(60)]
    rows += [(70, None, "en"), (71, "", "en"), (72, " \t\n", "xx"), (73, "one", None), (1, rows[1][1], "en"), (74, "same same " * 3000, "fr")]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(5)
    for size in (1_000_000, 150):  # one trie, and several scans
        monkeypatch.setattr(collocations, "TRIE_PHRASES", size)
        got = collocations.mine_phrases(table, max_words=4, min_count=4, top=60)
        assert sorted(map(tuple, got.collect())) == plain(rows, 4, 4, 50, 60)


def test_number_of_scans_does_not_depend_on_the_number_of_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 20)
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame([(i, made_up(i, 120), "en", "", 1) for i in range(40)], SCHEMA)
    assert collocations.mine_phrases(table.mapInArrow(noted, SCHEMA), min_count=2).count() > 200
    assert read.value == 4 * 40  # once for each length and once to count


def test_tables_without_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.mine_phrases(spark.createDataFrame([(1, None, None, "", 1)], SCHEMA)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10 ** 12 + 1, 5 * 10 ** 12 + 7, 7 * 10 ** 12 + 9
    counts = spark.createDataFrame([("en", "x y", a), ("en", "x", left), ("en", "y", right), ("en", "", 10 ** 14)], "lang string, phrase string, f bigint")
    assert collocations.rank_phrases(counts, 10, 50, 5).first().score == 10 ** 6 * a * a // (left * right)


def test_trie_accepts_exactly_its_phrases():
    r = random.Random(5)
    phrases = sorted({bytes(r.choices(range(256), k=r.randint(0, 9))) for _ in range(20_000)} | {b"deep" * 500})
    base, check = trie = collocations.build_trie(phrases)
    states = []
    for phrase in phrases:
        state = 0
        for b in phrase:
            after = base[state] + b + 1
            assert check[after] == state
            state = after
        assert check[base[state]] == state
        states.append(base[state])
    assert collocations.spelled(trie, np.array(states)) == phrases
    assert len(np.unique(states)) == len(phrases) and len(base) < 6 * (check >= 0).sum()
