"""Near copies by shingles against comparing every pair."""

import random
import re

import pytest

from edpulse.llm import minhash_dedup, simhash_dedup

SCHEMA = "doc_id bigint, text string, digest string, hashes int"


def shingles(text, k):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


def plain(rows, k, pct):
    """Row by row the size of its set and the smallest id that links reach."""
    sets = [shingles(text, k) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= pct * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[find(i)] = min(key, least.get(find(i), key))
    return sorted((str(key), len(s), str(c := least.get(find(i)) if s else key), key == c) for i, ((key, _), s) in enumerate(zip(rows, sets)))


def made_up(seed, n):
    r = random.Random(seed)
    return [r.choice(["Th", "er", "on", "an", "re", "é", "st"]) + str(r.randint(0, 999)) for _ in range(n)]


@pytest.mark.parametrize("more", [4, 16])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, more):
    monkeypatch.setattr(minhash_dedup, "MORE_HUBS", more)
    r, rows = random.Random(4), []
    for group in range(7):  # chains of copies that drift apart
        words = made_up(group, r.choice([5, 12, 60, 90, 400]))
        for _ in range(10):
            rows.append((len(rows) + 10, " ".join(words)))
            for _ in range(max(1, len(words) // 40)):
                words[r.randrange(len(words))] = f"w{r.random()}"
    notice = made_up("notice", 60)  # shared by texts that are otherwise different
    rows += [(len(rows) + 10, " ".join(notice + made_up(f"n{i}", 25 + i))) for i in range(60)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two three"), (7, "one two\tthree"), (8, "one two three four"),
             (9, "same " * 3000), (9, "same " * 3000), (None, rows[3][1]), (None, "no id here at all"), (12, rows[40][1]), (3000, " ".join(made_up("long", 30_000)))]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(4)
    got = minhash_dedup.near_duplicates(table)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got.collect()) == plain(rows, 4, 80)


def test_texts_just_below_the_limit_are_not_compared_pair_by_pair(spark, monkeypatch):
    compared, confirmed = [], minhash_dedup.confirmed

    def noted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash_dedup, "confirmed", noted)
    notice = made_up("notice", 60)  # three quarters of all shingles that two texts have
    rows = [(i, " ".join(notice + made_up(f"own{i}", 10)), "", 1) for i in range(60)]
    assert minhash_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).filter("kept").count() == 60
    assert sum(compared) < 2 * 60


@pytest.mark.parametrize("shingles, links", [(500_000, 1_000_000), (1000, 20)])
def test_drifting_copies_are_compared_in_one_pass(spark, monkeypatch, shingles, links):
    passes, confirmed = [], minhash_dedup.confirmed
    monkeypatch.setattr(minhash_dedup, "confirmed", lambda *given: passes.append(1) or confirmed(*given))
    monkeypatch.setattr(minhash_dedup, "SHINGLES_AT_ONCE", shingles, raising=False)
    monkeypatch.setattr(simhash_dedup, "LINKS_AT_ONCE", links, raising=False)
    r, words, rows = random.Random(1), made_up("text", 80), []
    for i in range(60):  # each is like the few before it only
        words[r.randrange(80)] = f"w{i}"
        rows.append((i, " ".join(words[:r.randint(60, 80)])))
    table = spark.createDataFrame([(*row, "", 1) for row in rows], SCHEMA)
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in minhash_dedup.near_duplicates(table).collect())
    assert got == plain(rows, 4, 80) and len(passes) == 1


def test_only_texts_that_may_be_similar_are_shuffled(spark):
    rows = spark.range(-5000, 5000).selectExpr("xxhash64(id) AS row_key", "string(id) AS text")
    wanted = rows.filter("text % 100 = 0")
    left = {r.text for r in minhash_dedup.mostly_wanted(rows, wanted).collect()}
    assert {str(i) for i in range(-5000, 5000, 100)} <= left and len(left) < 120


def test_tables_without_texts(spark):
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert minhash_dedup.near_duplicates(spark.createDataFrame([(1, None, "", 1)], SCHEMA)).first().kept


def test_shared_values_are_shuffled_once(spark, capsys):
    rows = [(b"a", [1, 2, 3]), (b"b", [2, 3, 4]), (b"c", [3, 5])]
    lists = minhash_dedup.inverted_lists(spark.createDataFrame(rows, "digest binary, hashes array<bigint>"))
    lists.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(value") == 1
    assert {(bytes(r.digest), r.m, tuple(map(tuple, r.lists)), r.weight) for r in lists.collect()} == {
        (b"a", 3, ((2, 2), (3, 3)), 5), (b"b", 3, ((2, 2), (3, 3)), 5), (b"c", 2, ((3, 3),), 3)}
