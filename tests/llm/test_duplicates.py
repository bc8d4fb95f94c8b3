import hashlib
import itertools
import random

import numpy as np
import pytest

from emporia.llm import exact, fingerprints, minhash
from emporia.llm.components import connected_components
from emporia.llm.cuckoo import CuckooFilter, DigestStore
from emporia.llm.neardup import _bins_of_the_rest, linked_pairs, near_duplicates
from emporia.llm.neighbours import with_next
from emporia.llm.shingles import shingle_sets, word_hashes

DOCS = "doc_id long, text string, component string, row string, size string, keep_id string"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], DOCS)


def word_sets(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def components_by_pairs(rows, size, percent):
    """All pairs compared one by one."""
    label = {i: i for i, _ in rows}
    sets = {i: word_sets(t, size) for i, t in rows}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(label, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def edited_copies(seed):
    """Made-up documents: families of copies with more and more words changed, and odd texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    rows = []
    for family in range(6):
        base = [word() for _ in range(r.choice([8, 40, 90]))]
        for copy in range(9):
            words = list(base)
            for _ in range(copy * len(base) // 60):
                words[r.randrange(len(words))] = word()
            rows.append(" ".join(words))
    rows += ["", None, " \n\t", "one", "ONE", "one two", "one two", rows[3].upper(), rows[3].replace(" ", "\n ")]
    ids = r.sample(range(10_000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rows = edited_copies(size)
    want = components_by_pairs(rows, size, percent)
    for task_chars in (8_000_000, 2_000):  # the second cuts components into blocks
        got = near_duplicates(table(spark, rows), size, percent, task_chars).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == want
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
        sets = {i: len(word_sets(t, size)) for i, t in rows}
        assert {r["doc_id"]: r["n_shingles"] for r in got} == sets


def test_work_on_one_large_group_grows_with_its_texts(spark):
    for n in (200, 800):
        texts = spark.createDataFrame([(i, 0, 100, n // 10) for i in range(n)], "doc_id long, component long, n_chars long, blocks long")
        links = spark.createDataFrame([(i, 0) for i in range(1, n) if i % 100], "a long, b long")
        bins = {}
        for r in _bins_of_the_rest(texts, links, 1_000).collect():
            bins.setdefault((r["i"], r["j"]), set()).add(r["doc_id"])
        for left in range(100, n, 100):  # linked with nothing so far, so each still has to meet every other text
            assert set().union(*(b for b in bins.values() if left in b)) == set(range(n))
        assert sum(map(len, bins.values())) <= 2 * n  # holds while those left fit in one task


def test_near_duplicates_odd_tables(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    text = "a b c d e f g h"
    got = near_duplicates(table(spark, [(5, text), (5, text), (7, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got if r["doc_id"]) == [
        (5, 5, True), (5, 5, True), (7, 5, False)]
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]


def test_linked_pairs_span_the_true_components():
    r = np.random.default_rng(3)
    base = np.unique(r.integers(0, 1 << 62, 60).astype(np.uint64))
    sets = []
    for i in range(80):
        own = base.copy()
        own[r.choice(60, r.integers(0, 12), replace=False)] = r.integers(0, 1 << 62, 1)
        sets.append(np.unique(own))
    root = list(range(80))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(range(80), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            root[max(find(a), find(b))] = min(find(a), find(b))
    want = [find(i) for i in range(80)]
    root = list(range(80))
    for a, b in linked_pairs(sets, 85):
        root[max(find(a), find(b))] = min(find(a), find(b))
    assert [find(i) for i in range(80)] == want


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 90), (95, 95), (7, None), (3, 2)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def jobs_of(spark, name, run):
    """Number of Spark jobs that a call starts."""
    spark.sparkContext.setJobGroup(name, name)
    run()
    found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    spark.sparkContext.setJobGroup("other", "other")
    return found


def test_components_of_stars_take_no_rounds(spark):
    stars = spark.createDataFrame([(i, i % 7) for i in range(7, 100)], "x long, y long")
    assert jobs_of(spark, "stars", lambda: connected_components(stars)) <= 6


def test_groups_of_near_duplicates_take_few_jobs(spark):
    docs = table(spark, edited_copies(3))
    assert jobs_of(spark, "groups", lambda: near_duplicates(docs, 3, 85)) <= 50


def test_exact_duplicates(spark):
    rows = [(1, "a"), (2, "a"), (3, "a "), (4, None), (5, ""), (6, "A"), (2, "a"), (None, "b"), (None, "b"), (9, "long " * 50_000)]
    got = exact.exact_duplicates(table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all(r["text_sha256"] in {hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows if i == r["doc_id"]} for r in got)
    by_id = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got}
    assert by_id == {1: (2, 3), 2: (2, 3), 3: (3, 1), 4: (5, 2), 5: (5, 2), 6: (6, 1), None: (None, 2), 9: (9, 1)}
    assert sum(r["kept"] for r in got) == 6  # one row of each text
    assert exact.exact_duplicates(table(spark, [])).count() == 0


def test_digest_index_takes_batches_and_removals(spark):
    batch = lambda ids: spark.createDataFrame([(hashlib.sha256(str(i % 50).encode()).digest(), i, i) for i in ids],
                                              "digest binary, doc_id long, row long")
    index = exact.update_index(None, added=batch(range(100)))
    index = exact.update_index(index, added=batch(range(100, 120)), removed=batch([3, 4]).union(batch([49])))
    got = {r["digest"]: (r["keep_id"], r["group_size"]) for r in index.collect()}
    want = {hashlib.sha256(str(k).encode()).digest(): (100 + k, 3) if k < 20 else (50 + k, 2) for k in range(50) if k != 49}
    for k in (3, 4):  # taken out, then added once more
        want[hashlib.sha256(str(k).encode()).digest()] = (100 + k, 1)
    assert got == want


def test_cuckoo_filter_holds_what_is_live():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(20_000)]
    store = DigestStore(16)  # has to grow many times
    for i, d in enumerate(digests):
        store.put(d, (i,))
    for d in digests[::2]:
        store.remove(d)
        store.remove(d)
    assert all(store.get(d) is None for d in digests[::2])
    assert all(store.get(d) == (i,) for i, d in enumerate(digests) if i % 2)
    tags = CuckooFilter(20_000)
    assert all(tags.insert(d) for d in digests[:10_000])
    assert all(d in tags for d in digests[:10_000])
    assert sum(d in tags for d in digests[10_000:]) < 50


def test_words_and_shingles():
    texts = ["The  cat\tSAT", "the cat sat", "the cat sat ", "", "Été été", "x" * 3_000_000 + " y", "the cat"]
    hashes, begins = word_hashes(texts)
    words = [hashes[a:b].tolist() for a, b in zip(begins, begins[1:])]
    assert [len(w) for w in words] == [3, 3, 3, 0, 2, 2, 2]
    assert words[0] == words[1] == words[2] and words[6] == words[0][:2]
    assert words[4][0] != words[4][1]  # only A-Z lose their case
    assert [len(s) for s in shingle_sets(texts, 3)] == [1, 1, 1, 0, 1, 1, 1]


def test_signature_estimates_similarity():
    r = np.random.default_rng(1)
    errors = []
    for size in (5, 40, 900):
        for share in (0.2, 0.5, 0.9):
            for _ in range(12):
                both = r.integers(0, 1 << 64, max(1, round(size * share)), dtype=np.uint64)
                a, b = (np.unique(np.concatenate([both, r.integers(0, 1 << 64, size - len(both), dtype=np.uint64)])) for _ in "ab")
                true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
                packed = [minhash.low_bits(minhash.signature(x, 512), 4) for x in (a, b)]
                errors.append(minhash.estimate(*packed, 4) - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12


def test_fingerprints(spark):
    rows = [(1, "a b c d e f g h"), (2, "A b c d e\nf g h"), (3, None), (4, ""), (5, "z y x w v u t s")]
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.with_fingerprint(table(spark, rows)).collect()}
    assert got[1] == got[2] != got[5] and got[3] == got[4] == ""
    assert minhash.estimate(bytes.fromhex(got[1]), bytes.fromhex(got[1]), 4) == 1.0
    assert minhash.estimate(bytes.fromhex(got[1]), bytes.fromhex(got[5]), 4) < 0.2
    assert minhash.estimate(b"", bytes.fromhex(got[1]), 4) == 0.0


@pytest.mark.parametrize("buckets", [1, 3, 50])
def test_with_next(spark, buckets):
    ids = random.Random(5).sample(range(-500, 500), 60)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in with_next(rows, "doc_id", ["text"], buckets).collect()}
    order = sorted(ids, reverse=True)
    assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_with_next_odd_tables(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "doc_id long, text string")
    assert with_next(rows(), "doc_id", ["text"]).count() == 0
    assert with_next(rows((1, "a")), "doc_id", ["text"]).first()["next_text"] == "a"
    got = with_next(rows((2, "b"), (2, "b"), (1, "a"), (None, "n")), "doc_id", ["text"], 4).collect()
    assert sorted((r["text"], r["next_text"]) for r in got) == [("a", "n"), ("b", "a"), ("b", "b"), ("n", "b")]
