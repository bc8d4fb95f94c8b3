import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from emporia.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, n_words string, rules string, levels string"
LABELS = "doc_id long, quality int"


def measures(text):
    """The same counts by plain loops."""
    text = text or ""
    words, lines, earlier, copies = WORD.findall(text), text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            copies += line in earlier
            earlier.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            inside |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(inside), failed


def documents(spark, rows):
    """Documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, lang, "x", "x", "x") for i, t, lang in rows], DOCS)


def judge(spark, rows, labels, **options):
    return quality.check_quality(documents(spark, rows), spark.createDataFrame(labels, LABELS), **options).collect()


def test_counts_equal_plain_loops_on_odd_texts(spark):
    r = random.Random(4)
    texts = [None, "", " \n\t ", "a", "a b", "a a a", "a a a a", "x y z x y z", "same\nsame\n \n \nsame", "    é́ 😀# 😀#",
             "\x0b#\x0c*\r$ %& |<>\x1c", "lone " * 40_000]
    texts += [" ".join(r.choices("abc", k=r.randint(0, 90))).replace("a b", "a\nb") for _ in range(200)]
    rows = [*enumerate(texts), (None, "no id"), (3, "a")]  # a row without an id and a repeated one
    got = judge(spark, [(i, t, "en") for i, t in rows], [])
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(tuple(g[n] for n in names) for g in got) == Counter((i, *measures(t)) for i, t in rows)
    assert all(g["kept"] != g["base_failed"] for g in got)  # no labels, so no rule may reject


def test_binomial_chances_are_exact(spark):
    cases = [(0, 10, 0.1), (1, 150, 0.02), (12, 900, 0.02), (40, 100_000, 0.001), (5, 10, 0.1)]
    for k, n, share in cases:
        got = spark.range(1).select(quality.at_most(F.lit(k), F.lit(n), share)).first()[0]
        log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(share) + (n - i) * math.log1p(-share)
        exact = math.fsum(math.exp(log(i)) for i in range(k + 1))
        assert got == 1.0 if k >= n * share else math.isclose(got, exact, rel_tol=1e-7)


def made_up(r, junk):
    """A text invented for the test: distinct words, in junk texts with symbols behind them."""
    return " ".join("".join(r.choices("etaoinshr", k=5)) + ("$$" if junk else "") for _ in range(80))


def test_rules_reject_bad_documents_and_keep_good_ones(spark):
    r = random.Random(5)
    rows, labels = [], []
    for i in range(1600):
        lang, junk = ("en", "fr", None, "rare")[i % 4 if i < 1500 else 3 * (i % 2)], i % 5 == 0
        rows.append((i, made_up(r, junk), lang))
        if lang != "rare" or i < 40:
            labels.append((i, int(not junk)))
    kept = {g["doc_id"]: g["kept"] for g in judge(spark, rows, labels, share=0.05)}
    for i, _, lang in rows:
        assert kept[i] == (lang == "rare" or i % 5 > 0)  # the rare language has too few labels for a guarantee


def test_rules_that_cost_good_documents_are_not_certified(spark):
    r = random.Random(6)
    rows = [(i, made_up(r, i % 3 == 0), "en") for i in range(900)]
    labels = [(i, int(i % 3 > 0 or i % 2)) for i in range(900)]  # half of the marked texts count as good
    assert all(g["kept"] for g in judge(spark, rows, labels))


def test_no_documents_and_odd_labels(spark):
    assert judge(spark, [], [(1, 1), (None, 0), (2, None)]) == []
    got = judge(spark, [(1, made_up(random.Random(7), False), "en")], [(1, 1), (1, 0), (None, 0), (2, None)])
    assert [g["kept"] for g in got] == [True]
