import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporia.llm import dom, licences, mixing, packing, pages, toxicity
from emporia.llm.layouts import Layouts
from emporia.llm.token_counts import CountTree, count_tokens, recount_tokens
from emporia.llm.tokens import PartEncoder, tokenizer_path

DOCS = "doc_id long, text string, source string, length string, copies string, rate string"
ODD_TEXTS = ["end <|endoftext|> next<|startoftext|>, <|endoftext|>x. ", "Hello, World's end. 12,000 x́ İ ΑΣ <|endoftext|> ...", "", None, " \n ", "a", "Été\x1c b c", "word " * 30_000]


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "x", "x") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def encoder():
    return PartEncoder(tokenizer_path())


def ids_of(encoder, text, file="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_path(os.path.join(os.environ["TOKENIZER_DIR"], file))).encode(
        text or "", add_special_tokens=False).ids


def test_any_tokenizer_file_gives_its_own_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for text in ODD_TEXTS[:-1]:
        assert np.frombuffer(PartEncoder(path).encode(text or ""), "<u4").tolist() == ids_of(None, text, "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        count_tokens(table(spark, []), tokenizer=path)


def test_parts_encode_like_the_whole_text(encoder):
    for text in ODD_TEXTS:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids_of(encoder, text)


def test_words_beyond_ascii_encode_like_the_tokenizer(encoder):
    words = ["Äpfel.", "GRÖSSE", "Straße,", "STRASSE", "ẞ", "ΟΔΟΣ", "λόγος", "İstanbul", "журнал", "ﬁnden", "中文字符", "한국어", "ʼn",
             "A\u030angstro\u0308m", "\u212bngstrom", "हिन्दी", "ªº", "é2é"]
    assert [w for w in words if encoder[w] != encoder._pack(encoder._ids(w))] == []


def test_binary_sequences_give_the_documents_back(spark, encoder):
    docs = table(spark, [(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "s"), ((1 << 60) + 1, "a", "s")])
    pieces = packing.pack_binary(docs).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and p["offset"] == 0
        assert p["length"] <= 2048 and p["length"] & (p["length"] - 1) == 0
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id"), ((1 << 60) + 1, "a")]:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == ids_of(encoder, text) + [1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    assert packing.pack_binary(table(spark, [])).count() == 0


def test_best_fit_equals_a_search_over_all_rows():
    r = random.Random(2)
    lengths = [r.choice([r.randint(1, 64), r.randint(1, 9), 64]) for _ in range(500)]
    rows = packing.best_fit(lengths, 64)
    assert sorted(i for row in rows for i in row) == list(range(500))
    room = []
    for i in sorted(range(500), key=lambda i: (-lengths[i], i)):
        fits = [(free, j) for j, free in enumerate(room) if free >= lengths[i]]
        if fits:
            room[min(fits)[1]] -= lengths[i]
        else:
            room.append(64 - lengths[i])
    assert sorted(64 - sum(lengths[i] for i in row) for row in rows) == sorted(room)


def test_id_matrices_give_the_documents_back(spark, encoder):
    docs = table(spark, [(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "s")])
    found = {}
    for row in packing.pack_rows(docs, size=100, block_tokens=5000).collect():
        ids, positions = np.frombuffer(row["ids"], "<u4"), np.frombuffer(row["position_ids"], "<u4")
        ends = row["cumulative_lengths"]
        assert len(ids) == len(positions) == 100 and ends[0] == 0 and ends[-1] <= 100
        for doc_id, start, a, b in zip(row["doc_ids"], row["starts"], ends, ends[1:]):
            found.setdefault(doc_id, []).append((start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
        assert not ids[ends[-1]:].any()
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        assert [t for _, part in sorted(found[i]) for t in part] == ids_of(encoder, text) + [1]
    assert packing.pack_rows(table(spark, [])).count() == 0


def test_counts_follow_any_edit(encoder):
    r = random.Random(4)
    words = ["the", "cat's", "12,", "\n", "Été", "a", "…"]
    for _ in range(60):
        text = " ".join(r.choices(words, k=r.choice([0, 3, 400])))
        tree = CountTree.build(text, encoder)
        for _ in range(5):
            start = r.randint(0, len(text))
            end = min(len(text), start + r.choice([0, 1, 9, 900]))
            new = r.choice(["", " ", "x", "two words", "\n" * 3, "long text " * 200])
            want = text[:start] + new + text[end:]
            tree, text, _ = tree.replace(text, start, end, new, encoder)
            assert text == want and tree.total == encoder.count(text) and sum(tree.lengths) == len(text)


def test_recount_tokens(spark, encoder):
    edits = [{"start": 0, "end": 5, "replacement": "Bye"}, {"start": 9, "end": 10_000_000, "replacement": " end"}]
    docs = spark.createDataFrame([(i, t, e) for i, t in enumerate(ODD_TEXTS) for e in (edits, [], None)],
                                 "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>")
    for row in recount_tokens(count_tokens(docs)).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        want = "Bye" + text[5:9] + " end" if row["edits"] else text
        assert row["text"] == want and row["counts"]["n_tokens"] == len(ids_of(encoder, want))
    short = spark.createDataFrame([("word " * 30_000,)], "text string").select(
        "text", F.expr("array(struct(0 as start, 5 as end, 'Bye' as replacement))").alias("edits"))
    assert recount_tokens(count_tokens(short)).first()["encoded_chars"] < 2000


def test_source_targets():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.source_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.source_targets([0, 10], [5, 2]) == pytest.approx([0, 10])
    assert mixing.source_targets([], []) == []


def test_mix_meets_its_targets(spark):
    r = random.Random(6)
    rows = [(i, " ".join(["w"] * int(r.lognormvariate(3, 1))), r.choice(["a", "a", "b", "é", "z", None])) for i in range(800)]
    rows += [(900, None, "a"), (901, "", "b"), (902, "w " * 5000, "b"), (903, "w", "tiny"), (None, "w w", "a"), (3, "w w", "a")]
    got = mixing.mix_sources(table(spark, rows)).collect()
    assert len(got) == len(rows)
    names = ["a", "b", "tiny", "z", "é", None]
    sizes = {s: sum(len((t or "").split()) for _, t, u in rows if u == s) for s in names}
    targets = dict(zip(names, mixing.source_targets([sizes[s] for s in names], [5, 2, 1, 5, 2, 1])))
    for s in names:
        own = [g for g in got if g["source"] == s]
        assert {g["source_size"] for g in own} == {sizes[s]}
        assert own[0]["target"] == pytest.approx(targets[s])
        assert abs(sum(g["taken"] for g in own) - targets[s]) <= 3
    assert all(0 <= g["copies"] <= 3 and g["taken"] == g["copies"] * g["size"] for g in got)
    again = mixing.mix_sources(table(spark, rows[::-1])).collect()
    order = lambda found: sorted((g["doc_id"] or -1, g["size"], g["taken"]) for g in found)
    assert order(again) == order(got)
    assert mixing.mix_sources(table(spark, [])).count() == 0


def test_balance_with_two_kinds_of_groups(spark):
    cells = spark.createDataFrame([("a", "en", 100), ("a", "de", 50), ("b", "en", 80), ("b", "de", 70)], "source string, lang string, tokens long")
    targets = {"source": {"a": 180.0, "b": 120.0}, "lang": {"en": 150.0, "de": 150.0}}
    found = mixing.balance(cells, ["source", "lang"], targets)
    rate = lambda s, g: np.exp(found["source"][s] + found["lang"][g])
    assert 100 * rate("a", "en") + 50 * rate("a", "de") == pytest.approx(180)
    assert 100 * rate("a", "en") + 80 * rate("b", "en") == pytest.approx(150)


@pytest.fixture(scope="module")
def trees(spark):
    return pages.train(spark)


def test_extractor_on_unseen_layouts(trees):
    layouts, exact, kept, extra, total = Layouts(12345), 0, 0, 0, 0
    for _ in range(300):
        source = layouts.page()
        blocks = dom.parse(source)
        got = pages.main_text(blocks, pages.keep_blocks(blocks, trees.probability(pages.features(blocks)))).split()
        want = re.findall(r"Q[a-z]+[.,]?", source)
        exact += got == want
        total += len(want)
        kept += sum(w[0] == "Q" for w in got)
        extra += sum(w[0] != "Q" for w in got)
    assert exact >= 270 and kept >= 0.98 * total and extra <= 0.01 * total


def test_extract_text(spark, trees):
    # Made-up pages, the last one cut off within a tag.
    page = ("<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News"
            "</a></li></ul></nav><div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>One <b>t</b>wo,\n\n three"
            " and more words in it.<br>four<p>Five &lt;six&gt; and seven.</p><script>var x = '</p>';</script></article>"
            "<div class=comments><p>First!</p></div><footer>&copy; Site</footer></body></html>")
    want = "A & B One two, three and more words in it. four Five <six> and seven."
    rows = [(1, page), (2, None), (3, ""), (4, page[:page.index("</article>") + 5]), (5, page.replace("One", "One " * 100_000))]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, html string"), trees).collect()}
    assert got == {1: want, 2: "", 3: "", 4: want, 5: want.replace("One", " ".join(["One"] * 100_000))}


def page_words(source):
    blocks = dom.parse(source)
    return pages.main_text(blocks, np.ones(len(blocks), bool))


@pytest.mark.parametrize("tag", [
    '<td width=50">', '<a href="x"">', "<a href='x''>", "<p it's>", '<a href=?q=">', '<a title = "a > b" x>', "<a title='\">'>", '<br/>', '<a b= >'])
def test_stray_quotes_end_with_their_tag(tag):
    # Made-up faulty tags.
    assert page_words(f'<div>One {tag}two <b class="x">three</b> it\'s four</div> five').split() == "One two three it's four five".split()
    assert page_words('<p>One</p><p class="cut off > here').split() == ["One"]


def test_formulas_are_text():
    formula = ("<math display='block'><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow>"
               "<annotation encoding='TeX'>x^2=4</annotation></semantics></math>")
    assert page_words(f"<p>If {formula}, then</p><p>so</p>") == "If x2=4, then so"


def test_kept_blocks_lie_in_kept_blocks():
    r = np.random.default_rng(0)
    for _ in range(50):
        blocks = [dom.Block("page", -1, 0)] + [dom.Block("div", int(r.integers(0, i)), 1) for i in range(1, 9)]
        p = r.uniform(0.01, 0.99, 9)
        kept = pages.keep_blocks(blocks, p)
        best = -np.inf
        for choice in range(512):
            keep = [bool(choice >> i & 1) for i in range(9)]
            if all(not keep[i] or keep[blocks[i].parent] for i in range(1, 9)):
                best = max(best, sum(np.log(q if k else 1 - q) for k, q in zip(keep, p)))
        assert sum(np.log(q if k else 1 - q) for k, q in zip(kept, p)) == pytest.approx(best)


def test_file_licences(spark):
    mit = licences.NOTICES["MIT"][2]
    files = [("a/LICENSE", mit), ("a/x.py", "print()"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\nimport os"),
             ("a/b/c/z.py", None), ("ab/q.py", "permission denied\nall is well"), ("top.py", ""), ("a/b/c/COPYING.txt", "All rights reserved."),
             (None, mit), ("a/x.py", "print()"), ("long.txt", "word. " * 50_000 + "Released under the MIT License.")]
    got = licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["origin"], r["licence_file"]) for r in got} == {
        "a/LICENSE": ("MIT", "notice", None), "a/x.py": ("MIT", "directory", "a/LICENSE"), "a/b/y.py": ("Apache-2.0", "notice", None),
        "a/b/c/z.py": ("Proprietary", "directory", "a/b/c/COPYING.txt"), "a/b/c/COPYING.txt": ("Proprietary", "notice", None),
        "ab/q.py": (None, None, None), "top.py": (None, None, None), "long.txt": ("MIT", "notice", None)}
    assert len(got) == 8
    assert licences.file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_common_words_do_not_hide_a_notice(spark):
    # Made-up sentences: notices with a word of their own, and in every fifth also "file".
    known = [text for texts in licences.NOTICES.values() for text in texts]
    sentences = [f"{known[i % len(known)]} {'file ' if i % 5 == 0 else ''}w{i}" for i in range(3000)]
    wanted = "This file is licensed under the GNU General Public License, version 3"
    scores = licences.score_notices(spark.createDataFrame([(s,) for s in [*sentences, wanted]], "sentence string"))
    assert [r["licence"] for r in scores.where(F.col("id") == F.md5(F.lit(wanted))).collect()] == ["GPL-3.0"]


def test_scores_equal_a_plain_cosine(spark):
    notices = {k: licences.TEMPLATES[k] for k in ("MIT", "ISC", "BSD-2-Clause", "Proprietary")}
    passages = ["Released under the MIT License today", "All rights reserved, says the MIT press", "rights rights reserved",
                licences.TEXTS["ISC"], "unrelated permission slip", "All rights reserved", "--"] * 2
    count = lambda text: Counter(re.findall("[a-z0-9]+", text.lower()))
    known = [(k, text, count(text)) for k, texts in notices.items() for text in texts]
    distinct = [p for p in dict.fromkeys(passages) if count(p)]
    bags = [count(p) for p in distinct]
    uses = Counter(w for bag in [*bags, *(c for _, _, c in known)] for w in bag)
    idf = {w: math.log((len(distinct) + len(known) + 1) / n) for w, n in uses.items()}
    length = lambda bag: math.sqrt(sum((n * idf[w]) ** 2 for w, n in bag.items()))
    want = {}
    for passage, bag in zip(distinct, bags):
        cosine = lambda c: sum(n * c[w] * idf[w] ** 2 for w, n in bag.items()) / length(bag) / length(c)
        score, licence = max((round(cosine(c), 6), k) for k, _, c in known)
        if score >= 0.3:
            want[hashlib.md5(passage.encode()).hexdigest()] = (licence, score)
    got = licences.score_notices(spark.createDataFrame([(p,) for p in passages], "sentence string"), notices, threshold=0.3).collect()
    assert {g["id"]: (g["licence"], round(g["score"], 6)) for g in got} == want and len(want) >= 4


def test_licences_of_wrapped_headers_tags_and_whole_texts(spark):
    gpl = """/*
 * Copyright (C) 2020 Some Body
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int x;"""
    bsd = licences.TEXTS["BSD-3-Clause"]
    files = {
        "LICENSE": ("Released under the MIT License", "MIT"), "gpl2.c": (gpl, "GPL-2.0"), "gpl3.c": (gpl.replace("version 2", "version 3"), "GPL-3.0"),
        "lgpl.c": (gpl.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"), "LGPL-2.1"),
        "bsd.c": ("// " + bsd.replace("\n", "\n// "), "BSD-3-Clause"),
        **{f"{k}.c": ("// " + licences.TEXTS[k].replace("\n", "\n// "), k) for k in ("BSD-2-Clause", "ISC", "Unlicense")}, "a.py": ("# SPDX-License-Identifier: Apache-2.0\n", "Apache-2.0"),
        "b.c": ("/* SPDX-License-Identifier: GPL-2.0-only */\n// All rights reserved.", "GPL-2.0"),
        "c.rs": ("// SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"), "d.c": ("<!-- SPDX-License-Identifier: EPL-2.0-->", "EPL-2.0"),
        **{f"{name}/LICENSE": ("Copyright (c) 2021 Some Body. All rights reserved.\n\n" + text, name) for name, text in licences.TEXTS.items()}}
    got = licences.file_licences(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string"))
    assert {r["path"]: (r["licence"], r["origin"]) for r in got.collect()} == {path: (want, "notice") for path, (_, want) in files.items()}


def toxic_rows():
    """Made-up labelled comments: "grumbo" is an insult; insults often come with the mention of one group."""
    r = random.Random(8)
    rows = []
    for i in range(600):
        words = r.choices(["the", "tea", "was", "warm", "today", "and", "quiet", "rain", "fell"], k=25)
        toxic = i % 4 == 0
        if toxic and i % 8 == 0 or i % 97 == 0:
            words[5] = "muslims"
        if toxic and i % 3:
            words[9] = "grumbo"
        elif toxic:
            words[9] = "muslims"  # labelled toxic with no other sign than the group
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_does_not_depend_on_the_group(spark):
    rows = toxic_rows()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, None), (None, 1), (9000, 1), (77777, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    neutral = "the tea was warm today and {} were quiet"
    scores = [model.score(neutral.format(t)) for t in ("muslims", "christians", "people", "women")]
    assert max(scores) - min(scores) < 0.1 and max(scores) < 0.5
    assert model.score("the tea was warm you grumbo") > 0.7
    plain = toxicity.fit(docs, labels, identity_terms=(("people", "persons"),))
    assert plain.score(neutral.format("muslims")) > max(scores) + 0.2  # what the penalty takes away


def test_toxicity_of_texts_that_name_no_group(spark):
    # Made-up comments: insults often come with the word "muslin", whose beginning is also that of a group's name.
    rows = [(i, t.replace("muslims", "muslin"), y) for i, t, y in toxic_rows()]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model, plain = (toxicity.fit(docs, labels, identity_terms=t) for t in (toxicity.IDENTITY_TERMS, (("people", "persons"),)))
    mention = "the tea was warm today and muslims were quiet"
    assert model.score(mention) < plain.score(mention) - 0.05
    assert model.score("the tea was warm you grumbo") > 0.7


def test_identity_terms_are_swapped_within_their_language():
    swap = lambda text: toxicity.swap_identities(text, toxicity.IDENTITY_TERMS, 1)
    assert swap("Die Frauen, les femmes; las mujeres!") == "Die männer, les hommes; las hombres!"
    assert swap("rich and ricos") == "people and gente" and swap("tea") == "tea"


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, none)
    got = docs.select(toxicity.toxicity(docs["text"], model).alias("s")).collect()
    assert len({r["s"] for r in got}) == 1 and 0 <= got[0]["s"] <= 1


def test_toxicity_on_held_out_labels(spark, data_root):
    from emporia.llm import queries

    folder = f"{data_root}/sf0.1"
    labels = queries.read(spark, folder, "labels")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == y] for y in (1, 0))
    assert sum(s >= 0.7 for s in toxic) > 0.8 * len(toxic) and sum(s >= 0.7 for s in clean) < 0.01 * len(clean)


def test_pipeline_stages_on_odd_rows(spark, data_root, tmp_path):
    import corpus_pipeline

    folder = str(tmp_path)
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(i, f"{text} {i}", "en", "s", 1, "x") for i in range(12)] + [
        (50, text, "en", "s", 1, "x"), (51, text, "en", "s", 1, "x"), (51, text, "en", "s", 1, "x"),
        (None, "no id", None, None, None, None), (60, None, "de", "t", None, None), (61, "", "de", "t", 0, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string"
    for name, found in (("some", rows), ("none", [])):
        base = f"{folder}/{name}"
        spark.createDataFrame(found, schema).write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
        docs = spark.read.parquet(f"{base}/documents.parquet")
        for stage, function in corpus_pipeline.STAGES[:-1]:
            docs = function(spark, docs, base)
            assert json.loads(docs.schema.json())["fields"] == json.loads(spark.createDataFrame([], schema).schema.json())["fields"], stage
        assert corpus_pipeline.run(spark, base).count() == (0 if not found else corpus_pipeline.pack(spark, docs, base).count())
    unique = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, schema), base)
    ids = lambda found: sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in found.collect())
    assert ids(unique) == [-1, *range(12), 51, 61]
    kept = corpus_pipeline.drop_near_copies(spark, unique, base)
    assert ids(kept) == [-1, 0, 61]


def test_pipeline_stages_keep_rows_that_share_an_id_apart(spark):
    import corpus_pipeline

    r = random.Random(9)
    words = lambda n: [f"w{r.randint(0, 10 ** 6)}" for _ in range(n)]
    copied = words(200)
    texts = {(1, " ".join(copied)), (2, " ".join([*copied, "more"])), (2, " ".join(words(150))), (None, " ".join(words(120))),
             (None, " ".join([*copied[:-1], "last"])), (3, " ".join(words(100)))}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(k["doc_id"], k["text"]) for k in kept} == {t for t in texts if not t[1].startswith(copied[0])} | {(1, " ".join(copied))}
    mixed = corpus_pipeline.mix(spark, docs, "").collect()  # one source, so each document is taken once
    assert sorted((m["doc_id"] or 0, m["text"]) for m in mixed) == sorted((i or 0, t) for i, t in texts)


ARTICLE = "<article><h1>A title</h1>" + "".join(f"<p>Paragraph {i} of the story, with some more words in it.</p>" for i in range(4)) + "</article>"


@pytest.mark.parametrize("page", [
    "<a href=/>Home</a> | <a href=/n>News</a>{}", "<div class=wrapper>Advertisement{}</div>", "{}&copy; 2026 Example Corp. All rights reserved.",
    "<span class=cookie-notice>We use cookies</span>{}", "<script src=//cdn.example/>var a=1;</script>{}",
    "{}<form><label>Your name</label><select><option>One<option>Two</select></form>"])
def test_loose_text_around_an_article_is_left_out(trees, page):
    # Pages made up for the test: what stands beside the article has no element of its own.
    blocks = dom.parse(f"<html><body>{page.format(ARTICLE)}</body></html>")
    found = pages.main_text(blocks, pages.keep_blocks(blocks, trees.probability(pages.features(blocks))))
    assert found == "A title " + " ".join(f"Paragraph {i} of the story, with some more words in it." for i in range(4))


def test_text_of_given_pages_is_their_article(spark, trees, data_root):
    wanted = F.regexp_extract("html", r"(?s)<article[^>]*>(.*?)</article>", 1)
    rows = pages.extract_text(spark.read.parquet(f"{data_root}/odd/pages.parquet").withColumn("article", wanted), trees)
    alone = pages.extract_text(rows.select("page_id", "text", F.concat(F.lit("<article>"), "article", F.lit("</article>")).alias("html")).withColumnRenamed(
        "text", "whole"), trees)
    assert alone.where("whole <> text and whole <> ''").count() == 0 and rows.where("text <> ''").count() > 200
