"""Main text of web pages, by gradient-boosted trees over the page's blocks.

A block is main text if it, or a block inside it, belongs to the article.  The
trees give each block a probability; the decision for a page is then taken for
all blocks together, so that no block is kept inside one that is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import dom
from emporia.llm.layouts import MAIN, Layouts

TRAINING_PAGES = 2500
PAGES_PER_SEED = 50
TREES = 14
DEPTH = 6
STEP = 0.5
BATCH_CHARS = 4_000_000

# Names that sites give to the parts of a page, in tags, classes, ids and roles.
GROUPS = {
    "main": "article main content contents post entry story text body",
    "menu": "nav navbar menu navigation breadcrumb breadcrumbs toc tabs pagination pager",
    "header": "header masthead topbar branding logo",
    "footer": "footer copyright colophon legal bottom contentinfo",
    "side": "aside side sidebar widget rail related recommended popular trending complementary",
    "notice": "cookie cookies consent gdpr notice alert popup modal newsletter subscribe paywall dialog",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promoted",
    "form": "form search login signup register button select fieldset",
    "comments": "comment comments respond reply replies discussion disqus",
    "share": "share sharing social follow tags",
}
_GROUP_OF = {name: i for i, names in enumerate(GROUPS.values()) for name in names.split()}
TEXT_TAGS = ("text", "p", "h1", "h2", "li", "ul", "div", "table")


def features(blocks: list[dom.Block]) -> np.ndarray:
    """One row per block: text amounts and densities, position, names of itself and of what it lies in."""
    n = len(blocks)
    parent = np.array([b.parent for b in blocks])
    chars = np.array([sum(len(t.strip()) for _, t in b.texts) for b in blocks], float)
    points = np.array([sum(t.count(",") + t.count(".") for _, t in b.texts) for b in blocks], float)
    links = np.array([b.link_chars for b in blocks], float)
    elements = np.array([b.elements + 1 for b in blocks], float)
    own_chars = chars.copy()
    place, siblings, alike = np.zeros(n), np.zeros(n), np.zeros(n)
    own, inside = np.zeros((n, len(GROUPS))), np.zeros((n, len(GROUPS)))
    kinds: dict[tuple[int, str], int] = {}
    for i, b in enumerate(blocks):
        for name in (b.tag, *b.tokens):
            if name in _GROUP_OF and b.tag not in ("page", "html", "body"):
                own[i, _GROUP_OF[name]] = 1
        if i:
            inside[i] = np.maximum(inside[b.parent], own[b.parent])
            place[i] = siblings[b.parent]
            siblings[b.parent] += 1
            kinds[b.parent, b.tag] = kinds.get((b.parent, b.tag), 0) + 1
    for i in range(n - 1, 0, -1):  # children come after their parents
        for total in (chars, points, links, elements):
            total[parent[i]] += total[i]
        alike[i] = kinds[blocks[i].parent, blocks[i].tag]
    up = np.maximum(parent, 0)
    some = np.maximum(chars, 1)
    columns = [np.log1p(chars), np.log1p(own_chars), chars / max(chars[0], 1), chars / some[up], chars / elements, links / some,
               points / some, [b.depth for b in blocks], place, siblings[up], siblings, alike,
               *[[b.tag == t for b in blocks] for t in TEXT_TAGS]]
    # Whether any name at all speaks against main text is the first thing to ask; each single name is rare.
    against = [own[:, 1:].max(axis=1), inside[:, 1:].max(axis=1)]
    return np.column_stack([*columns, *against, own, inside]).astype(np.float32)


def keep_blocks(blocks: list[dom.Block], probability: np.ndarray) -> np.ndarray:
    """The likeliest choice of kept blocks in which every kept block lies in kept blocks."""
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    gain = np.log(p / (1 - p))  # of keeping a block, over dropping it with all it holds
    for i in range(len(blocks) - 1, 0, -1):
        gain[blocks[i].parent] += max(gain[i], 0.0)
    kept = gain > 0
    for i in range(1, len(blocks)):
        kept[i] &= kept[blocks[i].parent]
    return kept


def main_text(blocks: list[dom.Block], kept: np.ndarray) -> str:
    pieces = sorted(t for b, keep in zip(blocks, kept) if keep for t in b.texts)
    return " ".join(" ".join(t for _, t in pieces).split())


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays; a leaf points to itself."""

    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, model) -> Trees:
        """Reads a fitted model's printed form."""
        rows, roots = [], []

        def grow(lines: Iterator[str], weight: float) -> int:
            line, at = next(lines), len(rows)
            if leaf := re.match(r"Predict: (\S+)", line):
                rows.append((0, np.inf, at, at, weight * float(leaf[1])))
                return at
            feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            rows.append(None)
            below = grow(lines, weight)
            next(lines)  # "Else"
            rows[at] = (int(feature), float(limit), below, grow(lines, weight), 0.0)
            return at

        for tree, weight in zip(model.trees, model.treeWeights):
            roots.append(grow((x.strip() for x in tree.toDebugString.split("\n")[1:] if x.strip()), weight))
        return cls(*(np.array(c) for c in zip(*rows)), np.array(roots))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[each, self.feature[at]] <= self.limit[at], self.below[at], self.above[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-2 * total))


def labelled_blocks(pages: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of made-up pages."""
    layouts, rows, labels = Layouts(seed), [], []
    for _ in range(pages):
        blocks = dom.parse(layouts.page())
        label = np.array([any(t.lstrip().startswith(MAIN) for _, t in b.texts) for b in blocks], float)
        for i in range(len(blocks) - 1, 0, -1):
            label[blocks[i].parent] = max(label[blocks[i].parent], label[i])
        rows.append(features(blocks))
        labels.append(label)
    return np.concatenate(rows), np.concatenate(labels)


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Fits the trees to blocks of ``pages`` made-up pages with known main text."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"].tolist():
                rows, labels = labelled_blocks(PAGES_PER_SEED, seed)
                yield pd.DataFrame({"row": list(rows.astype(float)), "label": labels})

    table = spark.range(0, pages // PAGES_PER_SEED, numPartitions=4).mapInPandas(make, "row array<double>, label double")
    table = table.select(array_to_vector("row").alias("features"), "label").persist()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1).fit(table)
    table.unpersist()
    return Trees.of(model)


def extract_text(pages: DataFrame, trees: Trees, html: str = "html") -> DataFrame:
    """Adds ``text``, the article without the page around it, to a table of pages.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  White space inside a block becomes
    one space, and so does a block's end.  A null or empty page has an empty text.
    """

    def decide(batch: list[list[dom.Block]]) -> list[str]:
        chance = trees.probability(np.concatenate([features(b) for b in batch]))
        ends = np.cumsum([0, *map(len, batch)])
        return [main_text(b, keep_blocks(b, chance[s:e])) for b, s, e in zip(batch, ends, ends[1:])]

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        out, held, size = [], [], 0
        for source in sources:
            held.append(dom.parse(source))
            size += len(source)
            if size > BATCH_CHARS:
                out += decide(held)
                held, size = [], 0
        return pd.Series(out + (decide(held) if held else []), dtype=object)

    return pages.withColumn("text", extract(F.coalesce(html, F.lit(""))))
