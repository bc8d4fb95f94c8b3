"""Token counts that follow edits without encoding a whole text again.

A text is cut into runs of words.  A segment tree over the runs holds their
token counts, so its root is the text's count.  An edit encodes the runs it
touches, one character of context on either side included, and updates the sums
above them.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from emporia.llm.tokens import PartEncoder, part_encoder, tokenizer_path

RUN_CHARS = 256
_BLANK = re.compile(r"[ \n]")


def cut_runs(text: str) -> list[int]:
    """Lengths of the runs; each ends behind a blank, so no token spans two of them."""
    lengths, start = [], 0
    while start < len(text):
        blank = _BLANK.search(text, start + RUN_CHARS)
        end = blank.end() if blank else len(text)
        lengths.append(end - start)
        start = end
    return lengths


class CountTree:
    """Token counts of a text's runs and their sums; node 1 is the root, node i has children 2i and 2i+1."""

    def __init__(self, lengths: list[int], sums: list[int]):
        self.lengths, self.sums = lengths, sums

    @classmethod
    def over(cls, lengths: list[int], counts: list[int]) -> CountTree:
        leaves = 1
        while leaves < len(counts):
            leaves *= 2
        levels = [np.array(counts + [0] * (leaves - len(counts)), np.int64)]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
        return cls(lengths, [0, *np.concatenate(levels[::-1]).tolist()])

    @classmethod
    def build(cls, text: str, encoder: PartEncoder) -> CountTree:
        lengths = cut_runs(text)
        ends = np.cumsum([0, *lengths]).tolist()
        return cls.over(lengths, [encoder.count(text[a:b]) for a, b in zip(ends, ends[1:])])

    @property
    def total(self) -> int:
        return self.sums[1]

    def replace(self, text: str, start: int, end: int, new: str, encoder: PartEncoder) -> tuple[CountTree, str, int]:
        """The tree and text after ``text[start:end]`` became ``new``, and how many characters were encoded."""
        ends = np.cumsum([0, *self.lengths])
        first = max(int(np.searchsorted(ends, max(start - 1, 0), side="right")) - 1, 0)
        last = min(int(np.searchsorted(ends, end, side="right")), len(self.lengths))  # one behind the last run
        left = int(ends[min(first, len(self.lengths))])
        while True:
            right = int(ends[last])
            region = text[left:start] + new + text[end:right]
            if last == len(self.lengths) or region[-1:] in (" ", "\n") or not region:
                break
            last += 1  # the blank behind the last run went; its last word now joins the next run
        cut = cut_runs(region)
        cut_ends = np.cumsum([0, *cut]).tolist()
        counts = [encoder.count(region[a:b]) for a, b in zip(cut_ends, cut_ends[1:])]
        edited = text[:left] + region + text[right:]
        room = last - first
        leaves = len(self.sums) // 2
        if len(cut) <= room:
            cut, counts = cut + [0] * (room - len(cut)), counts + [0] * (room - len(counts))
            self.lengths[first:last] = cut
            for i, count in enumerate(counts, leaves + first):
                change = count - self.sums[i]
                while change and i:
                    self.sums[i] += change
                    i >>= 1
            return self, edited, len(region)
        old = self.sums[leaves:leaves + len(self.lengths)]
        tree = CountTree.over(self.lengths[:first] + cut + self.lengths[last:], old[:first] + counts + old[last:])
        return tree, edited, len(region)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Adds ``counts`` to documents: n_tokens and the tree (run_chars, sums) that later edits update.

    ``docs`` needs ``text``; a null text counts as empty and has no tokens.  An
    existing ``counts`` column is replaced.  The tokenizer must drop white space,
    so that no token spans two runs; any other file is refused.
    """
    path = tokenizer_path(tokenizer)
    if not part_encoder(path).joins:
        raise ValueError(f"{path} keeps white space, so its tokens cannot be counted run by run")

    @pandas_udf("n_tokens long, run_chars array<int>, sums array<int>")
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [CountTree.build(t, part_encoder(path)) for t in texts]
        return pd.DataFrame({"n_tokens": [t.total for t in trees], "run_chars": [t.lengths for t in trees],
                             "sums": [t.sums for t in trees]})

    return docs.withColumn("counts", build(F.coalesce("text", F.lit(""))))


def recount_tokens(docs: DataFrame, edits: str = "edits", tokenizer: str | None = None) -> DataFrame:
    """Applies ``edits`` to counted documents and brings ``text`` and ``counts`` up to date.

    ``docs`` has text, counts (of :func:`count_tokens`) and an array column of
    (start, end, replacement): ascending, not overlapping character ranges of
    the text, which is cut at its end where they reach beyond.  Null edits change
    nothing.  Adds ``encoded_chars``, the characters that were encoded again.
    """
    path = tokenizer_path(tokenizer)

    @pandas_udf("text string, n_tokens long, run_chars array<int>, sums array<int>, encoded_chars long")
    def update(texts: pd.Series, counts: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        out = []
        for text, lengths, sums, edits in zip(texts, counts["run_chars"], counts["sums"], changes):
            tree, encoded, length = CountTree(list(map(int, lengths)), list(map(int, sums))), 0, len(text)
            for edit in reversed(edits if edits is not None else []):
                start = min(edit["start"], length)
                end = min(max(edit["end"], start), length)
                tree, text, chars = tree.replace(text, start, end, edit["replacement"] or "", part_encoder(path))
                encoded += chars
            out.append((text, tree.total, tree.lengths, tree.sums, encoded))
        return pd.DataFrame(out, columns=["text", "n_tokens", "run_chars", "sums", "encoded_chars"])

    done = docs.withColumn("_new", update(F.coalesce("text", F.lit("")), F.col("counts"), F.col(edits)))
    return done.withColumns({
        "text": F.col("_new.text"), "counts": F.struct("_new.n_tokens", "_new.run_chars", "_new.sums"),
        "encoded_chars": F.col("_new.encoded_chars")}).drop("_new")
