"""Document fingerprints: packed one-permutation MinHash of word shingles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from emporia.llm import minhash
from emporia.llm.shingles import chunks, shingle_sets

SHINGLE_WORDS = 5
BINS = 512
BITS = 4


def fingerprint(text: Column, words: int = SHINGLE_WORDS, bins: int = BINS, bits: int = BITS) -> Column:
    """Hex fingerprint of a text column over its ``words``-word shingles.

    Equal texts have equal fingerprints, and so have texts that differ only in
    the case of A-Z or in white space.  A text without words, or null, has the
    empty fingerprint.
    """

    @pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        texts, out = texts.fillna("").tolist(), []
        for start, end in chunks(texts):
            for shingles in shingle_sets(texts[start:end], words):
                packed = minhash.low_bits(minhash.signature(shingles, bins), bits) if len(shingles) else b""
                out.append(packed.hex())
        return pd.Series(out, dtype=object)

    return of(text)


def likeness(a: Column, b: Column, bits: int = BITS) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two hex fingerprints of the same kind."""

    @pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([minhash.estimate(bytes.fromhex(x), bytes.fromhex(y), bits)
                          for x, y in zip(left.fillna(""), right.fillna(""))], dtype=float)

    return of(a, b)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The rows of ``docs`` with one more column, the text's fingerprint."""
    return docs.withColumn(name, fingerprint(F.col(text)))
