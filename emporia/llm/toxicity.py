"""A toxicity classifier that does not react to the mere mention of a group.

The classifier is a logistic regression over words and word beginnings that
mark toxic texts.  While it is fitted, identity terms in the labelled texts are
swapped for one another, texts without any get a mention of a group, and every
change of the score is penalised, so a term's weight reflects no more than what
all groups have in common.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from emporia.streaming.work import checkpoint_root

THRESHOLD = 0.7
MAX_LABELLED = 12_000
MAX_FEATURES = 500
MIN_EVIDENCE = 9.0
RIDGE = 0.2
SWAP_PENALTY = 50.0
BEGINNINGS = (4, 6)
SWAPS = (1, 16)  # places in the list of identity terms between a term and those it is swapped for
SWAPPED, ADDED = -1, -2  # kinds of rows that hold a change, in place of a label

# Terms that name a group of people, with "people" as the neutral one, in English, German, French and Spanish.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
     "black", "white", "asian", "african", "european", "american", "arab", "gay", "straight", "lesbian", "transgender",
     "immigrants", "refugees", "foreigners", "disabled", "blind", "deaf", "old", "young", "poor", "rich"),
    ("menschen", "frauen", "männer", "mädchen", "jungen", "muslime", "christen", "juden", "hindus", "buddhisten", "atheisten",
     "schwarze", "weiße", "asiaten", "afrikaner", "europäer", "amerikaner", "araber", "schwule", "lesben", "transgender",
     "einwanderer", "flüchtlinge", "ausländer", "behinderte", "blinde", "gehörlose", "alte", "junge", "arme", "reiche"),
    ("gens", "femmes", "hommes", "filles", "garçons", "musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées",
     "noirs", "blancs", "asiatiques", "africains", "européens", "américains", "arabes", "gays", "lesbiennes", "transgenres",
     "immigrés", "réfugiés", "étrangers", "handicapés", "aveugles", "sourds", "vieux", "jeunes", "pauvres", "riches"),
    ("gente", "mujeres", "hombres", "chicas", "chicos", "musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos",
     "negros", "blancos", "asiáticos", "africanos", "europeos", "americanos", "árabes", "gais", "lesbianas", "transgénero",
     "inmigrantes", "refugiados", "extranjeros", "discapacitados", "ciegos", "sordos", "viejos", "jóvenes", "pobres", "ricos"),
)

_WORD = re.compile(r"[^\W\d_]+")


def marks(text: str) -> tuple[Counter, int]:
    """How often each word and word beginning occurs, and the number of words; letter case does not count."""
    words = Counter(_WORD.findall(text.lower()))
    found = Counter(words)
    for word, n in words.items():
        for length in BEGINNINGS:
            if len(word) > length:
                found[word[:length] + "*"] += n
    return found, sum(words.values())


def strength(count: int, words: int) -> float:
    """Occurrences per hundred words, damped; short texts count as thirty words."""
    return math.log1p(100 * count / max(words, 30))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        words = Counter(_WORD.findall(text.lower()))
        total, found = sum(words.values()), {}
        for word, n in words.items():
            if word in self.weights:
                found[word] = found.get(word, 0) + n
            for length in BEGINNINGS:
                if len(word) > length and (start := word[:length] + "*") in self.weights:
                    found[start] = found.get(start, 0) + n
        logit = self.bias + sum(self.weights[m] * strength(n, total) for m, n in found.items())
        return 1.0 / (1.0 + math.exp(-min(max(logit, -30.0), 30.0)))


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...], shift: int) -> str:
    """The text with every identity term replaced by the one ``shift`` places further in its language's list."""
    place = {t: (of, i) for of in reversed(terms) for i, t in enumerate(of)}

    def other(match: re.Match) -> str:
        of, i = place.get(match[0].lower(), ((match[0],), 0))
        return of[(i + shift) % len(of)]

    return _WORD.sub(other, text)


def mention_identity(text: str, terms: tuple[tuple[str, ...], ...]) -> str:
    """The text with one identity term at its end, which depends on the text alone."""
    every = [t for of in terms for t in of]
    return f"{text} {every[zlib.crc32(text.encode('utf-8', 'surrogatepass')) % len(every)]}"


def fit_weights(rows: np.ndarray, labels: np.ndarray, changes: list[np.ndarray], ridge: float = RIDGE,
                swap_penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Logistic regression by Newton's method; the last column of ``rows`` is the constant.

    ``changes`` holds what swapped and what added identity terms change in rows;
    the mean squared score change of each kind is added to the loss.
    """
    rule = np.full(rows.shape[1], ridge)
    rule[-1] = 1e-3
    penalty = np.diag(rule) + swap_penalty * sum(c.T @ c / max(len(c), 1) for c in changes)
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - penalty @ weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _count_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    docs, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            found = marks(text)[0]
            docs.update(found.keys())
            if label:
                toxic.update(found.keys())
    yield pd.DataFrame({"mark": list(docs), "n": list(docs.values()), "toxic": [toxic[m] for m in docs]})


def fit(docs: DataFrame, labels: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
        max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Learns from the texts of ``docs`` whose doc_id has a ``toxic`` label (0 or 1).

    At most ``max_labelled`` documents, chosen by a hash of their id, are used,
    and ``max_features`` marks that set toxic texts apart; only the latter's
    strengths reach the driver.  Null labels, ids and texts are left out; an id
    with both labels counts as toxic.  Without any toxic or any other text every
    score is the same.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # Bounded by max_labelled small rows.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(16).checkpoint()
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel({}, math.log((toxic + 0.5) / (total - toxic + 0.5)))

    share, rate = F.col("toxic") / F.col("n"), toxic / total
    evidence = F.col("n") * (share * F.ln(share / rate)
                             + F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - rate))).otherwise(0.0))
    counted = sample.mapInPandas(_count_marks, "mark string, n long, toxic long").groupBy("mark").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    best = (counted.where((F.col("n") >= 4) & (share > rate)).withColumn("evidence", evidence)
            .where(F.col("evidence") > MIN_EVIDENCE).orderBy(F.desc("evidence"), "mark").limit(max_features))
    features = [r["mark"] for r in best.select("mark").collect()]
    place = {m: i for i, m in enumerate(features)}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def strengths(text: str) -> dict[int, float]:
            found, words = marks(text)
            return {place[m]: strength(n, words) for m, n in found.items() if m in place}

        for batch in batches:
            out = []
            for text, label in zip(batch["text"], batch["toxic"]):
                own = strengths(text)
                out.append((int(label), list(own), list(own.values())))
                altered = {swap_identities(text, identity_terms, shift) for shift in SWAPS} - {text}
                kind = SWAPPED if altered else ADDED
                for counterfactual in sorted(altered) or [mention_identity(text, identity_terms)]:
                    other = strengths(counterfactual)
                    change = {i: own.get(i, 0.0) - other.get(i, 0.0) for i in own.keys() | other.keys()}
                    out.append((kind, list(change), list(change.values())))
            yield pd.DataFrame(out, columns=["label", "at", "value"])

    measured = sample.mapInPandas(measure, "label int, at array<int>, value array<double>").collect()
    kind = np.array([r["label"] for r in measured])

    def matrix(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros((chosen.sum(), len(features) + 1))
        for i, at in enumerate(np.flatnonzero(chosen)):
            out[i, measured[at]["at"]] = measured[at]["value"]
        return out

    rows = matrix(kind >= 0)
    rows[:, -1] = 1.0
    weights = fit_weights(rows, kind[kind >= 0], [matrix(kind == SWAPPED), matrix(kind == ADDED)])
    return ToxicityModel(dict(zip(features, weights[:-1].tolist())), float(weights[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of whole texts; a null text scores as an empty one."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(F.coalesce(text, F.lit("")))
