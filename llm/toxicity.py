"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody labels a whole corpus. What exists is a set of documents that people
confirmed as toxic, and a mass of text of unknown kind. Treating the unknown text
as clean teaches a model to miss what the reviewers missed. The classifiers here
minimise the non-negative positive-unlabelled risk instead: the loss of unlabelled
text as "clean", less the share of that loss that the toxic documents hidden in it
(the class prior) account for, held at zero or above so that the model cannot gain
by overfitting the correction.

Texts are described by their words and the first letters of those words, hashed. A feature
weighs as much as the share of the text that it makes up, so one chance word in a long text says
little. Training runs in numpy on a bounded sample. Scoring is one pass over the
documents, with no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value

ship_by_value(__name__)

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)
FEATURE_SPACE = 1 << 22
#: Share of a text's words from which on a feature counts in full.
FULL_SHARE = 0.02
#: A worker forgets its word cache at this size, so that its memory stays bounded.
CACHE_WORDS = 100_000
FEATURE = np.dtype([("feature", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class Settings:
    """Bounds of the training sample, and how the classifiers are fitted."""

    max_toxic: int = 3_000
    max_unlabelled: int = 6_000
    min_toxic_documents: int = 4
    min_lift: float = 3.0
    min_surplus: float = 5.0
    classifiers: int = 3
    share: float = 0.8
    steps: int = 400
    learning_rate: float = 0.05
    l2: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features with one weight each (sorted by feature), and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings, which catch inflected and compound forms."""
    parts = [word + "$"] + [word[:n] for n in STEM_LENGTHS if len(word) >= n]
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURE_SPACE for p in parts]


def text_features(text: str | None, known: dict[str, list[int]]) -> np.ndarray:
    """Sorted distinct features of a text with their values (0 to 1); ``known`` caches those of words."""
    words = WORD.findall((text or "").lower())
    found, times = [], []
    for word, n in Counter(words).items():
        own = known.get(word)
        if own is None:
            if len(known) >= CACHE_WORDS:
                known.clear()
            own = known[word] = word_features(word)
        found += own
        times += [n] * len(own)
    feature, at = np.unique(np.array(found, np.int32), return_inverse=True)
    out = np.empty(len(feature), FEATURE)
    out["feature"] = feature
    out["value"] = np.minimum(1, np.bincount(at, times, len(feature)) / (FULL_SHARE * max(1, len(words))))
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def _select(toxic: list[np.ndarray], unlabelled: list[np.ndarray], s: Settings) -> np.ndarray:
    """Features clearly commoner in toxic documents than in the corpus."""
    in_toxic, counts = np.unique(np.concatenate(toxic)["feature"], return_counts=True)
    corpus = np.bincount(np.concatenate(unlabelled)["feature"], minlength=FEATURE_SPACE)[in_toxic]
    rate = counts / len(toxic)
    usual = (corpus + 0.5) / (len(unlabelled) + 1.0)
    expected = usual * len(toxic)
    surplus = (counts - expected) / np.sqrt(expected)  # in standard deviations of a chance count
    enough = counts >= min(s.min_toxic_documents, len(toxic))
    return in_toxic[enough & (rate >= s.min_lift * usual) & (surplus >= s.min_surplus)]


def _rows(texts: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every selected feature that a text has."""
    flat = np.concatenate(texts)
    at = np.searchsorted(features, flat["feature"])
    hit = (at < len(features)) & (features[np.minimum(at, len(features) - 1)] == flat["feature"])
    return np.repeat(np.arange(len(texts)), [len(t) for t in texts])[hit], at[hit], flat["value"][hit].astype(float)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, settings: Settings = Settings()) -> ToxicityModel:
    """Fit the classifiers, each on a random share of the sample, and average them.

    ``prior`` is the share of toxic documents in the corpus. Without toxic examples the
    model scores every text with the prior.
    """
    prior = float(np.clip(prior, 1e-4, 0.95))
    base = float(np.log(prior / (1 - prior)))
    none = ToxicityModel(np.array([], np.int32), np.array([], np.float64), base)
    if not toxic or not unlabelled or not sum(map(len, toxic)):
        return none
    # Copies of one toxic text say nothing new about its words.
    features = _select(list({t.tobytes(): t for t in toxic}.values()), unlabelled, settings)
    if not len(features):
        return none
    n_t, n_u = len(toxic), len(unlabelled)
    row, col, value = _rows([*toxic, *unlabelled], features)
    starts = np.searchsorted(row, np.arange(n_t + n_u + 1))
    mean = np.zeros(len(features) + 1)
    for seed in range(settings.classifiers):
        rng = np.random.default_rng(seed)
        w = np.zeros(len(features) + 1)  # the intercept is last
        w[-1] = base
        m, v = np.zeros_like(w), np.zeros_like(w)
        t = rng.permutation(n_t)[: max(1, int(settings.share * n_t))]
        u = n_t + rng.permutation(n_u)[: max(1, int(settings.share * n_u))]
        docs = np.concatenate([t, u])
        sizes = starts[docs + 1] - starts[docs]
        local = np.repeat(np.arange(len(docs)), sizes)
        at = np.arange(sizes.sum()) + np.repeat(starts[docs] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        cols, values = col[at], value[at]
        for step in range(1, settings.steps + 1):
            z = np.bincount(local, w[cols] * values, len(docs)) + w[-1]
            p, loss = _sigmoid(z), np.logaddexp(0, z)  # the loss of each text as "clean"
            hidden = loss[len(t) :].mean() - prior * loss[: len(t)].mean()
            if hidden >= 0:
                g = np.r_[np.full(len(t), -prior / len(t)), p[len(t) :] / len(u)]
            else:  # the correction overshot: step back out of it
                g = np.r_[prior * p[: len(t)] / len(t), -p[len(t) :] / len(u)]
            grad = np.bincount(cols, g[local] * values, len(w))
            grad[-1] = g.sum()
            grad[:-1] += settings.l2 * w[:-1]
            m = 0.9 * m + 0.1 * grad
            v = 0.999 * v + 0.001 * grad**2
            w = w - settings.learning_rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            w[-1] = min(w[-1], base)  # a text without any marker is no likelier toxic than the corpus
        mean += w / settings.classifiers
    return ToxicityModel(features, mean[:-1], float(mean[-1]))


def score_texts(model: ToxicityModel, texts: Iterable[str | None], known: dict[str, list[int]] | None = None) -> np.ndarray:
    """Probability of being toxic for each text; an empty text gets what the intercept gives.

    ``known`` caches, for each word, those of its features that the model uses.
    """
    known, margins = {} if known is None else known, []
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))
    for text in texts:
        words, times = WORD.findall((text or "").lower()), Counter()
        for word, n in Counter(words).items():
            own = known.get(word)
            if own is None:
                if len(known) >= CACHE_WORDS:
                    known.clear()
                own = known[word] = [f for f in word_features(word) if f in weights]
            for f in own:
                times[f] += n
        margins.append(model.intercept + sum(weights[f] * min(1, n / (FULL_SHARE * len(words))) for f, n in times.items()))
    return _sigmoid(np.array(margins, float))


def _sample(documents: DataFrame, labels: DataFrame, s: Settings) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features of a hash-ordered sample of toxic and of all documents, bounded by the settings."""
    order = F.xxhash64("doc_id")
    ids = documents.select("doc_id").where("doc_id is not null")
    toxic = ids.join(labels.where("toxic = 1").select("doc_id"), "doc_id", "left_semi").distinct()
    chosen = toxic.orderBy(order, "doc_id").limit(s.max_toxic).withColumn("toxic", F.lit(True))
    chosen = chosen.unionByName(ids.orderBy(order, "doc_id").limit(s.max_unlabelled).withColumn("toxic", F.lit(False)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[int]] = {}
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "features": [text_features(t, known).tobytes() for t in b["text"]]})

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = texts.mapInPandas(describe, "toxic boolean, features binary").collect()
    of = lambda kind: [np.frombuffer(r.features, FEATURE) for r in rows if r.toxic == kind]
    return of(True), of(False)


def train(documents: DataFrame, labels: DataFrame, prior: float | None = None, settings: Settings = Settings()) -> ToxicityModel:
    """Fit a model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only rows with ``toxic = 1`` teach the classifiers; everything else counts as unlabelled.
    The class prior, unless given, is the toxic share of the labelled rows. Null labels and
    null ids are ignored. The sample holds at most ``max_toxic`` and ``max_unlabelled`` texts.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    if prior is None:
        prior = labels.agg(F.avg("toxic")).first()[0]
    toxic, unlabelled = _sample(documents, labels, settings)
    return fit(toxic, unlabelled, 0.01 if prior is None else prior, settings)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of a text column. Null and empty texts get the model's intercept."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[int]] = {}
        for b in batches:
            yield pd.Series(score_texts(model, b, known), dtype="float64")

    return score(text)
