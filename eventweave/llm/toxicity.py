"""Toxicity scores from non-negative positive-unlabelled learning.

Confirmed toxic texts are the positives; all other text is unlabelled, toxic
text included.  With the share of toxic text known (the class prior), the risk
on clean text is that on unlabelled text minus the share's risk on positives.
A flexible model can push this difference below zero, which means that it has
learnt the sample by heart; steps then go back up instead.

The model is linear over words that stand out in the positives and over how
densely such word beginnings occur.  It is fitted in numpy on bounded samples, and every
document is scored where it lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.scratch import text_key, whole_text
from eventweave.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")
KNOWN_WORDS = 400_000
LEAST_Z = 4.5
STRETCH = 50  # words in which one telling beginning counts fully


def features_of(word: str) -> tuple[str, ...]:
    """A word, and its first four and five letters marked as beginnings."""
    return (word, *(word[:n] + "-" for n in (4, 5) if len(word) >= n))


def word_counts(text: str) -> Counter:
    """In how many distinct sentences of a text each word occurs, in lower case."""
    sentences = set(SENTENCE_END.split(text.lower()))
    return Counter(word for sentence in sentences for word in set(WORD.findall(sentence)))


def text_features(
    text: str, of_word: Callable[[str], tuple[str, ...]] = features_of
) -> dict[str, float]:
    """The features of a text with values up to 1.

    A word counts fully wherever it occurs.  A beginning counts by how often it
    occurs for the length of the text, since in a long text some words begin
    like a telling one by chance.
    """
    words = word_counts(text)
    found: Counter = Counter()
    for word, n in words.items():
        for feature in of_word(word):
            found[feature] += n
    usual = STRETCH / (words.total() + STRETCH)
    return {f: min(1.0, n * usual) if f.endswith("-") else 1.0 for f, n in found.items()}


def sentence_counts(texts: list[str]) -> tuple[Counter, int]:
    """In how many distinct sentences each feature occurs, and the words in all of them.

    Copied passages count once, so their words don't pass for a pattern.
    """
    sentences = {part for text in texts for part in SENTENCE_END.split(text) if part}
    counts: Counter = Counter()
    total = 0
    for sentence in sentences:
        words = set(WORD.findall(sentence.lower()))
        total += len(words)
        counts.update({f for word in words for f in features_of(word)})
    return counts, total


def telling_features(
    positive: list[str], unlabelled: list[str], most: int = 2000, least_z: float = LEAST_Z
) -> list[str]:
    """Features more frequent in positives than chance explains, the clearest first."""
    (p, all_p), (u, all_u) = sentence_counts(positive), sentence_counts(unlabelled)
    names = [name for name, n in p.items() if n >= 3]
    if not names:
        return []
    a = np.array([p[n] for n in names]) + 0.5
    b = np.array([u[n] for n in names]) + 0.5
    odds = np.log(a / (all_p + 1 - a)) - np.log(b / (all_u + 1 - b))
    z = odds / np.sqrt(1 / a + 1 / b)
    order = [i for i in np.argsort(-z, kind="stable")[:most] if z[i] >= least_z]
    return [names[i] for i in order]


def fit(
    positive: list[str],
    unlabelled: list[str],
    prior: float,
    steps: int = 400,
    rate: float = 0.05,
    decay: float = 3e-4,
) -> tuple[dict[str, float], float]:
    """Weights and bias of a linear model with least non-negative PU risk (logistic loss)."""
    names = telling_features(positive, unlabelled)
    column = {name: i for i, name in enumerate(names)}

    def table(texts):
        out = np.zeros((len(texts), len(names) + 1), np.float32)
        out[:, -1] = 1
        for row, text in enumerate(texts):
            for feature, value in text_features(text).items():
                if feature in column:
                    out[row, column[feature]] = value
        return out

    p, u = table(positive), table(unlabelled)
    weights = np.zeros(len(names) + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = p @ weights, u @ weights
        toxic_p, toxic_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        clean = u.T @ toxic_u / len(u) - prior * (p.T @ toxic_p) / len(p)
        if clean_risk < 0:
            slope = -clean
        else:
            slope = clean + prior * (p.T @ (toxic_p - 1)) / len(p)
        slope = slope + decay * np.r_[weights[:-1], 0].astype(np.float32)
        # Adam keeps the step size independent of how rare a feature is.
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return dict(zip(names, weights[:-1].tolist(), strict=True)), float(weights[-1])


def _scores(weights: Mapping[str, float], bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}

        def telling(word: str) -> tuple[str, ...]:
            if word not in known:
                known[word] = tuple(f for f in features_of(word) if f in weights)
            return known[word]

        for batch in batches:
            scores = []
            for text in batch["text"]:
                if len(known) > KNOWN_WORDS:
                    known.clear()
                found = text_features(text.as_py(), telling)
                scores.append(bias + sum(weights[f] * found[f] for f in sorted(found)))
            scores = 1 / (1 + np.exp(-np.clip(scores, -60, 60)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], batch["held_out"], pa.array(scores, pa.float64())],
                ["doc_id", "text_key", "held_out", "score"],
            )

    return run


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    positives: int = 2000,
    unlabelled: int = 6000,
) -> DataFrame:
    """Score every document; labels are learnt from three quarters of the ids.

    At most ``positives`` toxic and ``unlabelled`` other texts, picked by the
    hashes of their ids and then their own, are read for training.  The class prior is the toxic
    share of all labels outside the held-out quarter.  Null labels are ignored.
    Without any toxic label every score is 0.

    A null or empty text gets the score of a text without telling words.
    Repeated rows are scored alike, a null ``doc_id`` is not held out, and other
    columns are ignored.  Returns ``doc_id, text_key, held_out, score,
    predicted``.
    """
    rows = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        text_key(docs).alias("text_key"),
        whole_text(docs).alias("text"),
    )
    usable = labels.where(~is_held_out(labels["doc_id"]) & labels["toxic"].isNotNull())
    counts = usable.agg(F.count(F.lit(1)).alias("all"), F.sum("toxic").alias("toxic")).first()

    def sample(ids: DataFrame, most: int) -> list[str]:
        picked = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        # An id can have many rows.  Copies of one text count once.
        texts = rows.join(F.broadcast(picked), "doc_id").select("text_key", "text").distinct()
        return sorted(row.text for row in texts.orderBy("text_key", "text").limit(most).collect())

    positive = sample(usable.where("toxic = 1"), positives) if counts["toxic"] else []
    weights, bias = {}, -60.0
    if positive:
        other = sample(rows.where(~is_held_out(rows["doc_id"])), unlabelled)
        prior = min(max(counts["toxic"] / counts["all"], 0.001), 0.9)
        weights, bias = fit(positive, other or [""], prior)
    scored = rows.withColumn("held_out", is_held_out(rows["doc_id"])).mapInArrow(
        _scores(weights, bias), "doc_id bigint, text_key bigint, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``."""
    return toxicity_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).drop("text_key")
