"""Score documents for toxicity from labels of whole documents.

Only documents are labelled, but a few sentences make one toxic. Each sentence gets a
probability from its words and their beginnings (inflected languages vary the endings), and a document is toxic if any sentence is: the noisy-or of
its sentences. A sentence without a weighted word adds nothing to it, so the length of a
text is no sign by itself. The word weights are fitted so that this noisy-or meets the document
labels; afterwards the same weights point out the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")

# Most labelled documents of either class that the fit reads, chosen by a hash of their id.
MAX_TOXIC = 1_000
MAX_CLEAN = 2_000
# Lengths of word beginnings that have a weight of their own.
BEGINNINGS = (4, 5, 6, 7, 8)
# A word or beginning gets a weight if it is in so many fitted toxic documents, and in so many
# times their share of clean ones.
MIN_TOXIC_DOCUMENTS = 3
MIN_LIFT = 4.0

STEPS = 500
STEP_SIZE = 2.0
SHRINK = 3e-5
# Weight that a sentence's words must outweigh.
BIAS = -7.0
# In the fit only: minus the log of the chance that a document has its label for no word of it.
UNEXPLAINED = 0.1
# Least chance of a sentence that counts for its document. Fainter ones are in every long text.
MIN_CHANCE = 0.2


def word_features(word: str) -> list[str]:
    """The whole word, marked by a space behind it, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class WordWeights(dict):
    """Sum of the weights of a word's features, kept for the words seen last."""

    def __init__(self, weights: dict[str, float], most: int = 100_000):
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


def evidence(weights: np.ndarray) -> np.ndarray:
    """Minus the log of the chance that a sentence is clean, given the sum of its words' weights.

    It counts from a sentence without weighted words, which has 0.
    """
    return np.maximum(np.logaddexp(0, np.minimum(weights + BIAS, 30)) - np.logaddexp(0, BIAS), 0.0)


@dataclass
class SentenceModel:
    weights: dict[str, float]

    def word_weights(self) -> WordWeights:
        return WordWeights(self.weights)

    def sentence_scores(self, text: str | None, of: WordWeights) -> tuple[list[tuple[int, int]], np.ndarray]:
        """``(start, end)`` of each sentence and the probability that it is toxic."""
        spans, sums = [], []
        for match in SENTENCE.finditer(text or ""):
            spans.append(match.span())
            sums.append(sum(map(of.__getitem__, set(WORD.findall(match[0].lower())))))
        return spans, -np.expm1(-evidence(np.array(sums, float)))


def noisy_or(scores: np.ndarray) -> float:
    """Probability that at least one sentence is toxic; 0 if none has a chance worth counting."""
    counted = np.minimum(scores[scores >= MIN_CHANCE], 1 - 1e-12)
    return float(0.0 - np.expm1(np.log1p(-counted).sum()))


def fit_sentences(texts: list[str], toxic: np.ndarray) -> SentenceModel:
    """Fit word weights by gradient steps on the likelihood of the document labels."""
    bags = [[set(WORD.findall(m[0].lower())) for m in SENTENCE.finditer(text or "")] for text in texts]
    in_toxic, in_clean = Counter(), Counter()
    for bag, label in zip(bags, toxic):
        (in_toxic if label > 0 else in_clean).update({f for word in set().union(*bag) for f in word_features(word)})
    lift = MIN_LIFT * max(1, (toxic > 0).sum()) / max(1, (toxic <= 0).sum())
    known = {f: i for i, f in enumerate(sorted(
        f for f, n in in_toxic.items() if n >= MIN_TOXIC_DOCUMENTS and n >= lift * in_clean[f]))}
    owner, words, sentence = array("i"), array("i"), array("i")
    for document, bag in enumerate(bags):
        for distinct in bag:
            features = [known[f] for word in distinct for f in word_features(word) if f in known]
            words.extend(features)
            sentence.extend([len(owner)] * len(features))
            owner.append(document)
    if not words:
        return SentenceModel({})
    owner, words, sentence = (np.frombuffer(x, np.int32) for x in (owner, words, sentence))

    # Equal steps for all words, not scaled to each word's own slope, let words that many toxic
    # documents share explain them first.
    theta, speed = np.zeros(len(known)), 0.0
    for _ in range(STEPS):
        sums = np.bincount(sentence, theta[words], len(owner))
        clean = UNEXPLAINED + np.bincount(owner, evidence(sums), len(texts))  # -log of the chance of no toxic sentence
        slope = np.where(toxic > 0, -1 / np.expm1(clean), 1.0)
        pull = slope[owner] / (1 + np.exp(-np.clip(sums + BIAS, -30, 30))) / len(texts)
        gradient = np.bincount(words, pull[sentence], len(known)) + SHRINK * theta
        speed = 0.9 * speed - STEP_SIZE * gradient
        theta = theta + speed
    return SentenceModel({w: float(theta[i]) for w, i in known.items() if abs(theta[i]) > 1e-3})


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC,
                 max_clean: int = MAX_CLEAN) -> SentenceModel:
    """Fit on at most ``max_toxic`` and ``max_clean`` labelled documents.

    ``labels``: ``doc_id``, ``toxic`` (1 or 0; NULL rows are ignored). Without a usable
    labelled document every score is close to 0.
    """
    def pick(label: int, most: int) -> DataFrame:
        return (labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    chosen = pick(1, max_toxic).unionByName(pick(0, max_clean))  # bounded, so it may be broadcast
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    return fit_sentences(list(rows["text"]), rows["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, model: SentenceModel, sentence_threshold: float = 0.5) -> DataFrame:
    """Add ``toxicity`` to every row: a struct of ``score`` (0 to 1) and ``sentences``.

    ``sentences`` lists ``start``, ``end`` (characters) and ``score`` of those at or above
    the threshold. NULL and empty texts have score 0. A column ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        weights = model.word_weights()
        for texts in batches:
            rows = []
            for text in texts:
                spans, scores = model.sentence_scores(text, weights)
                found = [{"start": spans[i][0], "end": spans[i][1], "score": float(scores[i])}
                         for i in np.flatnonzero(scores >= sentence_threshold)]
                rows.append((noisy_or(scores), found))
            yield pd.DataFrame(rows, columns=["score", "sentences"])

    scored = F.pandas_udf(score, "score double, sentences array<struct<start: int, end: int, score: double>>")
    return documents.withColumn("toxicity", scored("text"))
