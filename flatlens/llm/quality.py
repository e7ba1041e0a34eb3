"""Quality of whole texts: averaged subword embeddings under a softmax layer.

Every word, every pair of neighbouring words and every character n-gram of a word has a learned
vector, found by its hash. A document is the average of all its vectors, and a linear layer with a
softmax turns that average into the probabilities of the two labels. Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled documents.

Averaging and the linear layer can be done in either order. Scoring applies the layer first, so a
task adds up two numbers per vector, and a text of any length is read in bounded pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flatlens.llm import tables as T
from flatlens.llm.gru import BUCKETS, WordFeatures

WIDTH = 12
REPEATED = BUCKETS - 1
#: Words that are looked up at once.
WORDS_AT_ONCE = 1 << 19


def pairs_of(words: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, given the words' own buckets and the text each stands in.

    All pairs of equal words share one, so stuttering text is known by words never seen before.
    """
    mixed = words[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words[1:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    buckets = np.where(words[1:] == words[:-1], REPEATED, (mixed >> np.uint64(40)) % np.uint64(REPEATED - 1) + np.uint64(1))
    return np.where(own[1:] == own[:-1], buckets, 0).astype(np.int64)


@dataclass
class QualityModel:
    vectors: np.ndarray  # one row per bucket; bucket 0 stays zero
    layer: np.ndarray    # two columns: labels 0 and 1
    bias: np.ndarray

    def folded(self) -> np.ndarray:
        """What each bucket adds to the two logits, before the average."""
        return self.vectors @ self.layer


class Scorer:
    """Scores texts with the layer already applied to every vector."""

    def __init__(self, folded: np.ndarray, bias: np.ndarray):
        self.folded, self.bias = folded, bias

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1."""
        sums, counts = np.zeros((len(texts), 2)), np.zeros(len(texts))
        held, owner, size = [], [], 0
        for i, text in enumerate(texts):
            for words in T.word_pieces(text):
                held.append(words)
                owner.append(i)
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    self._add(held, owner, sums, counts)
                    held, owner, size = [], [], 0
        self._add(held, owner, sums, counts)
        logits = sums / np.maximum(counts, 1)[:, None] + self.bias
        return 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -700, 700)))

    def _add(self, held: list[list[str]], owner: list[int], sums: np.ndarray, counts: np.ndarray) -> None:
        numbers = T.Numbers()
        words = np.concatenate([np.zeros(0, np.int64), *[numbers.of(own) for own in held]]) - 1
        if not len(words):
            return
        features = WordFeatures.of(list(numbers))
        of_word = self.folded[features.word] + np.add.reduceat(self.folded[features.gram], features.first)
        own = np.repeat(owner, [len(w) for w in held])
        pairs = pairs_of(features.word[words], own)
        added = of_word[words]
        added[1:] += self.folded[pairs]
        for label in (0, 1):
            sums[:, label] += np.bincount(own, added[:, label], len(sums))
        counts += np.bincount(own, features.count[words] + 1, len(sums)) + np.bincount(own[1:], pairs > 0, len(sums))


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share that each has in its average."""
    numbers = T.Numbers()
    words = np.concatenate([np.zeros(0, np.int64), *[numbers.of(own) for own in T.word_pieces(text)]]) - 1
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    features = WordFeatures.of(list(numbers))
    every = features.take(words)
    pairs = pairs_of(every.word, np.zeros(len(words)))
    buckets, often = np.unique(np.concatenate([every.word, every.gram, pairs]), return_counts=True)
    return buckets, (often / often.sum()).astype(np.float32)


def train(texts: list[str], labels: list[int], weights: tuple[float, float] = (1.0, 1.0), epochs: int = 12,
          rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Fit vectors and layer; a document of label y counts ``weights[y]`` times.

    With a single label in the sample, every text gets about that label's share.
    """
    random = np.random.default_rng(seed)
    model = QualityModel(np.zeros((BUCKETS, WIDTH), np.float32), (random.standard_normal((WIDTH, 2)) * WIDTH ** -0.5).astype(np.float32),
                         np.zeros(2, np.float32))
    documents, y = [document_features(text) for text in texts], np.asarray(labels, int)
    weight = np.asarray(weights, np.float32) / max(weights)
    total = epochs * len(y)
    for step, i in enumerate(i for _ in range(epochs) for i in random.permutation(len(y))):
        buckets, share = documents[i]
        now = rate * (1 - step / total) * weight[y[i]]
        mean = share @ model.vectors[buckets]
        logits = mean @ model.layer + model.bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[y[i]] -= 1
        to_mean = model.layer @ error
        model.layer -= 0.01 * now * np.outer(mean, error)
        model.bias -= 0.01 * now * error
        model.vectors[buckets] -= now * share[:, None] * to_mean
    model.vectors[0] = 0
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_docs: int = 1000, max_chars: int = 30_000) -> QualityModel:
    """A model from at most ``max_docs`` labelled documents per label.

    The sample is drawn by hashed ids, so reruns agree, and its labels are weighted back to their
    shares among all labelled documents. Documents over ``max_chars`` are left out of the training,
    not of the scoring. Rows without a label or an id are skipped.
    """
    texts, known, shares = T.labelled_sample(docs, labels, id_col, text_col, label_col, max_docs, max_chars)
    return train(texts, known, (1 / shares[0], 1 / shares[1]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` plus the probability that each whole text is of good quality.

    NULL and empty texts have no vectors and get the score of the bias alone. Other columns pass
    through; a column named ``score_col`` is replaced.
    """
    return T.with_scores(docs, text_col, score_col, (model.folded(), model.bias), lambda parts: Scorer(*parts).score)
