"""Toxicity of whole texts: a recurrent network over words and characters reads every window.

The network is trained here, on a bounded sample of labelled documents. A label belongs to a
document, not to a window, so after a first pass over all windows each document teaches through
its most suspicious window. A document's score is that of its worst window, calibrated on the
sample to the share of toxic documents among all labelled ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flatlens.llm import tables as T
from flatlens.llm.gru import WindowScorer, WordFeatures

WINDOW, STRIDE = 32, 24
LONGEST_WORD = 24
#: Words and n-grams in fewer documents of the sample teach nothing: new texts are full of such.
MIN_DOCS = 4
#: Windows made for the training in which words repeat.
STUTTERS = 4000
#: Words of several texts that are scored at once.
WORDS_AT_ONCE = 400_000
_PARTS = re.compile(r"[^\W_]+[\W_]*|[\W_]+")
_AROUND = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())


def words_of(text: str) -> Iterator[list[str]]:
    """Lower-cased words in bounded lists; overlong ones are cut where letters or digits begin."""
    for words in T.word_pieces(text):
        if words and max(map(len, words)) > LONGEST_WORD:
            words = [part for word in words for part in (
                [word] if len(word) <= LONGEST_WORD else
                [run[i:i + LONGEST_WORD] for run in _PARTS.findall(word) for i in range(0, len(run), LONGEST_WORD // 2)])]
        yield words


def word_features(words) -> WordFeatures:
    """Features of the words without ASCII punctuation and digits around them."""
    return WordFeatures.of([w.strip(_AROUND) for w in words])


def numbers_of(text: str, numbers: T.Numbers) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(numbers.of, words_of(text))])


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """Overlapping windows over one text's word numbers, one per row, padded with 0."""
    count = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


@dataclass
class ToxicityModel:
    network: WindowScorer
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, texts: list[np.ndarray], numbers: T.Numbers) -> np.ndarray:
        """Highest logit of any window of each text, given as word numbers."""
        windows = [windows_of(own) for own in texts]
        first = np.cumsum([0, *map(len, windows)])[:-1]
        gates = self.network.project(self.network.embed(word_features(numbers)))
        return np.maximum.reduceat(self.network.run_all(gates, np.concatenate(windows)), first).astype(float)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic label, in groups of texts that bound the memory."""
        logits, group, numbers, size = [np.zeros(0)], [], T.Numbers(), 0
        for text in texts:
            group.append(numbers_of(text, numbers))
            size += len(group[-1])
            if size > WORDS_AT_ONCE:
                logits.append(self.logits(group, numbers))
                group, numbers, size = [], T.Numbers(), 0
        if group:
            logits.append(self.logits(group, numbers))
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(logits) + self.shift, -30, 30)))


def train(texts: list[str], labels: list[int], shares: tuple[float, float] = (1.0, 1.0),
          rounds: int = 6, rate: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Fit the network; ``shares`` are the sampled parts of the clean and the toxic documents."""
    random, y = np.random.default_rng(seed), np.asarray(labels, np.float32)
    model = ToxicityModel(WindowScorer(seed=seed))
    if not len(y) or y.min() == y.max():  # nothing to tell apart
        model.slope, model.shift = 0.0, float(4 * y.mean() - 2) if len(y) else -2.0
        return model
    labels = y
    learn = np.arange(len(y)) % 5 > 0  # the others calibrate the scores
    if y[learn].min() == y[learn].max():
        learn[:] = True
    y, numbers = y[learn], T.Numbers()
    windows = [windows_of(numbers_of(text, numbers)) for text, own in zip(texts, learn) if own]
    owner = np.repeat(np.arange(len(y)), [len(w) for w in windows])
    first = np.searchsorted(owner, np.arange(len(y)))
    windows = np.concatenate(windows)
    batch = 256 if len(windows) > 8000 else 64
    every = word_features(numbers)
    every.forget_rare(np.unique(np.stack([windows, np.broadcast_to(owner[:, None], windows.shape)], 2).reshape(-1, 2), axis=0)[:, 0], MIN_DOCS)
    # Words said over and over drive the network's states to extremes that no other text reaches, so
    # clean windows that stutter are learnt as well, each as a document of its own.
    clean = np.flatnonzero(y[owner] == 0)
    calm = windows[random.choice(clean, STUTTERS)]
    runs = random.choice([4, 8, 16, WINDOW], STUTTERS)
    stutters = np.take_along_axis(calm, np.arange(WINDOW) // runs[:, None], 1)
    stutters = stutters[(stutters > 0).all(1)]
    owner = np.r_[owner, len(y) + np.arange(len(stutters))]
    first = np.r_[first, len(windows) + np.arange(len(stutters))]
    windows, y = np.concatenate([windows, stutters]), np.r_[y, np.zeros(len(stutters), np.float32)]
    for turn in range(rounds):
        if turn < 2:
            chosen = np.arange(len(windows))
        else:  # every document's worst window, and some others of the clean documents
            gates = model.network.project(model.network.embed(every))
            logits = model.network.run_all(gates, windows)
            best = np.maximum.reduceat(logits, first)
            worst = np.flatnonzero(logits == best[owner])
            clean = np.flatnonzero(y[owner] == 0)
            chosen = np.r_[worst[np.searchsorted(worst, first)], random.choice(clean, min(len(clean), 2 * len(y)), False)]
        random.shuffle(chosen)
        for at in range(0, len(chosen), batch):
            own = windows[chosen[at:at + batch]]
            used, local = np.unique(np.r_[0, own.ravel()], return_inverse=True)
            model.network.learn(every.take(used[1:] - 1),
                                local[1:].reshape(own.shape).T.copy(), y[owner[chosen[at:at + batch]]], rate)
    apart = ~learn if labels[~learn].any() else np.full(len(labels), True)
    numbers = T.Numbers()
    logits = model.logits([numbers_of(text, numbers) for text, own in zip(texts, apart) if own], numbers)
    model.slope, model.shift = _calibrate(logits, labels[apart], shares)
    return model


def _calibrate(logits: np.ndarray, y: np.ndarray, shares: tuple[float, float]) -> tuple[float, float]:
    """Logistic regression of the label on the logit, each class weighted back to its full size."""
    weight = np.where(y == 1, 1 / shares[1], 1 / shares[0])
    weight /= weight.sum()
    middle, spread = logits.mean(), logits.std() + 1e-6
    design = np.c_[(logits - middle) / spread, np.ones_like(logits)]

    def loss(beta):
        return weight @ np.logaddexp(0, (1 - 2 * y) * (design @ beta)) + 1e-3 * beta[0] ** 2

    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (p - y)) + [2e-3 * beta[0], 0]
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([2e-3, 1e-6])
        step = np.linalg.solve(bend, slope)
        while loss(beta - step) > loss(beta) and abs(step).max() > 1e-6:
            step /= 2
        beta = beta - step
    slope = max(beta[0], 0) / spread
    return float(slope), float(beta[1] - slope * middle)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_docs: int = 800, max_chars: int = 30_000) -> ToxicityModel:
    """A model from at most ``max_docs`` labelled documents per class.

    The sample is the rows with the smallest hashes of their ids, so reruns agree; documents over
    ``max_chars`` are left out of the training, not of the scoring. Rows without a label or an id
    are skipped.
    """
    return train(*T.labelled_sample(docs, labels, id_col, text_col, label_col, max_docs, max_chars))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` plus the toxicity of each whole text, between 0 and 1.

    NULL and empty texts get the score of a window without words. Other columns pass through; a
    column named ``score_col`` is replaced.
    """
    return T.with_scores(docs, text_col, score_col, model, lambda own: own.score)
