"""Toxicity scores from a small bidirectional recurrent network over overlapping windows.

Each token enters as the sum of a word embedding and the mean of its character n-grams' embeddings,
so an unseen form of a known word still has meaning. A gated recurrent layer runs over a window in
both directions, attention pools its states, and a logistic unit scores the pool. A document's score
is that of its worst window; all windows of the whole text are scored.

Only the fit reads a bounded sample of labelled rows, and trains in numpy. A label says nothing
about where a document is toxic, so each round trains on the windows that score highest by then.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.language_id import held_out
from courtside.llm.text import text_pieces
from courtside.sources.tables import read_table

WINDOW, STRIDE = 32, 24
HIDDEN, EMBEDDED = 8, 8
LEAST_TEXTS = 3  # that a word or n-gram must occur in to be known
_LETTERS = re.compile(r"[^\W\d_]+")


def token_features(token: str, number: Callable[[str], int]) -> list[int]:
    """The number of the token's word, then those of its n-grams of three to five characters."""
    word = "".join(_LETTERS.findall(token))
    marked = f"<{word}>"
    return [number("=" + word), *[number(marked[i:i + size]) for size in (3, 4, 5) for i in range(len(marked) - size + 1)]]


class Terms(dict):
    """Word or n-gram -> number from 1 on; others are 0."""

    def __missing__(self, term: str) -> int:
        return 0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights, a pass over a batch of windows, and its gradient."""

    def __init__(self, terms: Terms, seed: int = 0):
        self.terms = terms
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.embedding = draw(len(terms) + 1, EMBEDDED, scale=0.05)
        self.embedding[0] = 0
        self.weights = {
            "inputs": draw(2, EMBEDDED, 3 * HIDDEN, scale=0.4), "input_bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "state": draw(2, HIDDEN, 3 * HIDDEN, scale=0.3), "attention": draw(2 * HIDDEN, scale=0.1),
            "output": draw(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}

    def embed(self, features: list[list[int]]) -> np.ndarray:
        flat, share, begins = _flat(features)
        return np.add.reduceat(self.embedding[flat] * share[:, None], begins)

    def project(self, embedded: np.ndarray) -> np.ndarray:
        """Gate inputs of tokens by direction: (2, tokens, 3 * HIDDEN)."""
        return embedded @ self.weights["inputs"] + self.weights["input_bias"]

    def forward(self, gates: np.ndarray, tokens: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of windows (rows of token numbers, 0 for none), with the states and the attention."""
        count, length = tokens.shape
        states = np.empty((length, 2, count, HIDDEN), np.float32)
        state = np.zeros((2, count, HIDDEN), np.float32)
        for step in range(length):
            x = np.stack([gates[0][tokens[:, step]], gates[1][tokens[:, length - 1 - step]]])
            s = state @ self.weights["state"]
            open_ = _sigmoid(x[..., :2 * HIDDEN] + s[..., :2 * HIDDEN])
            old, reset = open_[..., :HIDDEN], open_[..., HIDDEN:]
            fresh = np.tanh(x[..., 2 * HIDDEN:] + reset * s[..., 2 * HIDDEN:])
            if keep is not None:
                keep.append((state, s, old, reset, fresh))
            state = fresh + old * (state - fresh)
            states[step] = state
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)  # (length, count, 2 * HIDDEN)
        weight = both @ self.weights["attention"]
        weight[tokens.T == 0] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, both)
        return pooled @ self.weights["output"] + self.weights["bias"], both, weight

    def gradient(self, gates: np.ndarray, tokens: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean log loss: by weight, and for the gate inputs of each token."""
        kept: list = []
        logits, both, weight = self.forward(gates, tokens, kept)
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        pooled = np.einsum("tb,tbh->bh", weight, both)
        to_pooled = error[:, None] * self.weights["output"]
        along = np.einsum("tbh,bh->tb", both, to_pooled)
        to_weight = weight * (along - (weight * along).sum(axis=0))
        to_both = weight[..., None] * to_pooled + to_weight[..., None] * self.weights["attention"]
        slopes = {"output": error @ pooled, "bias": error.sum(keepdims=True), "state": np.zeros_like(self.weights["state"]),
                  "attention": np.einsum("tb,tbh->h", to_weight, both)}
        to_gates = np.zeros_like(gates)
        to_state = np.zeros_like(kept[0][0])
        length = tokens.shape[1]
        for step in reversed(range(length)):
            state, s, old, reset, fresh = kept[step]
            to_state = to_state + np.stack([to_both[step, :, :HIDDEN], to_both[length - 1 - step, :, HIDDEN:]])
            to_fresh = to_state * (1 - old) * (1 - fresh ** 2)
            to_old = to_state * (state - fresh) * old * (1 - old)
            to_reset = to_fresh * s[..., 2 * HIDDEN:] * reset * (1 - reset)
            to_x = np.concatenate([to_old, to_reset, to_fresh], axis=-1)
            to_s = np.concatenate([to_old, to_reset, to_fresh * reset], axis=-1)
            slopes["state"] += state.transpose(0, 2, 1) @ to_s
            to_state = to_state * old + to_s @ self.weights["state"].transpose(0, 2, 1)
            np.add.at(to_gates[0], tokens[:, step], to_x[0])
            np.add.at(to_gates[1], tokens[:, length - 1 - step], to_x[1])
        return slopes, to_gates


def _flat(features: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features in a row, the share of each in its token, and where each token begins."""
    sizes = np.fromiter(map(len, features), np.int64, len(features))
    begins = np.cumsum(sizes) - sizes
    share = np.repeat(1 / np.maximum(1, sizes - 1), sizes).astype(np.float32)
    share[begins] = 1
    return np.concatenate([np.array(f) for f in features]), share, begins


class TextScorer(dict):
    """Token -> row of its gate inputs; row 0 is for tokens without a letter, and for padding."""

    LIMIT = 250_000

    def __init__(self, network: Network):
        self.clear()
        self.network, self.number, self.new = network, network.terms.__getitem__, []
        self.gates = network.project(np.zeros((1, EMBEDDED), np.float32))
        self.used = 1

    def __missing__(self, token: str) -> int:
        if not any(map(str.isalpha, token)):
            return self.setdefault(token, 0)
        self.new.append(token_features(token, self.number))
        self.used += 1
        return self.setdefault(token, self.used - 1)

    def fill(self) -> None:
        if self.new:
            if self.used > self.gates.shape[1]:
                self.gates = np.concatenate([self.gates, np.zeros((2, self.used, 3 * HIDDEN), np.float32)], axis=1)
            self.gates[:, self.used - len(self.new):self.used] = self.network.project(self.network.embed(self.new))
            self.new = []

    def numbers(self, text: str | None) -> np.ndarray:
        """The rows of the text's tokens that hold letters."""
        pieces = [piece.lower().split() for piece in text_pieces(text or "")]
        rows = [np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens)) for tokens in pieces]
        found = np.concatenate(rows or [np.zeros(0, np.int32)])
        return found[found > 0]

    def window_scores(self, windows: np.ndarray, at_once: int = 1024) -> np.ndarray:
        return np.concatenate([_sigmoid(self.network.forward(self.gates, windows[i:i + at_once])[0])
                               for i in range(0, len(windows), at_once)] or [np.zeros(0)])

    def score(self, texts: list[str | None]) -> list[float]:
        scores: list[float] = []
        for at in range(0, len(texts), 200):
            if len(self) > self.LIMIT:
                self.__init__(self.network)
            rows = [self.numbers(text) for text in texts[at:at + 200]]
            self.fill()
            windows, owners = overlapping_windows(rows)
            worst = np.zeros(len(rows))
            np.maximum.at(worst, owners, self.window_scores(windows))
            scores += worst.tolist()
        return scores


def overlapping_windows(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and the text of each. The last window of a text ends with it."""
    sizes = np.array([len(r) for r in rows])
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    owners = np.repeat(np.arange(len(rows)), counts)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.maximum(0, np.minimum(number * STRIDE, sizes[owners] - WINDOW))
    places = begins[:, None] + np.arange(WINDOW)
    everything = np.concatenate([*rows, np.zeros(1, np.int32)])
    offsets = (np.cumsum(sizes) - sizes)[owners, None]
    return everything[np.where(places < sizes[owners, None], places + offsets, len(everything) - 1)], owners


def _known_terms(features: list[list[int]], terms: list[str], rows: list[np.ndarray], labels: np.ndarray) -> tuple[Terms, np.ndarray]:
    """The terms of at least ``LEAST_TEXTS`` texts, and how much more often each is in toxic ones (log odds)."""
    flat, _, begins = _flat(features)
    sizes = np.diff(np.append(begins, len(flat)))
    seen = np.zeros((2, len(terms)))
    for found, label in zip(rows, labels):
        tokens = np.unique(found)
        ends = np.cumsum(sizes[tokens])
        seen[int(label), np.unique(flat[np.repeat(begins[tokens] - ends + sizes[tokens], sizes[tokens]) + np.arange(sizes[tokens].sum())])] += 1
    kept = np.flatnonzero(seen.sum(axis=0) >= LEAST_TEXTS)
    rates = (seen[:, kept] + 1) / np.array([[len(labels) - labels.sum() + 2], [labels.sum() + 2]])
    return Terms(zip([terms[i] for i in kept], count(1))), np.log(rates[1] / rates[0])


def train(texts: list[str], labels: np.ndarray, rounds: int = 5, steps: int = 60, rate: float = 0.02, seed: int = 0) -> Network:
    """Fit by Adam on each text's highest-scoring windows, chosen anew in every round.

    The first embedding dimension starts from the log odds of a term in toxic texts.
    """
    every: dict[str, int] = defaultdict(count().__next__)
    scorer = TextScorer(Network(Terms(), seed))
    scorer.number = every.__getitem__
    rows = [scorer.numbers(text) for text in texts if len(labels)]
    if not scorer.new or labels.min() == labels.max():
        constant = Network(Terms(), seed)
        constant.weights["output"][:] = 0
        constant.weights["bias"][:] = 4.0 if len(labels) and labels.min() else -4.0
        return constant
    found, odds = _known_terms([[every["="]], *scorer.new], list(every), rows, labels)
    network, names = Network(found, seed), list(every)
    network.embedding[1:, 0] = np.clip(odds, -1, 4) / 2
    renumbered = np.array([found[name] for name in names])
    features = [[0], *[renumbered[f] for f in scorer.new]]

    windows, owners = overlapping_windows(rows)
    toxic = labels[owners] == 1
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    rng, step = np.random.default_rng(seed), 0
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in network.weights.items()}
    squares = np.full(len(network.embedding), 1e-4, np.float32)
    for round_ in range(rounds):
        embedded = network.embed(features)
        value = window_logits(network, embedded, windows) if round_ else embedded[windows, 0].max(axis=1)
        order = np.lexsort((-value, owners))
        worst = order[first]
        yes, no = worst[toxic[worst]], worst[~toxic[worst]]
        other = np.flatnonzero(~toxic)
        for _ in range(steps):
            part = np.concatenate([rng.choice(yes, 48), rng.choice(no, 56), rng.choice(other, 24)])
            tokens, numbers = np.unique(np.append(0, windows[part].ravel()), return_inverse=True)
            own = [features[t] for t in tokens]
            embedded = network.embed(own)
            slopes, to_gates = network.gradient(network.project(embedded), numbers[1:].reshape(len(part), WINDOW), labels[owners[part]])
            slopes["inputs"] = embedded.T @ to_gates
            slopes["input_bias"] = to_gates.sum(axis=1, keepdims=True)
            to_embedded = (to_gates @ network.weights["inputs"].transpose(0, 2, 1)).sum(axis=0)
            step += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                network.weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-6)
            flat, share, begins = _flat(own)
            change = np.repeat(to_embedded, np.diff(np.append(begins, len(flat))), axis=0) * share[:, None]
            np.add.at(squares, flat, (change ** 2).mean(axis=1))
            np.add.at(network.embedding, flat, -rate * change / np.sqrt(squares[flat])[:, None])
            network.embedding[0] = 0
    return network


def window_logits(network: Network, embedded: np.ndarray, windows: np.ndarray) -> np.ndarray:
    gates = network.project(embedded)
    return np.concatenate([network.forward(gates, windows[i:i + 1024])[0] for i in range(0, len(windows), 1024)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 texts_per_class: int = 1200) -> Network:
    """Train on about ``texts_per_class`` labelled texts of each class, chosen evenly by the hash of their ids.

    Rows without a label or a text are ignored.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label")).filter("id is not null and label is not null")
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    steps = 1 << 20
    share = F.when(F.col("label") == 1, texts_per_class * steps // sizes.get(1, 1) + 1).otherwise(texts_per_class * steps // sizes.get(0, 1) + 1)
    drawn = known.filter(F.pmod(F.xxhash64("id"), F.lit(steps)) < share)
    # the drawn ids are bounded by the sample's size, so they may be sent to all executors
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
              .join(F.broadcast(drawn), "id").orderBy("id").toArrow())
    return train(sample.column("text").to_pylist(), sample.column("label").to_numpy().astype(np.float32))


def toxicity(network: Network, spark: SparkSession, text: Column) -> Column:
    """The score of each text, from 0 to 1. A text that is null, empty or without letters scores 0."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer.score(texts.tolist()), dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """A toxicity score for every document: doc_id, held_out, score and predicted."""
    docs = read_table(spark, root, "documents")
    network = fit_toxicity(docs.filter(~held_out()), read_table(spark, root, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(network, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
