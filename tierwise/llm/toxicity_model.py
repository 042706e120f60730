"""The toxicity classifier: a recurrent network over windows of words, and how it learns.

Each word enters as an embedding of itself, the mean embedding of its character n-grams, and the
log-count ratios of both, which let a few dozen examples teach it. A text scores what its worst
window scores, so one toxic sentence is found in a text of any length. Labels belong to whole texts,
so training alternates between finding each text's worst window and learning from those.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierwise.llm import gru
from tierwise.llm.arrays import is_run_start
from tierwise.llm.word_inputs import (
    NUM_RATIO_INPUTS,
    LogCountRatios,
    Tokens,
    Windows,
    overlapping_windows,
    tokenize,
    fit_log_count_ratios,
)

_EMBEDDING_ROWS = 2**16
_NUM_FOLDS = 8
_WINDOW_BATCH_SIZE = 512
_UNTRAINED_LOGIT = -2.0


@dataclass(frozen=True)
class Hyperparameters:
    """The shape of the network and the length of its training."""

    window: int = 128
    stride: int = 96
    embedding: int = 6
    hidden: int = 8
    rounds: int = 2
    steps: int = 100
    batch: int = 48
    rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window, or words would be skipped"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size follows from the settings and the sample, not the corpus."""

    settings: Hyperparameters
    evidence: LogCountRatios
    embeddings: np.ndarray
    weights: gru.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score texts from 0 to 1. One without words scores 0."""
        tokens = tokenize(texts)
        windows = overlapping_windows(
            tokens.per_text, self.settings.window, self.settings.stride
        )
        vectors = self.word_vectors(tokens.features, self.evidence.of(tokens.features))
        logits = self.logits(tokens, windows, np.arange(len(windows.text)), vectors)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.text, gru.sigmoid(logits.astype(np.float64)))
        return scores

    def word_vectors(self, features: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Give the network's input for each word, and a last row of zeros for padding."""
        word, *grams = _embedding_indices(features).T
        spelling = sum(self.embeddings.take(gram, axis=0) for gram in grams) / len(
            grams
        )
        return np.pad(
            np.hstack([self.embeddings[word], spelling, evidence]), ((0, 1), (0, 0))
        )

    def logits(
        self, tokens: Tokens, windows: Windows, chosen: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Run the network over the chosen windows."""
        logits = np.empty(len(chosen), np.float32)
        for start in range(0, len(chosen), _WINDOW_BATCH_SIZE):
            some = slice(start, start + _WINDOW_BATCH_SIZE)
            inputs = vectors.take(
                windows.codes(tokens, chosen[some], self.settings.window), axis=0
            )
            logits[some] = gru.forward(self.weights, inputs.mT).logits
        return logits


def train(
    texts: pa.Array, labels: np.ndarray, settings: Hyperparameters
) -> ToxicityModel:
    """Learn from texts labelled 0 or 1. Without any word to learn from, all texts score low."""
    dice = np.random.default_rng(settings.seed)
    embeddings = dice.normal(0, 0.01, (_EMBEDDING_ROWS, settings.embedding)).astype(
        np.float32
    )
    weights = gru.init_weights(
        2 * settings.embedding + NUM_RATIO_INPUTS, settings.hidden, dice
    )
    weights["bias"] += _UNTRAINED_LOGIT
    tokens = tokenize(texts)
    if not len(tokens.codes):
        nothing = LogCountRatios(np.zeros(0, np.uint64), np.zeros(0, np.float32))
        return ToxicityModel(settings, nothing, embeddings, weights)

    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    evidence, unseen = fit_log_count_ratios(tokens, labels, folds)
    model = ToxicityModel(settings, evidence, embeddings, weights)
    windows = overlapping_windows(tokens.per_text, settings.window, settings.stride)
    lessons = _TrainingData(
        model, tokens, windows, labels[windows.text], folds[windows.text], unseen
    )
    optimiser = gru.Adam(weights)
    steps = settings.rounds * settings.steps
    for done in range(settings.rounds):
        worst = lessons.worst_windows(by_network=done > 0)
        for _ in range(settings.steps):
            gradients = lessons.learn_from(dice.choice(worst, settings.batch))
            optimiser.step(gradients, settings.rate * (1 - optimiser.steps / steps))
    return model


@dataclass(frozen=True)
class _TrainingData:
    """The training windows, with the label and fold of each, and every fold's evidence."""

    model: ToxicityModel
    tokens: Tokens
    windows: Windows
    labels: np.ndarray
    folds: np.ndarray
    evidence: np.ndarray

    def worst_windows(self, by_network: bool) -> np.ndarray:
        """Pick each text's window of the highest logit or, to begin with, the most evidence."""
        badness = np.empty(len(self.folds))
        for fold, evidence in enumerate(self.evidence):
            chosen = np.flatnonzero(self.folds == fold)
            if by_network:
                vectors = self.model.word_vectors(self.tokens.features, evidence)
                badness[chosen] = self.model.logits(
                    self.tokens, self.windows, chosen, vectors
                )
            else:
                codes = self.windows.codes(
                    self.tokens, chosen, self.model.settings.window
                )
                badness[chosen] = np.append(np.expm1(evidence).sum(axis=1), 0)[
                    codes
                ].sum(axis=0)
        order = np.lexsort((-badness, self.windows.text))
        return order[is_run_start(self.windows.text[order])]

    def learn_from(self, chosen: np.ndarray) -> gru.Weights:
        """Move the embeddings against some windows' log loss, and give its other gradients."""
        model, settings = self.model, self.model.settings
        codes = self.windows.codes(self.tokens, chosen, settings.window)
        real = codes >= 0
        features = self.tokens.features[codes[real]]
        vectors = model.word_vectors(
            features, self.evidence[self.folds[chosen], codes][real]
        )
        inputs = vectors[np.where(real, real.cumsum().reshape(real.shape) - 1, -1)]

        done = gru.forward(model.weights, inputs.mT, for_training=True)
        errors = (gru.sigmoid(done.logits) - self.labels[chosen]).astype(np.float32)
        gradients, d_inputs = gru.backward(model.weights, done, errors / len(chosen))

        width = settings.embedding
        moves = settings.embedding_rate * d_inputs.mT[real]
        flat = model.embeddings.ravel()
        columns = np.arange(width)
        word, *grams = _embedding_indices(features).T[..., None] * width
        np.subtract.at(flat, (word + columns).ravel(), moves[:, :width].ravel())
        shared_move = moves[:, width : 2 * width].ravel() / len(grams)
        for gram in grams:
            np.subtract.at(flat, (gram + columns).ravel(), shared_move)
        return gradients


def _embedding_indices(features: np.ndarray) -> np.ndarray:
    return (features & (_EMBEDDING_ROWS - 1)).view(np.int64)
