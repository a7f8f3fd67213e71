"""A character-level CNN that separates real secrets from false positives.

A 1D convolution runs over a candidate and its surrounding context. The hidden layer takes the
max-pooled features of the left context, candidate and right context, plus the candidate's
mean-pooled features and length.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from starforge.llm.arrays import counts_to_offsets, batch_by_weight
from starforge.llm.training import Weights, optimize_adam, init_layer_weights, sigmoid

MAX_CHUNK_LENGTH = 512

# Separate ASCII ranges for the context and the candidate. Non-ASCII characters map to code 127.
_VOCAB_SIZE = 256
_EMBEDDING_DIM = 12
_KERNEL_SIZE = 5
_NUM_FILTERS = 48
_HIDDEN_DIM = 32
_PADDING = "\0" * (_KERNEL_SIZE // 2)
_TRAINING_STEPS = 700
_FINDINGS_PER_STEP = 48
_CHARACTERS_AT_ONCE = 50_000


class Finding(Protocol):
    """A potential secret with its kind and surrounding context."""

    kind: str
    before: str
    value: str
    after: str


class SecretNetwork:
    """A calibrated classifier with per-kind thresholds. Rejects all candidates until trained."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.weights: Weights = {
            "embed": self._random.standard_normal(
                (_VOCAB_SIZE, _EMBEDDING_DIM), np.float32
            )
            / 2,
            "filter": init_layer_weights(
                self._random, _KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS
            ),
            "filter_bias": np.zeros(_NUM_FILTERS, np.float32),
            "hidden": init_layer_weights(
                self._random, 4 * _NUM_FILTERS + 1, _HIDDEN_DIM
            ),
            "hidden_bias": np.zeros(_HIDDEN_DIM, np.float32),
            "output": np.zeros(_HIDDEN_DIM, np.float32),
        }
        self._calibration: Weights = {"slope": np.ones(1), "shift": np.zeros(1)}
        self.thresholds: dict[str, float] = {}

    def fit(
        self, findings: Sequence[Finding], labels: np.ndarray, min_recall: float
    ) -> None:
        """Train on 75% of the findings, then calibrate and set thresholds on the held-out 25%."""
        holdout_idx, train_idx = np.split(
            self._random.permutation(len(labels)), [len(labels) // 4]
        )

        def compute_gradients() -> Weights:
            batch_idx = self._random.choice(train_idx, _FINDINGS_PER_STEP)
            return self.gradients([findings[i] for i in batch_idx], labels[batch_idx])

        if len(holdout_idx):
            optimize_adam(
                self.weights, compute_gradients, _TRAINING_STEPS, rate=0.01, decay=0.05
            )
            self._calibrate(
                [findings[i] for i in holdout_idx], labels[holdout_idx], min_recall
            )

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return self._calibrated(self._logits(findings))

    def accepts(self, kind: str, probability: float) -> bool:
        """Check a probability against its kind's threshold, or the lowest one for unseen kinds."""
        return probability >= self.thresholds.get(
            kind, min(self.thresholds.values(), default=2)
        )

    def gradients(self, findings: Sequence[Finding], labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss for a batch of findings."""
        weights = self.weights
        forward = _Activations(self.weights, findings)
        d_logits = (sigmoid(forward.logits) - labels) / len(labels)
        d_hidden = d_logits[:, None] * weights["output"] * (1 - forward.hidden**2)
        d_pooled = d_hidden @ weights["hidden"].T
        d_max = d_pooled[:, : 3 * _NUM_FILTERS].reshape(-1, _NUM_FILTERS)
        d_sum = np.zeros_like(d_max)
        d_sum[1::3] = d_pooled[:, 3 * _NUM_FILTERS : -1] / forward.lengths[1::3, None]

        region = np.repeat(np.arange(len(forward.lengths)), forward.lengths)
        d_conv = (forward.responses == forward.peaks[region]) * d_max[region] + d_sum[
            region
        ]
        d_conv *= forward.responses > 0
        d_embed = (d_conv @ weights["filter"].T).reshape(-1, _EMBEDDING_DIM)
        char_ids = forward.windows.ravel()
        return {
            "embed": np.stack(
                [np.bincount(char_ids, grad, _VOCAB_SIZE) for grad in d_embed.T], axis=1
            ),
            "filter": forward.embedded.T @ d_conv,
            "filter_bias": d_conv.sum(axis=0),
            "hidden": forward.pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ forward.hidden,
        }

    def _logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return one logit per finding, taking the maximum over the chunks of a long value."""
        chunks = [
            chunk
            for index, f in enumerate(findings)
            for chunk in _chunk_finding(index, f)
        ]
        sizes = np.array([len(c.before) + len(c.value) + len(c.after) for c in chunks])
        logits = np.full(len(findings), -np.inf)
        for batch in batch_by_weight(sizes, _CHARACTERS_AT_ONCE):
            finding_idx = [chunk.finding for chunk in chunks[batch]]
            np.maximum.at(
                logits, finding_idx, _Activations(self.weights, chunks[batch]).logits
            )
        return logits

    def _calibrated(self, logits: np.ndarray) -> np.ndarray:
        return sigmoid(self._calibration["slope"] * logits + self._calibration["shift"])

    def _calibrate(
        self, findings: list[Finding], labels: np.ndarray, min_recall: float
    ) -> None:
        """Fit Platt scaling, then set per-kind thresholds (at most 0.5) to meet ``min_recall``."""
        logits = self._logits(findings)
        is_secret = labels > 0
        targets = np.where(
            is_secret, 1 - 1 / (is_secret.sum() + 2), 1 / ((~is_secret).sum() + 2)
        )

        def compute_gradients() -> Weights:
            error = self._calibrated(logits) - targets
            return {"slope": (error * logits).mean(), "shift": error.mean()}

        optimize_adam(self._calibration, compute_gradients, steps=400, rate=0.05)
        kinds = np.array([f.kind for f in findings])
        probabilities = self._calibrated(logits)
        for kind in set(kinds[is_secret].tolist()):
            positive_scores = probabilities[is_secret & (kinds == kind)]
            max_threshold = np.quantile(positive_scores, 1 - min_recall, method="lower")
            self.thresholds[kind] = min(0.5, float(max_threshold))


class _Chunk(NamedTuple):
    finding: int
    before: str
    value: str
    after: str


def _chunk_finding(finding_idx: int, finding: Finding) -> Iterator[_Chunk]:
    """Split a value evenly into chunks of bounded length, each with the original context."""
    length = len(finding.value)
    num_chunks = math.ceil(length / MAX_CHUNK_LENGTH)
    for i in range(num_chunks):
        value = finding.value[i * length // num_chunks : (i + 1) * length // num_chunks]
        yield _Chunk(finding_idx, finding.before, value, finding.after)


class _Activations:
    """A forward pass over concatenated findings, each with before, value and after regions."""

    def __init__(self, weights: Weights, findings: Sequence[Finding | _Chunk]):
        regions = [
            r
            for f in findings
            for r in (_PADDING + f.before, f.value, f.after + _PADDING)
        ]
        self.lengths = np.array([len(region) for region in regions])
        code_points = np.frombuffer("".join(regions).encode("utf-32-le"), "<u4")
        value_mask = np.repeat(np.arange(len(regions)) % 3 == 1, self.lengths)
        char_ids = np.pad(
            np.minimum(code_points, 127) + 128 * value_mask, len(_PADDING)
        )
        self.windows = np.lib.stride_tricks.sliding_window_view(char_ids, _KERNEL_SIZE)
        self.embedded = weights["embed"][self.windows].reshape(len(code_points), -1)
        self.responses = np.maximum(
            self.embedded @ weights["filter"] + weights["filter_bias"], 0
        )

        starts = counts_to_offsets(self.lengths)[:-1]
        sizes = self.lengths[1::3, None].astype(np.float32)
        self.peaks = np.maximum.reduceat(self.responses, starts)
        means = np.add.reduceat(self.responses, starts)[1::3] / sizes
        self.pooled = np.hstack(
            [self.peaks.reshape(len(findings), -1), means, 1 - 8 / (sizes + 8)]
        )
        self.hidden = np.tanh(self.pooled @ weights["hidden"] + weights["hidden_bias"])
        self.logits = self.hidden @ weights["output"]
