"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, pooled
with learned gated attention weights, and the pooled encoding is scored. See
Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning".
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from starforge.llm.arrays import blocks, counts_to_offsets, concat_ranges
from starforge.llm.corpus import DOC_ID, bounded_sample, select_texts
from starforge.llm.passages import NUM_FEATURES, Passages
from starforge.llm.tasks import as_bytes, apply_text_udf
from starforge.llm.training import Weights, optimize_adam, init_layer_weights, sigmoid
from starforge.sources.scratch import materialize

_ENCODER_DIM = 32
_ATTENTION_DIM = 16
_TRAINING_STEPS = 800
_BAGS_PER_STEP = 64
# Feature noise reduces overfitting when there are few labelled documents.
_NOISE_SCALE = 0.5
_PASSAGES_PER_BATCH = 4096


class QualityModel:
    """Passage encoder, gated attention and output layer. An untrained model always scores 0.5."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._centre = np.zeros(NUM_FEATURES, np.float32)
        self._scale = np.ones(NUM_FEATURES, np.float32)
        self.weights: Weights = {
            "encode": init_layer_weights(self._random, NUM_FEATURES, _ENCODER_DIM),
            "encode_bias": np.zeros(_ENCODER_DIM, np.float32),
            "value": init_layer_weights(self._random, _ENCODER_DIM, _ATTENTION_DIM),
            "gate": init_layer_weights(self._random, _ENCODER_DIM, _ATTENTION_DIM),
            "attend": init_layer_weights(self._random, _ATTENTION_DIM),
            "output": np.zeros(_ENCODER_DIM, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def fit(self, bags: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Train on each document's passage features and its label (0 or 1)."""
        bag_sizes = np.array([len(bag) for bag in bags])
        starts, features = counts_to_offsets(bag_sizes), np.concatenate(
            bags, dtype=np.float32
        )
        self._centre, self._scale = features.mean(axis=0), features.std(axis=0) + 0.1
        features -= self._centre
        features /= self._scale

        def compute_batch_gradients() -> Weights:
            bag_indices = self._random.integers(len(bags), size=_BAGS_PER_STEP)
            batch = features[concat_ranges(starts[bag_indices], bag_sizes[bag_indices])]
            batch += _NOISE_SCALE * self._random.standard_normal(
                batch.shape, np.float32
            )
            return self.gradients(batch, bag_sizes[bag_indices], labels[bag_indices])

        optimize_adam(
            self.weights, compute_batch_gradients, _TRAINING_STEPS, rate=0.01, decay=0.5
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its passages."""
        passages = Passages(as_bytes(texts))
        attention_logits, passage_scores = np.empty((2, passages.counts.sum()))
        for batch_slice in blocks(len(attention_logits), _PASSAGES_PER_BATCH):
            features = (
                passages.features(batch_slice).astype(np.float64) - self._centre
            ) / self._scale
            encoded, _, _, attention_logits[batch_slice] = self._attend(features)
            # The output layer is linear, so it can be applied before pooling.
            passage_scores[batch_slice] = encoded @ self.weights["output"]
        weighted_scores = _softmax(attention_logits, passages.counts) * passage_scores
        pooled = np.add.reduceat(
            weighted_scores, counts_to_offsets(passages.counts)[:-1]
        )
        return sigmoid(pooled + self.weights["output_bias"]).round(9)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute mean cross-entropy gradients for a batch of bags with concatenated features."""
        weights = self.weights
        bag_indices = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        encoded, value, gate, attention_logits = self._attend(features)
        attention = _softmax(attention_logits, bag_sizes)
        pooled = np.add.reduceat(
            attention[:, None] * encoded, counts_to_offsets(bag_sizes)[:-1]
        )
        grad_output = (
            sigmoid(pooled @ weights["output"] + weights["output_bias"]) - labels
        )
        grad_output /= len(bag_sizes)

        grad_scores = grad_output[bag_indices] * attention
        grad_logits = grad_scores * (
            (encoded - pooled[bag_indices]) @ weights["output"]
        )
        grad_gated = grad_logits[:, None] * weights["attend"]
        grad_value = grad_gated * gate * (1 - value**2)
        grad_gate = grad_gated * value * gate * (1 - gate)
        grad_encoded = grad_value @ weights["value"].T + grad_gate @ weights["gate"].T
        grad_preactivation = (
            grad_encoded + grad_scores[:, None] * weights["output"]
        ) * (1 - encoded**2)
        return {
            "encode": features.T @ grad_preactivation,
            "encode_bias": grad_preactivation.sum(axis=0),
            "value": encoded.T @ grad_value,
            "gate": encoded.T @ grad_gate,
            "attend": grad_logits @ (value * gate),
            "output": grad_output @ pooled,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _attend(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each passage's encoding, value and gate activations, and attention logit."""
        weights = self.weights
        encoded = np.tanh(features @ weights["encode"] + weights["encode_bias"])
        value = np.tanh(encoded @ weights["value"])
        gate = sigmoid(encoded @ weights["gate"])
        return encoded, value, gate, (value * gate) @ weights["attend"]


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample whole labelled documents by hash, returning ``doc_id``, ``quality`` and ``text``.

    The sample is capped at ``max_documents`` rows and ``max_bytes`` of text. Documents over 1/64 of
    ``max_bytes`` are excluded, so a training batch of 64 documents also fits within that limit.

    Labels other than 0 and 1, null ids and ids with no matching document are ignored. Duplicate ids
    are resolved by averaging their labels and keeping the lexicographically greatest text.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.selectExpr(f"{DOC_ID} AS doc_id", "CAST(quality AS INT) AS quality")
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("avg(quality) AS quality"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(materialize(valid_labels), "doc_id", max_documents)
    labelled_docs = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(expr("max(text) AS text"))
        .filter(f"octet_length(text) <= {max_bytes // _BAGS_PER_STEP}")
    )
    hash_expr, total_bytes = "xxhash64(doc_id)", 0
    for doc_hash, doc_bytes in sorted(
        labelled_docs.selectExpr(hash_expr, "octet_length(text)").collect()
    ):
        total_bytes += doc_bytes
        if total_bytes > max_bytes:
            return labelled_docs.filter(expr(hash_expr) < doc_hash)
    return labelled_docs


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 32 * 1024 * 1024,
) -> QualityModel:
    """Train a model on ``labels (doc_id, quality)``, where 1 is high quality and 0 is low quality.

    Training uses every passage of each document from ``sample_training_documents``, since any
    passage may determine the label. If the sample is empty, the model is returned untrained.
    """
    bag_col = apply_text_udf(docs.sparkSession, _extract_feature_bags, "binary").alias(
        "bag"
    )
    labelled_docs = sample_training_documents(docs, labels, max_documents, max_bytes)
    training_rows = sorted(labelled_docs.select("doc_id", "quality", bag_col).collect())
    model = QualityModel()
    if training_rows:
        bags = [
            np.frombuffer(row.bag, np.float16).reshape(-1, NUM_FEATURES)
            for row in training_rows
        ]
        model.fit(bags, np.array([row.quality for row in training_rows], np.float32))
    return model


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column expression that scores the ``text`` column from 0 to 1."""
    return apply_text_udf(spark, model.score, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row. The score depends only on the full text.

    Null or empty text is scored as a single empty passage. Duplicate rows and null ids are scored
    normally. Empty input produces an empty DataFrame.
    """
    score = quality_score(docs.sparkSession, model)
    return docs.select(expr(f"{DOC_ID} AS doc_id"), score.alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def _extract_feature_bags(texts: pa.Array) -> list[bytes]:
    """Return each text's passage features, serialized as float16."""
    passages = Passages(as_bytes(texts))
    features = passages.features(slice(None)).astype(np.float16)
    return [
        bag.tobytes()
        for bag in np.split(features, counts_to_offsets(passages.counts)[1:-1])
    ]


def _softmax(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    """Compute the softmax within each bag."""
    starts = counts_to_offsets(bag_sizes)[:-1]
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
    )
    return exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), bag_sizes)
