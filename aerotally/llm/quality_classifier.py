"""Text quality scoring with a small byte-level convolutional network.

Text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution and
global max pooling. A hidden layer maps the pooled features to a logit, so both the presence and the
absence of a feature can affect the score. The document's probability is the sigmoid of the mean
logit across its chunks.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import value_udf
from aerotally.llm.frames import text_bytes
from aerotally.llm.logistic import sigmoid
from aerotally.llm.sampling import labelled_sample

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_BYTES = 6
# This byte never occurs in valid UTF-8, so it is safe for padding short texts.
PADDING = b"\xff"
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16

CHUNKS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """Network weights, about 4,000 parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability of label 1 for the full ``text``."""
        chunks, logit_sum = split_into_chunks(text), 0.0
        for start in range(0, len(chunks), CHUNKS_PER_STEP):
            activations = self._responses(
                _as_matrix(chunks[start : start + CHUNKS_PER_STEP])
            )
            logit_sum += float(self._head(activations.max(axis=2).T)[1].sum())
        return float(sigmoid(logit_sum / len(chunks)))

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean logistic loss over ``chunks``, a matrix of bytes."""
        activations = self._responses(chunks)
        pooled = activations.max(axis=2).T
        hidden, logits = self._head(pooled)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling propagates gradients only to the bytes at each filter's maximum activation.
        positions = activations.argmax(axis=2).T[:, :, None] + np.arange(FILTER_BYTES)
        input_bytes = chunks[np.arange(len(chunks))[:, None, None], positions]
        inputs = self.embedding[input_bytes].reshape(len(chunks), FILTERS, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters).reshape(-1, EMBEDDING)
        return ByteNetwork(
            embedding=np.column_stack(
                [np.bincount(input_bytes.ravel(), grad, 256) for grad in grad_inputs.T]
            ),
            filters=np.einsum("cf,cfi->fi", grad_pooled, inputs),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ hidden,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (filters, chunks, positions)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        width = FILTER_BYTES * EMBEDDING
        windows = sliding_window_view(embedded, width, axis=1)[:, ::EMBEDDING]
        stacked = np.ascontiguousarray(windows).reshape(-1, width)
        return (self.filters @ stacked.T).reshape(FILTERS, len(chunks), -1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    chunks_per_row: int = 32,
    steps: int = 800,
) -> ByteNetwork:
    """Train on at most ``max_rows`` documents that have a ``label`` of 0 or 1 in ``labels``.

    Chunks inherit their document's label. At most ``chunks_per_row`` evenly spaced chunks are
    sampled per document, which caps the sample at 33 MB by default. Null labels are skipped. If
    there are no labels, the network scores every text 0.5.
    """
    sample_chunks_udf = value_udf(
        partial(_sample_chunks_evenly, chunks_per_row), "binary"
    )
    sample = labelled_sample(docs, labels, max_rows)
    examples = sample.select(
        "doc_id",
        F.col("label").cast("float"),
        sample_chunks_udf("text").alias("chunks"),
    )
    examples = examples.toArrow().sort_by("doc_id")
    return train(examples["chunks"].to_pylist(), examples["label"].to_numpy(), steps)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, based only on the full ``text``.

    Null and empty texts are scored as one chunk of padding.
    """
    return docs.withColumn(
        "score", value_udf(network.probability, "double")(text_bytes())
    )


def split_into_chunks(text: bytes) -> list[bytes]:
    """Split ``text`` into overlapping fixed-size chunks, aligning the last one with its end."""
    last_start = max(len(text) - CHUNK_BYTES, 0)
    starts = [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]
    return [
        text[start : start + CHUNK_BYTES].ljust(CHUNK_BYTES, PADDING)
        for start in starts
    ]


def train(examples: Sequence[bytes], labels: np.ndarray, steps: int) -> ByteNetwork:
    """Train the network with Adam.

    Each example holds concatenated chunks. A mini-batch samples random examples and one random
    chunk from each.
    """
    rng = np.random.default_rng(0)
    network = _init_network(rng)
    if not examples:
        return network
    chunks = _as_matrix(examples)
    chunk_counts = np.array([len(example) // CHUNK_BYTES for example in examples])
    chunk_offsets = chunk_counts.cumsum() - chunk_counts
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1):
        indices = rng.integers(len(examples), size=CHUNKS_PER_STEP)
        batch = chunks[chunk_offsets[indices] + rng.integers(chunk_counts[indices])]
        gradients = network.gradient(batch, labels[indices])
        lr = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, gradient, (mean, mean_square) in zip(network, gradients, moments):
            mean += (1 - MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - SQUARE_DECAY) * (gradient**2 - mean_square)
            scale = np.sqrt(mean_square / (1 - SQUARE_DECAY**step)) + 1e-8
            weights -= lr * (
                mean / (1 - MEAN_DECAY**step) / scale + WEIGHT_DECAY * weights
            )
    return network


def _init_network(rng: np.random.Generator) -> ByteNetwork:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    width = FILTER_BYTES * EMBEDDING
    return ByteNetwork(
        embedding=sample_normal(0.3, 256, EMBEDDING),
        filters=sample_normal(width**-0.5, FILTERS, width),
        hidden=sample_normal(FILTERS**-0.5, FILTERS, HIDDEN),
        hidden_bias=np.full(HIDDEN, 0.5, np.float32),
        output=np.zeros(HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sample_chunks_evenly(at_most: int, text: bytes) -> bytes:
    chunks = split_into_chunks(text)
    indices = (
        np.linspace(0, len(chunks) - 1, min(at_most, len(chunks))).round().astype(int)
    )
    return b"".join(chunks[index] for index in indices)


def _as_matrix(chunks: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES)
