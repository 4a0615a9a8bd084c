"""A convolutional text classifier based on Kim, "CNNs for Sentence Classification" (EMNLP 2014).

A word's embedding is the sum of a few embedding table rows, indexed by hashes of the word and its
stems, so no vocabulary is stored and inflections share weights. Filters of several widths are
convolved over the embeddings and max-pooled. They are also mean-pooled, because max pooling alone
cannot distinguish a single match in a long document from many matches in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import slice_by_bytes
from quayside.llm.boosting import logistic
from quayside.llm.words import TextBuffer

BUCKETS = 1 << 19
STEM_BYTES = (4, 6)

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_BLOCK_WORDS = 1 << 14
_DENSITY_WORDS = 100
_FREQUENT_IN_TEXTS = 20


@dataclass(frozen=True)
class HashedWords:
    """The hash buckets of each word in a batch of texts, and the word count of each text."""

    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Split texts into lowercase alphanumeric words and hash them."""
        buckets = [np.empty((0, 2 + len(STEM_BYTES)), np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in slice_by_bytes(texts):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(texts[chunk]), _NON_ASCII_SEPARATOR, " "
            )
            words = TextBuffer(normalized).split(_SEPARATORS)
            stems = (words.stem_hashes(size) >> size for size in STEM_BYTES)
            hashes = np.column_stack([words.hashes, words.hashes >> 32, *stems])
            buckets.append((hashes & (BUCKETS - 1)).astype(np.int32))
            counts.append(words.counts)
        return cls(np.concatenate(buckets), np.concatenate(counts))

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def only(self, kept: np.ndarray) -> HashedWords:
        """Filter words by the boolean mask ``kept``, preserving the number of texts."""
        counts = np.bincount(self.owners[kept], minlength=len(self.counts))
        return HashedWords(self.buckets.compress(kept, axis=0), counts)


@dataclass
class ConvNet:
    """Model weights. Each row of ``filters`` has one vector per tap, zero-padded past its width."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    prior: np.ndarray

    def predict(self, words: HashedWords) -> np.ndarray:
        """Return the positive-class probability for each text."""
        return logistic(self.pool(words) @ self.output + self.prior)

    def pool(self, words: HashedWords) -> np.ndarray:
        """Return each text's max activations per filter, then its log activation densities."""
        text_ids = words.owners
        maxima, sums = np.zeros((2, len(words.counts), len(self.biases)))
        for start in range(0, len(text_ids), _BLOCK_WORDS):
            activations = self.respond(self.windows(words.buckets, text_ids, start))
            block_text_ids = text_ids[start : start + _BLOCK_WORDS]
            offsets = np.flatnonzero(np.diff(block_text_ids, prepend=-1))
            ids = block_text_ids[offsets]
            maxima[ids] = np.maximum(
                maxima[ids], np.maximum.reduceat(activations, offsets, 1).T
            )
            sums[ids] += np.add.reduceat(activations, offsets, 1).T
        densities = (
            sums * _DENSITY_WORDS / np.maximum(words.counts, _DENSITY_WORDS)[:, None]
        )
        return np.hstack([maxima, np.log1p(densities)])

    def windows(
        self, buckets: np.ndarray, text_ids: np.ndarray, start: int
    ) -> np.ndarray:
        """Build sliding embedding windows for a block of words, zero-padded at each text's end."""
        dim = self.embeddings.shape[1]
        n_taps = self.filters.shape[1] // dim
        span = slice(start, start + _BLOCK_WORDS + n_taps - 1)
        vectors = self.embeddings.take(buckets[span].T, axis=0).sum(axis=0)
        text_ids = text_ids[span]
        windows = np.zeros((len(text_ids), n_taps, dim), np.float32)
        windows[:, 0] = vectors
        for tap in range(1, n_taps):
            windows[:-tap, tap] = vectors[tap:]
            windows[np.flatnonzero(text_ids[:-tap] != text_ids[tap:]), tap] = 0
        return windows[:_BLOCK_WORDS]

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """Compute ReLU activations, with one row per filter and one column per window."""
        activations = self.filters @ windows.reshape(len(windows), -1).T
        activations += self.biases[:, None]
        return np.maximum(activations, 0, out=activations)


@dataclass(frozen=True)
class Gradient:
    """Gradient of the summed log loss: sparse for embedding ``rows``, dense by parameter name."""

    rows: np.ndarray
    embeddings: np.ndarray
    dense: dict[str, np.ndarray]


def compute_gradient(
    model: ConvNet, words: HashedWords, labels: np.ndarray
) -> Gradient:
    """Backpropagate through the windows that activate at least one filter."""
    pooled = model.pool(words)
    errors = logistic(pooled @ model.output + model.prior) - labels
    maxima, log_densities = np.hsplit(pooled, 2)
    grad_max, grad_log_density = np.hsplit(np.outer(errors, model.output), 2)
    scale = _DENSITY_WORDS / np.maximum(words.counts, _DENSITY_WORDS)
    grad_sum = grad_log_density * np.exp(-log_densities) * scale[:, None]

    text_ids = words.owners
    grad_filters = np.zeros_like(model.filters)
    grad_biases = np.zeros_like(model.biases)
    grad_words = np.zeros((len(text_ids), model.embeddings.shape[1]), np.float32)
    ends = np.cumsum(words.counts)
    for start in range(0, len(text_ids), _BLOCK_WORDS):
        windows = model.windows(words.buckets, text_ids, start)
        activations = model.respond(windows)
        active = np.flatnonzero(activations.any(axis=0))
        windows = windows[active]
        activations = activations.T[active]
        ids = text_ids[start + active]
        grad_activations = (
            grad_sum[ids] + grad_max[ids] * (activations == maxima[ids])
        ) * (activations > 0)
        grad_filters += grad_activations.T @ windows.reshape(-1, model.filters.shape[1])
        grad_biases += grad_activations.sum(axis=0)
        grad_windows = (grad_activations @ model.filters).reshape(windows.shape)
        for tap in range(windows.shape[1]):
            in_bounds = start + active + tap < ends[ids]
            grad_words[start + active[in_bounds] + tap] += grad_windows[in_bounds, tap]

    nonzero = np.flatnonzero(grad_words.any(axis=1))
    rows, inverse = np.unique(words.buckets[nonzero], return_inverse=True)
    grad_rows = np.zeros((len(rows), grad_words.shape[1]), np.float32)
    np.add.at(
        grad_rows,
        inverse.reshape(-1, words.buckets.shape[1]),
        grad_words[nonzero, None],
    )
    dense = {"filters": grad_filters, "biases": grad_biases}
    return Gradient(
        rows, grad_rows, dense | {"output": errors @ pooled, "prior": errors.sum()}
    )


@dataclass(frozen=True)
class ConvNetTrainer:
    """Configure a network and train it with Adagrad on random mini-batches with word dropout."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    vector_size: int = 8
    steps: int = 500
    batch_texts: int = 32
    word_dropout: float = 0.1
    learning_rate: float = 0.1
    embedding_rate: float = 0.04
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> ConvNet:
        """Train on 0/1 labels. Texts are hashed per batch, as hashes use more memory than text."""
        rng = np.random.default_rng(self.seed)
        model = self._initial(texts, labels, rng)
        width_mask = model.filters != 0
        row_sum_sq = np.ones(BUCKETS, np.float32)
        sum_sq: dict[str, np.ndarray] = {}
        for _ in range(self.steps):
            batch_idx = rng.choice(
                len(labels), min(self.batch_texts, len(labels)), replace=False
            )
            batch = HashedWords.of(texts.take(batch_idx))
            batch = batch.only(rng.random(len(batch.buckets)) >= self.word_dropout)
            grads = compute_gradient(model, batch, labels[batch_idx])
            row_sum_sq[grads.rows] += (grads.embeddings**2).sum(axis=1)
            rates = self.embedding_rate / np.sqrt(row_sum_sq[grads.rows, None])
            model.embeddings[grads.rows] -= rates * grads.embeddings
            for name, grad in grads.dense.items():
                sum_sq[name] = sum_sq.get(name, 1.0) + grad**2
                getattr(model, name)[...] -= (
                    self.learning_rate * grad / np.sqrt(sum_sq[name])
                )
            model.filters *= width_mask
        return model

    def _initial(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> ConvNet:
        """Initialize the weights so that filters activate on predictive words.

        With random initialization, max pooling over a long text rarely selects the predictive
        words, and the network overfits before it finds them. Only frequent words get a random
        component, which allows phrases to be learned while unseen words stay neutral.
        """
        doc_freq = np.zeros((2, BUCKETS), np.float32)
        for chunk in slice_by_bytes(texts):
            words = HashedWords.of(texts[chunk])
            for label, buckets in zip(
                labels[chunk], np.split(words.buckets, words.counts.cumsum())
            ):
                doc_freq[label, buckets] += 1
        is_frequent = doc_freq.sum(axis=0) >= _FREQUENT_IN_TEXTS
        embeddings = np.zeros((BUCKETS, self.vector_size), np.float32)
        embeddings[is_frequent] = rng.normal(
            0, 0.1, (is_frequent.sum(), self.vector_size)
        )
        embeddings[:, 0] = _excess_positive_rate(
            doc_freq, (labels.sum() + 1) / (len(labels) + 2)
        )
        widths = np.repeat(self.widths, self.filters_per_width)
        filters = rng.normal(0, 0.1, (len(widths), widths.max(), self.vector_size))
        filters[:, :, 0] += 1
        filters[np.arange(widths.max()) >= widths[:, None]] = 0
        return ConvNet(
            embeddings,
            filters.reshape(len(widths), -1).astype(np.float32),
            biases=rng.uniform(-0.8, -0.1, len(widths)).astype(np.float32),
            output=np.full(2 * len(widths), 0.1),
            prior=np.array(-4.0),
        )


def _excess_positive_rate(
    doc_freq: np.ndarray, base_rate: float, z: float = 2.5
) -> np.ndarray:
    """Conservatively estimate how far each bucket's positive rate exceeds the base rate.

    ``doc_freq`` holds the number of texts per label and bucket. The estimate uses the lower bound
    of the Wilson score interval at ``z`` standard deviations.
    """
    n_texts = doc_freq.sum(axis=0)
    margin = z * np.sqrt(doc_freq.prod(axis=0) / np.maximum(n_texts, 1) + z**2 / 4)
    lower_bound = (doc_freq[1] + z**2 / 2 - margin) / (n_texts + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
