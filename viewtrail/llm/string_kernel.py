"""Support vector machine (SVM) with a gap-weighted subsequence kernel, linearised using Nyström landmarks.

Word similarity is based on shared character subsequences, weighted down by the number of gaps. An offensive word
with inserted letters therefore stays similar to the original. The kernel of two sentences is the sum over their word
pairs. (Lodhi et al., "Text classification using string kernels", 2002; Williams and Seeger, "Using the Nyström
method to speed up kernel machines", 2001.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrail.llm.batches import split_by_weight, expand_ranges, counts_to_offsets
from viewtrail.llm.words import mix64, concat_text_bytes

# Size of the feature hashing space for subsequences.
NUM_SLOTS = 1 << 21
_CHARACTERS_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of `length` characters with up to `max_gaps` skipped characters.

    Each gap multiplies the weight by `decay`. Word start and end markers count as characters. Each word's weights
    are L2-normalised, assuming no subsequence repeats.
    """

    length: int = 5
    max_gaps: int = 2
    decay: float = 0.6

    def _walk(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each gap count, yield word indices, weights and one slot array per gap pattern, by start position."""
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        codes = np.frombuffer(
            concat_text_bytes(words, "\x02", "\x03")[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            np.uint32,
        )
        codes = np.append(codes, np.zeros(self.length + self.max_gaps, np.uint64))
        hashes = [
            (mix64(codes * self.length + position) % NUM_SLOTS).astype(np.int32)
            for position in range(self.length)
        ]

        word_indices, positions = expand_ranges(np.zeros_like(sizes), sizes)
        spans = range(self.length, self.length + self.max_gaps + 1)
        squared_norms = sum(
            np.maximum(sizes - span + 1, 0)
            * math.comb(span - 2, self.length - 2)
            * self.decay ** (2 * (span - self.length))
            for span in spans
        )
        scales = np.float32(np.maximum(squared_norms, 1) ** -0.5)[word_indices]
        remaining_chars = sizes[word_indices] - positions
        num_chars = len(word_indices)
        for span in spans:
            endpoint_hashes = (
                hashes[0][:num_chars] ^ hashes[-1][span - 1 : span - 1 + num_chars]
            )
            slots = [
                reduce(
                    np.bitwise_xor,
                    (
                        hashes[n][offset : offset + num_chars]
                        for n, offset in enumerate(inner_offsets, 1)
                    ),
                    endpoint_hashes,
                )
                for inner_offsets in combinations(range(1, span - 1), self.length - 2)
            ]
            yield word_indices, scales * (remaining_chars >= span) * np.float32(
                self.decay ** (span - self.length)
            ), slots

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as COO (word, slot, weight) arrays. Row inner products give the kernel."""
        entries = [
            (word_indices[weights > 0], slot[weights > 0], weights[weights > 0])
            for word_indices, weights, slots in self._walk(words)
            for slot in slots
        ]
        word_indices, slots, weights = map(np.concatenate, zip(*entries))
        return word_indices, slots, weights

    def project(self, words: pa.Array, slot_weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each word's feature vector with `slot_weights`."""
        scores = np.zeros(len(words))
        for chunk in _runs(words):
            for word_indices, weights, slots in self._walk(words[chunk]):
                scores[chunk] += np.bincount(
                    word_indices, weights * sum(map(slot_weights.take, slots))
                )
        return scores


def _runs(
    words: pa.Array, chars_per_batch: int = _CHARACTERS_PER_BATCH
) -> Iterator[slice]:
    return split_by_weight(pc.binary_length(words).to_numpy() + 2, chars_per_batch)


class Landmarks:
    """A few hundred landmark words whose feature vectors span the search space of the SVM decision function."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array) -> None:
        self._kernel, self._count = kernel, len(words)
        word_indices, slots, weights = kernel.features(words)
        keys, inverse = np.unique(
            slots.astype(np.int64) * len(words) + word_indices, return_inverse=True
        )
        (self._slots, self._owners), self._weights = np.divmod(
            keys, len(words)
        ), np.bincount(inverse, weights)
        self._slot_starts = counts_to_offsets(
            np.bincount(self._slots, minlength=NUM_SLOTS)
        ).astype(np.int32)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(words).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-4
        self._whitening = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    @property
    def dimensions(self) -> int:
        return self._whitening.shape[1]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        matrix = np.zeros((len(words), self._count), np.float32)
        for chunk in _runs(words, _CHARACTERS_PER_BATCH // 16):
            word_indices, slots, weights = self._kernel.features(words[chunk])
            word_entries, landmark_entries = expand_ranges(
                self._slot_starts[slots],
                self._slot_starts[slots + 1] - self._slot_starts[slots],
            )
            flat_indices = (word_indices * self._count)[word_entries] + self._owners[
                landmark_entries
            ]
            matrix[chunk].flat = np.bincount(
                flat_indices,
                weights[word_entries] * self._weights[landmark_entries],
                matrix[chunk].size,
            )
        return matrix

    def embed(self, similarities: np.ndarray) -> np.ndarray:
        """Map landmark similarities to Nyström features, whose inner products approximate the kernel."""
        return similarities @ self._whitening

    def slot_weights(self, feature_weights: np.ndarray) -> np.ndarray:
        """Convert Nyström feature weights to per-slot weights, so that scoring does not need the landmarks."""
        coefficients = self._whitening @ feature_weights
        return np.bincount(
            self._slots, self._weights * coefficients[self._owners], NUM_SLOTS
        ).astype(np.float32)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton steps on the support vectors, and return (weights, bias).

    (Chapelle, "Training a support vector machine in the primal", 2007.)
    """
    labels = np.where(is_positive, 1.0, -1.0)
    ridge = np.append(np.ones(features.shape[1]), 1e-3) / cost

    def compute_slacks(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ weights[:-1].astype(features.dtype) + weights[-1]),
            0,
        )

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ (ridge * weights) + np.square(compute_slacks(weights)).sum()

    weights, improvement = np.zeros(len(ridge)), math.inf
    while improvement > 1e-4 * (loss := compute_loss(weights)):
        support_indices = np.flatnonzero(compute_slacks(weights))
        hessian = np.diag(ridge)
        rhs = np.zeros(len(ridge))
        for rows in np.split(
            support_indices,
            range(_ROWS_PER_BATCH, len(support_indices), _ROWS_PER_BATCH),
        ):
            vectors = np.column_stack(
                [features[rows], np.ones(len(rows), features.dtype)]
            )
            hessian += vectors.T @ vectors
            rhs += labels[rows] @ vectors
        step = np.linalg.solve(hessian, rhs) - weights
        weights = min(
            (weights + step * step_size for step_size in (1, 0.5, 0.2, 0.05, 0)),
            key=compute_loss,
        )
        improvement = loss - compute_loss(weights)
    return weights[:-1], float(weights[-1])
