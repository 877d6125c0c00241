"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and an SVM classifier built on it.

Words are similar if they share short subsequences. Each occurrence is weighted by a factor of ``DECAY`` per
skipped character, so ``idxiot`` stays close to ``idiot``. The SVM is trained on Nyström features: the kernel
against a bounded set of landmark words, whitened by the landmark kernel matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from gridtally.llm.words import positions_within_rows

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6
# Maps the character offsets of a subsequence, relative to its first character, to the weight of an occurrence.
PATTERNS = {
    (0, *offsets): DECAY ** (offsets[-1] - len(offsets))
    for length in SUBSEQUENCE_LENGTHS
    for offsets in combinations(range(1, length + MAX_SKIPPED), length - 1)
}
MAX_PATTERN_OFFSET = max(pattern[-1] for pattern in PATTERNS)
WORD_BATCH_SIZE = 4096


class Features(NamedTuple):
    """Sparse vectors in COO format: word ``rows[i]`` has weight ``values[i]`` for subsequence ``codes[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    values: np.ndarray


def _encode_words(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-16 code units of the words, each wrapped in spaces, and the start offset of each word.

    Each word is followed by enough zero padding that no subsequence can span two words.
    """
    padding = "\0" * (MAX_SKIPPED + 1)
    joined = " " + f" {padding} ".join(words) + " " + padding if len(words) else ""
    code_units = np.frombuffer(
        (joined + "\0" * MAX_PATTERN_OFFSET).encode("utf-16-le"), "<u2"
    )
    return code_units, np.flatnonzero(code_units == ord(" "))[::2]


def _count_subsequences(words: Sequence[str]) -> Features:
    code_units, starts = _encode_words(words)
    size = len(code_units) - MAX_PATTERN_OFFSET
    word_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=size))
    occurrences = []
    for pattern, weight in PATTERNS.items():
        codes = np.zeros(size, np.uint64)
        is_valid = np.ones(size, bool)
        for shifted in (code_units[offset : offset + size] for offset in pattern):
            codes = codes << np.uint64(16) | shifted
            is_valid = is_valid & (shifted > 0)
        occurrences.append(
            (
                word_ids[is_valid],
                codes[is_valid],
                np.full(np.count_nonzero(is_valid), weight),
            )
        )
    rows, codes, weights = map(np.concatenate, zip(*occurrences))
    codes, inverse = np.unique(codes, return_inverse=True)
    flat_indices, inverse = np.unique(rows * len(codes) + inverse, return_inverse=True)
    rows, columns = np.divmod(flat_indices, max(len(codes), 1))
    return Features(rows, codes[columns], np.bincount(inverse, weights))


def _compute_l2_norms(counts: Features) -> np.ndarray:
    return np.sqrt(np.bincount(counts.rows, counts.values**2))


def extract_features(words: Sequence[str]) -> Features:
    """Return L2-normalized weighted subsequence counts. Words must not contain spaces or NUL."""
    counts = _count_subsequences(words)
    return counts._replace(
        values=counts.values / _compute_l2_norms(counts)[counts.rows]
    )


def compute_kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Return the normalized kernel matrix between the words and the landmarks."""
    right = extract_features(landmarks)
    sort_order = np.argsort(right.codes)
    right = Features(*(column[sort_order] for column in right))
    matrix = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 256):
        left = extract_features(words[start : start + 256])
        block = matrix[start : start + 256]
        first_match = np.searchsorted(right.codes, left.codes)
        match_counts = (
            np.searchsorted(right.codes, left.codes, side="right") - first_match
        )
        left_idx = np.repeat(np.arange(len(first_match)), match_counts)
        right_idx = np.repeat(first_match, match_counts) + positions_within_rows(
            match_counts
        )
        flat_indices = left.rows[left_idx] * len(landmarks) + right.rows[right_idx]
        block[:] = np.bincount(
            flat_indices, left.values[left_idx] * right.values[right_idx], block.size
        ).reshape(block.shape)
    return matrix


@dataclass(frozen=True)
class WordClassifier:
    """A trained SVM, with the sum over landmarks precomputed as one weight per subsequence and stored in a trie.

    ``letter_ids`` maps the landmarks' characters to ids. ``steps[n]`` is the transition table from a node at depth
    n and a character id to the child node, and ``weights[n]`` holds the child weights. Id 0 means no match.
    """

    letter_ids: np.ndarray
    steps: list[np.ndarray]
    weights: list[np.ndarray]
    bias: float

    @classmethod
    def of(
        cls, landmarks: Sequence[str], coefficients: np.ndarray, bias: float
    ) -> WordClassifier:
        """Build a classifier with the decision function ``compute_kernel(words, landmarks) @ coefficients + bias``."""
        rows, codes, values = extract_features(landmarks)
        lengths = sum(
            (codes >> np.uint64(16 * pos) > 0).astype(np.int64)
            for pos in range(max(SUBSEQUENCE_LENGTHS))
        )
        alphabet = np.unique(_encode_words(landmarks)[0])
        letter_ids = np.zeros(1 << 16, np.uint16)
        letter_ids[alphabet] = np.arange(len(alphabet))
        nodes = np.ones(len(codes), np.int64)
        transitions = []
        weights = []
        for length in range(1, max(SUBSEQUENCE_LENGTHS) + 1):
            is_active = lengths >= length
            code_units = (
                codes[is_active] >> (16 * (lengths[is_active] - length)).view(np.uint64)
            ).astype(np.uint16)
            edges, inverse = np.unique(
                nodes[is_active] * len(alphabet) + letter_ids[code_units],
                return_inverse=True,
            )
            transitions.append(
                np.zeros((len(weights[-1]) if weights else 2, len(alphabet)), np.int32)
            )
            transitions[-1].flat[edges], nodes[is_active] = (
                np.arange(1, len(edges) + 1),
                inverse + 1,
            )
            is_terminal = lengths == length
            weights.append(
                np.bincount(
                    nodes[is_terminal],
                    values[is_terminal] * coefficients[rows[is_terminal]],
                    len(edges) + 1,
                )
            )
        return cls(letter_ids, transitions, weights, bias)

    def margins(self, words: Sequence[str], floor: float) -> np.ndarray:
        """Return each word's margin, clipped below at ``floor``. Empty words get ``floor``."""
        batches = (
            words[start : start + WORD_BATCH_SIZE]
            for start in range(0, len(words), WORD_BATCH_SIZE)
        )
        return np.concatenate(
            [np.zeros(0), *(self._margins(batch, floor) for batch in batches)]
        )

    def _margins(self, words: Sequence[str], floor: float) -> np.ndarray:
        code_units, starts = _encode_words(words)
        ids = self.letter_ids.take(code_units).astype(np.int32)
        size = len(code_units) - MAX_PATTERN_OFFSET
        nodes, position_scores = {(): 1}, np.zeros(size)
        for prefix in sorted(
            {
                pattern[:length]
                for pattern in PATTERNS
                for length in range(1, len(pattern) + 1)
            }
        ):
            transitions = self.steps[len(prefix) - 1]
            nodes[prefix] = transitions.take(
                nodes[prefix[:-1]] * transitions.shape[1]
                + ids[prefix[-1] : prefix[-1] + size]
            )
            if prefix in PATTERNS:
                position_scores += (
                    PATTERNS[prefix] * self.weights[len(prefix) - 1]
                ).take(nodes[prefix])
        raw_scores = np.add.reduceat(position_scores, starts)

        # A word's norm is smallest when no subsequence repeats. Compute the exact norm only for words that
        # would exceed the floor at this lower bound.
        lengths = np.diff(starts, append=size) - MAX_SKIPPED - 1
        min_norms = np.sqrt(
            sum(
                weight**2 * np.maximum(lengths - pattern[-1], 0)
                for pattern, weight in PATTERNS.items()
            )
        )
        margins = np.full(len(words), floor)
        if len(
            candidates := np.flatnonzero(
                np.maximum(raw_scores, 0) > (floor - self.bias) * min_norms
            )
        ):
            margins[candidates] = np.maximum(
                raw_scores[candidates]
                / _compute_l2_norms(
                    _count_subsequences([words[row] for row in candidates])
                )
                + self.bias,
                floor,
            )
        return margins


def train(
    toxic_words: Sequence[str],
    clean_words: Sequence[str],
    landmarks: Sequence[str],
    penalty: float = 10.0,
) -> WordClassifier:
    """Fit an SVM with squared hinge loss, using Newton steps on the words that violate the margin.

    The bias is fixed at -1, so a word that resembles no landmark is classified as clean.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(compute_kernel(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = compute_kernel([*toxic_words, *clean_words], landmarks) @ whitening
    labels = np.repeat([1.0, -1.0], [len(toxic_words), len(clean_words)])
    bias = -1.0
    ridge = np.eye(features.shape[1]) / penalty
    violations = np.ones(len(features), bool)
    for _ in range(50):
        active_set = features[violations]
        weights = np.linalg.solve(
            active_set.T @ active_set + ridge,
            active_set.T @ (labels[violations] - bias),
        )
        violations, prev_violations = (
            labels * (features @ weights + bias) < 1,
            violations,
        )
        if (violations == prev_violations).all():
            break
    return WordClassifier.of(landmarks, whitening @ weights, bias)
