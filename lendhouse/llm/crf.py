"""Training and decoding for semi-Markov conditional random fields (CRFs).

Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (2004). A segmentation
splits a sequence into labelled segments and is scored by summing segment and label transition scores. With
segments of length one, this reduces to a linear-chain CRF. Segment scores are indexed [last item, length - 1, label].
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

# Mask value for disallowed segments. Unlike -inf, subtracting it from itself does not produce NaN.
FORBIDDEN_SCORE = -1e4


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts for a batch using the forward-backward algorithm.

    `scores` has an additional leading batch dimension. Padding beyond each sequence's entry in `lengths` is ignored.
    """
    batch_size, seq_len, max_segment_len, num_labels = scores.shape
    # Forward log-scores over all segmentations of a prefix, by the label ending or starting at each position.
    alpha_end = np.zeros((batch_size, seq_len + 1, num_labels))
    alpha_start = np.zeros((batch_size, seq_len + 1, num_labels))

    def score_paths_to(end: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(end - 1, max(end - max_segment_len, 0) - 1, -1)
        return starts, alpha_start[:, starts] + scores[:, end - 1, : len(starts)]

    for end in range(1, seq_len + 1):
        alpha_end[:, end] = _logsumexp(score_paths_to(end)[1])
        alpha_start[:, end] = _logsumexp(alpha_end[:, end, :, None] + transitions)

    marginals = np.zeros(scores.shape)
    transition_counts = np.zeros_like(transitions)
    start_probs = np.zeros_like(alpha_start)
    for end in range(seq_len, 0, -1):
        transition_probs = start_probs[:, end, None] * np.exp(
            alpha_end[:, end, :, None] + transitions - alpha_start[:, end, None]
        )
        final_probs = np.exp(alpha_end[:, end] - _logsumexp(alpha_end[:, end])[:, None])
        end_probs = np.where(
            (lengths == end)[:, None], final_probs, transition_probs.sum(axis=2)
        )
        starts, path_scores = score_paths_to(end)
        marginals[:, end - 1, : len(starts)] = segment_probs = end_probs[
            :, None
        ] * np.exp(path_scores - alpha_end[:, end, None])
        start_probs[:, starts] += segment_probs
        transition_counts += transition_probs.sum(axis=0)
    return marginals, transition_counts


def viterbi_decode(
    scores: Iterable[np.ndarray], seq_len: int, transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the highest-scoring segmentation as (start, exclusive end, label) tuples.

    `scores` yields the scores of the segments ending at each of the `seq_len` positions, so they do not
    all need to be in memory.
    """
    labels = np.arange(len(transitions))
    start_scores = np.zeros((seq_len + 1, len(labels)))
    end_scores = np.zeros(len(labels))
    length_backpointers, label_backpointers = np.zeros(
        (2, seq_len + 1, len(labels)), np.int16
    )
    for end, segment_scores in enumerate(scores, 1):
        path_scores = (
            start_scores[end - 1 :: -1][: len(segment_scores)] + segment_scores[:end]
        )
        length_backpointers[end] = best_indices = path_scores.argmax(axis=0)
        end_scores = path_scores[best_indices, labels]
        transition_scores = end_scores[:, None] + transitions
        label_backpointers[end] = best_indices = transition_scores.argmax(axis=0)
        start_scores[end] = transition_scores[best_indices, labels]

    segments = []
    end = seq_len
    label = int(end_scores.argmax())
    while end:
        start = end - int(length_backpointers[end, label]) - 1
        segments.append((start, end, label))
        end = start
        label = int(label_backpointers[start, label])
    return segments[::-1]


class Adagrad:
    """In-place gradient ascent with per-weight learning rates that decay as squared gradients accumulate."""

    def __init__(self, params: Sequence[np.ndarray], rate: float) -> None:
        self._arrays, self._rate = params, rate
        self._squares = [np.full_like(param, 1e-2) for param in params]

    def step(self, *gradients: np.ndarray) -> None:
        for param, sum_squares, gradient in zip(
            self._arrays, self._squares, gradients, strict=True
        ):
            sum_squares += np.square(gradient)
            param += self._rate * gradient / np.sqrt(sum_squares)


def _logsumexp(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along axis 1."""
    max_values = values.max(axis=1)
    return max_values + np.log(np.exp(values - max_values[:, None]).sum(axis=1))
