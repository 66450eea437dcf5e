import numpy as np
import pytest

from lendhouse.llm import crf

LONGEST, LABELS = 3, 2


def enumerate_labellings(size, start=0):
    if start == size:
        yield []
    for end in range(start + 1, min(start + LONGEST, size) + 1):
        yield from (
            [(start, end, label), *rest]
            for label in range(LABELS)
            for rest in enumerate_labellings(size, end)
        )


def score_labelling(labelling, scores, transitions):
    transition_score = sum(
        transitions[prev[2], curr[2]] for prev, curr in zip(labelling, labelling[1:])
    )
    return transition_score + sum(
        scores[end - 1, end - start - 1, label] for start, end, label in labelling
    )


@pytest.mark.parametrize("size", range(7))
def test_viterbi_decode_matches_brute_force(size):
    rng = np.random.default_rng(size)
    for _ in range(10):
        scores, transitions = rng.normal(size=(size, LONGEST, LABELS)), rng.normal(
            size=(LABELS, LABELS)
        )
        best = max(
            enumerate_labellings(size),
            key=lambda labelling: score_labelling(labelling, scores, transitions),
        )
        assert crf.viterbi_decode(scores, size, transitions) == best


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 1, 3])
    scores = rng.normal(size=(3, 5, LONGEST, LABELS))
    transitions = rng.normal(size=(LABELS, LABELS))
    segment_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for n, size in enumerate(lengths):
        weights = np.exp(
            [
                score_labelling(labelling, scores[n], transitions)
                for labelling in enumerate_labellings(size)
            ]
        )
        for labelling, probability in zip(
            enumerate_labellings(size), weights / weights.sum()
        ):
            for start, end, label in labelling:
                segment_marginals[n, end - 1, end - start - 1, label] += probability
            for prev, curr in zip(labelling, labelling[1:]):
                transition_counts[prev[2], curr[2]] += probability
    for actual, expected in zip(
        crf.compute_marginals(scores, lengths, transitions),
        (segment_marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)
