"""Batched gradient computation and Viterbi decoding for a linear-chain conditional random field.

`emissions` has one row per token and one column per tag, with all sequences concatenated.
``transitions[a, b]`` is the score of moving from tag a to tag b. Tag 0 is the "outside" tag, which
also serves as the start and end state of every sequence.
"""

from collections.abc import Iterator

import numpy as np

from seekerlens.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
)

OUTSIDE_TAG = 0

# Limits the size of the (sequences, tags, tags) array allocated at each decoding step.
SEQUENCES_PER_BATCH = 4096


def gradient(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    tags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients of `tags` w.r.t. `emissions` and `transitions`.

    Uses the forward-backward algorithm with per-token rescaling. Sequences must be non-empty.
    """
    first_idx = lengths_to_offsets(lengths)[:-1]
    last_idx = lengths_to_offsets(lengths)[1:] - 1
    potentials = np.exp(emissions - emissions.max(1, keepdims=True))
    exp_transitions = np.exp(transitions)
    potentials[first_idx] *= exp_transitions[OUTSIDE_TAG]
    potentials[last_idx] *= exp_transitions[:, OUTSIDE_TAG]
    timesteps = list(_iter_timesteps(first_idx, lengths))[1:]
    forward = _normalize_probabilities(potentials)
    backward = np.ones_like(potentials)
    for idx in timesteps:
        forward[idx] = _normalize_probabilities(
            forward[idx - 1] @ exp_transitions * potentials[idx]
        )
    transition_grad = np.zeros_like(transitions)
    for idx in reversed(timesteps):
        weighted_backward = _normalize_probabilities(potentials[idx] * backward[idx])
        backward[idx - 1] = weighted_backward @ exp_transitions.T
        normalizer = (forward[idx - 1] * backward[idx - 1]).sum(1, keepdims=True)
        transition_grad += exp_transitions * (
            (forward[idx - 1] / normalizer).T @ weighted_backward
        )
        np.subtract.at(transition_grad, (tags[idx - 1], tags[idx]), 1)

    emission_grad = _normalize_probabilities(forward * backward)
    emission_grad[np.arange(len(tags)), tags] -= 1
    transition_grad[OUTSIDE_TAG] += emission_grad[first_idx].sum(0)
    transition_grad[:, OUTSIDE_TAG] += emission_grad[last_idx].sum(0)
    return emission_grad, transition_grad


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence, breaking ties by the lower tag.

    A token is always "outside" if that tag outscores every other by more than any two transitions
    could offset. Splitting at these tokens yields short segments even for long texts, without
    changing the result.
    """
    max_incoming_gain = (transitions - transitions[:, [OUTSIDE_TAG]]).max(0)
    max_outgoing_gain = (transitions - transitions[[OUTSIDE_TAG]]).max(1)
    candidate_idx = np.flatnonzero(
        (
            emissions + (max_incoming_gain + max_outgoing_gain).astype(emissions.dtype)
        ).argmax(1)
    )
    _, run_lengths = find_equal_runs(
        candidate_idx - np.arange(len(candidate_idx)),
        lengths_to_run_ids(lengths)[candidate_idx],
    )
    run_offsets = lengths_to_offsets(run_lengths)
    tags = np.full(len(emissions), OUTSIDE_TAG)
    for start in range(0, len(run_lengths), SEQUENCES_PER_BATCH):
        batch_lengths = run_lengths[start : start + SEQUENCES_PER_BATCH]
        idx = candidate_idx[
            run_offsets[start] : run_offsets[start + len(batch_lengths)]
        ]
        tags[idx] = _decode_best_paths(
            emissions[idx].astype(np.float64), batch_lengths, transitions
        )
    return tags


def _decode_best_paths(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    first_idx = lengths_to_offsets(lengths)[:-1]
    last_idx = lengths_to_offsets(lengths)[1:] - 1
    scores[first_idx] += transitions[OUTSIDE_TAG]
    scores[last_idx] += transitions[:, OUTSIDE_TAG]
    timesteps = list(_iter_timesteps(first_idx, lengths))[1:]
    backpointers = np.zeros(scores.shape, np.int16)
    for idx in timesteps:
        candidate_scores = scores[idx - 1][:, :, None] + transitions
        backpointers[idx] = candidate_scores.argmax(1)
        scores[idx] += candidate_scores.max(1)
    tags = scores.argmax(1)
    for idx in reversed(timesteps):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def _iter_timesteps(starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices at each timestep, skipping sequences that have already ended."""
    for step in range(lengths.max(initial=0)):
        starts = starts[lengths > step]
        lengths = lengths[lengths > step]
        yield starts + step


def _normalize_probabilities(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(1, keepdims=True)
