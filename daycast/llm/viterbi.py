"""Batched Viterbi decoding with a constant penalty for every label change."""

import numpy as np

BLOCK_SIZE = 64


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of every span in the Viterbi paths, ordered by start index.

    ``scores`` is an integer matrix of shape (items, labels), and ``offsets`` delimits the sequences. Ties are
    broken by keeping the current label, then by choosing the lowest label index.
    """
    num_items = len(scores)
    if not num_items:
        return np.zeros(0, int), np.zeros(0, int)
    non_empty = np.diff(offsets) > 0
    sequence_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    relative_scores = _forward_pass(scores, sequence_starts, penalty)

    is_transition = np.zeros(relative_scores.shape, bool)
    is_transition[:, 1:] = relative_scores[:, :-1] < -penalty
    is_transition[:, sequence_starts] = True
    transitions = np.flatnonzero(is_transition)
    spans = []
    while len(ends):
        labels = relative_scores[:, ends - 1].argmax(axis=0)
        starts = (
            transitions[np.searchsorted(transitions, labels * num_items + ends) - 1]
            - labels * num_items
        )
        spans.append((starts, labels))
        ends = starts[starts > sequence_starts]
        sequence_starts = sequence_starts[starts > sequence_starts]
    starts, labels = np.concatenate(spans, axis=1)
    order = np.argsort(starts)
    return starts[order], labels[order]


def _forward_pass(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the score of the best path ending at each label and item, relative to the best path at that item.

    Blocks of items are processed together, each from an estimated initial state. A block is recomputed until its
    initial state matches the previous block's final state. The result is exact, and converges quickly because the
    penalty limits how long earlier items affect a path.
    """
    num_items, num_labels = scores.shape
    num_blocks = -(-num_items // BLOCK_SIZE)
    floors = np.full(num_blocks * BLOCK_SIZE, -penalty, np.int32)
    floors[sequence_starts] = 0
    floors = floors.reshape(num_blocks, BLOCK_SIZE).T
    emissions = (
        np.pad(scores, ((0, num_blocks * BLOCK_SIZE - num_items), (0, 0)))
        .reshape(num_blocks, BLOCK_SIZE, num_labels)
        .transpose(1, 2, 0)
    )

    relative_scores = np.empty(emissions.shape, np.int32)
    initial_states = np.zeros((num_labels, num_blocks), np.int32)
    stale_blocks = np.arange(num_blocks)
    while len(stale_blocks):
        previous_state = initial_states[:, stale_blocks]
        states = emissions.take(stale_blocks, axis=2)
        for state, floor in zip(states, floors.take(stale_blocks, axis=1)):
            state += np.maximum(previous_state, floor)
            state -= state.max(axis=0)
            previous_state = state
        relative_scores[:, :, stale_blocks] = states
        stale_blocks = (
            np.flatnonzero(
                (initial_states[:, 1:] != relative_scores[-1, :, :-1]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
