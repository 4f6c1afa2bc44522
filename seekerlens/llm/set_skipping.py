"""Index-level and answer-level skipping for exact set-similarity joins (Wang et al., 2017).

Both operate on the bounded number of sets that Spark has grouped into one tile.
"""

from typing import NamedTuple

import numpy as np

from seekerlens.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)


class TokenSets(NamedTuple):
    """Sets sorted by ascending size. Each stores its shared `tokens` as 0-based ids, rarest first.

    A set's size also includes the tokens unique to it, which sort before the stored tokens.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.tokens.max()) + 1

    def listed(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]


def min_required_overlap(
    size: np.ndarray | int, other_size: np.ndarray | int, percent: int
) -> np.ndarray:
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    return -(-percent * (size + other_size) // (100 + percent))


class SkipIndex:
    """An inverted index of set prefixes, split into blocks by set size and sorted by position.

    If a token occurs too late in a set for the remaining tokens to reach the required overlap, the
    same holds for all later sets in that block, so the probe skips to the next block.
    """

    def __init__(self, sets: TokenSets, percent: int):
        self.sets = sets
        self.percent = percent
        self.no_token = sets.n_tokens
        self.scale = int(sets.sizes[-1]) + 1
        lengths = np.diff(sets.offsets)
        prefix_lengths = np.maximum(
            lengths - min_required_overlap(sets.sizes, sets.sizes, percent) + 1, 0
        )
        set_ids = lengths_to_run_ids(prefix_lengths)
        tokens = sets.tokens[concat_ranges(sets.offsets[:-1], prefix_lengths)]
        positions = concat_ranges(sets.sizes - lengths, prefix_lengths)
        block_keys = tokens * self.scale + sets.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self.members = set_ids[order]
        self.tokens = tokens[order]
        self.block_starts, block_lengths = find_equal_runs(block_keys[order])
        self.block_keys = block_keys[order[self.block_starts]]
        self.entry_keys = (
            lengths_to_run_ids(block_lengths) * self.scale + positions[order]
        )

    def entries(self, probe: int) -> np.ndarray:
        """Return the index entries that remain for `probe` after skipping."""
        size = self.sets.sizes[probe]
        tokens = self.sets.listed(probe)
        min_size = -(-self.percent * size // 100)
        prefix_keys = tokens[: max(len(tokens) - min_size + 1, 0)] * self.scale
        remaining = len(tokens) - np.arange(len(prefix_keys))
        max_sizes = np.minimum(
            remaining * (100 + self.percent) // self.percent - size, size
        )
        first = self.block_keys.searchsorted(prefix_keys + min_size)
        stop = self.block_keys.searchsorted(prefix_keys + max_sizes, "right")
        blocks = concat_ranges(first, np.maximum(stop - first, 0))

        sizes = self.block_keys[blocks] % self.scale
        starts = self.block_starts[blocks]
        last_position = sizes - min_required_overlap(size, sizes, self.percent)
        skip_from = self.entry_keys.searchsorted(
            blocks * self.scale + last_position, "right"
        )
        return concat_ranges(starts, skip_from - starts)

    def candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets that precede `probe`, and the first token shared with each."""
        entries = self.entries(probe)
        first_tokens = np.full(len(self.sets.sizes), self.no_token)
        np.minimum.at(first_tokens, self.members[entries], self.tokens[entries])
        candidate_ids = np.flatnonzero(first_tokens[:probe] < self.no_token)
        return candidate_ids, first_tokens[candidate_ids]


class DerivedOverlaps:
    """Intersection sizes derived from a reference set, the one most similar to all others.

    Only the reference set M is intersected with every set. With D(X) as the symmetric difference
    of X and M, the overlaps of any other set R follow from those of M:

        |R & S| = |M & S| + |M & R| - |M| + |D(R) & D(S)|

    Near-duplicates are therefore compared using only their few differences. If no set is similar
    to the others, the reference set is empty.
    """

    def __init__(self, sets: TokenSets):
        lengths = np.diff(sets.offsets)
        token_freqs = np.bincount(sets.tokens)
        savings = run_sums(2 * token_freqs[sets.tokens] - len(lengths), lengths)
        reference = (
            sets.listed(savings.argmax()) if savings.max() > 0 else sets.tokens[:0]
        )
        in_reference = np.zeros(len(token_freqs), bool)
        in_reference[reference] = True
        self.model_size = len(reference)
        self.answers = run_sums(in_reference[sets.tokens], lengths)

        differences = [
            np.setxor1d(sets.listed(i), reference, True) for i in range(len(lengths))
        ]
        self.lengths = np.array([len(tokens) for tokens in differences])
        self.starts = lengths_to_offsets(self.lengths)
        self.differences = np.concatenate(differences)
        self.marks = np.zeros(len(token_freqs), bool)

    def overlaps(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of `probe` with each of `others`."""
        probe_diff = self.differences[self.starts[probe] : self.starts[probe + 1]]
        other_diffs = self.differences[
            concat_ranges(self.starts[others], self.lengths[others])
        ]
        self.marks[probe_diff] = True
        diff_overlaps = run_sums(self.marks[other_diffs], self.lengths[others])
        self.marks[probe_diff] = False
        return (
            self.answers[others] + self.answers[probe] - self.model_size + diff_overlaps
        )
