"""Re-Pair grammar compression for sequences of ids (Larsson and Moffat, 1999).

The most frequent adjacent pairs are repeatedly replaced with new symbols. Each pass replaces many
pairs at once, and overlaps are resolved in favor of the more frequent pair. The expanded length of
every symbol is stored, so any range of ids can be decoded without decompressing the rest.
"""

from dataclasses import dataclass

import numpy as np

# Storing a rule costs as much as four symbols, so it must save more than that.
_MIN_PAIR_COUNT = 5
_FIRST_PASS_RULES = 4096
_MAX_RULES_PER_PASS = (1 << 15) - 1
_MIN_COMPRESSION_GAIN = 0.04
_SYMBOLS_PER_CHECKPOINT = 256
_SLOT_BITS = 19
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ids that supports random access.

    Symbol ``s`` is the id ``terminals[s]`` or, beyond the terminals, a rule that expands to its
    ``left`` and ``right`` symbols. ``lengths`` holds each symbol's expanded length. ``marks`` holds
    checkpoints: the decoded offset of every 256th symbol of ``sequence``, then the total length.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def __len__(self) -> int:
        return int(self.marks[-1])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids")
        first = np.searchsorted(self.marks, start, side="right") - 1
        last = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            first * _SYMBOLS_PER_CHECKPOINT : last * _SYMBOLS_PER_CHECKPOINT
        ]
        lengths = self.lengths.take(symbols)
        offsets = (
            np.cumsum(lengths, dtype=np.int64) - lengths + (self.marks[first] - start)
        )

        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + self.lengths.take(symbols) > 0)
            is_rule = symbols >= len(self.terminals)
            leaves = np.flatnonzero(in_range & ~is_rule)
            inner = np.flatnonzero(in_range & is_rule)
            ids[offsets[leaves]] = self.terminals.take(symbols[leaves])
            rules = symbols[inner] - len(self.terminals)
            offsets = offsets[inner]
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            offsets = np.concatenate([offsets, offsets + self.lengths.take(left)])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress ids into a grammar. Symbols are 16-bit unless that leaves no room for rules."""
    terminals, sequence = _to_dense_symbols(ids)
    max_symbols = max(1 << 16, 2 * len(terminals)) if sequence.itemsize > 2 else 1 << 16
    left = right = sequence[:0]
    lengths = np.ones(len(terminals), np.uint32)
    rule_quota = _FIRST_PASS_RULES
    while len(lengths) < max_symbols and len(sequence) > _MIN_PAIR_COUNT:
        prev_length = len(sequence)
        # Reserve half the unused symbols for the new pairs that this pass will create.
        max_rules = min(
            rule_quota, (max_symbols - len(lengths) + 1) // 2, _MAX_RULES_PER_PASS
        )
        sequence, new_left, new_right = _replace_pairs(
            sequence, max_rules, len(lengths)
        )
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        if (
            max_rules < rule_quota
            and prev_length - len(sequence) <= _MIN_COMPRESSION_GAIN * prev_length
        ):
            break
        rule_quota *= 4
    ends = np.cumsum(lengths.take(sequence), dtype=np.int64)
    checkpoints = np.concatenate(
        [
            [0],
            ends[_SYMBOLS_PER_CHECKPOINT - 1 : -1 : _SYMBOLS_PER_CHECKPOINT],
            ends[-1:],
        ]
    )
    return Grammar(terminals, left, right, lengths, sequence, checkpoints)


def _to_dense_symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ids, returning the distinct ids and the sequence as indices into them."""
    present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    present[ids] = True
    terminals = np.flatnonzero(present).astype(np.uint32)
    symbol_dtype = np.uint16 if len(terminals) <= 60_000 else np.uint32
    return terminals, (np.cumsum(present) - 1).astype(symbol_dtype)[ids]


def _replace_pairs(
    sequence: np.ndarray, max_rules: int, next_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass and return the shortened sequence and the new rules' left and right symbols."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    pairs <<= bits
    pairs |= sequence[1:]
    candidates = _most_frequent_pairs(pairs, max_rules)
    if not len(candidates):
        return sequence, sequence[:0], sequence[:0]

    # Replace a pair only where it outranks both neighbors. Even positions win ties, as in "aaaa".
    unranked = np.iinfo(np.uint16).max
    priority = np.full(len(pairs) + 2, unranked, np.uint16)
    priority[1:-1] = _lookup_doubled_ranks(pairs, candidates, unranked)
    priority[2::2] |= 1
    positions = np.flatnonzero(priority[1:-1] < np.minimum(priority[:-2], priority[2:]))
    ranks = priority[1:].take(positions) >> 1

    meets_min_count = np.bincount(ranks, minlength=len(candidates)) >= _MIN_PAIR_COUNT
    replace_mask = meets_min_count.take(ranks)
    positions = positions[replace_mask]
    ranks = ranks[replace_mask]
    symbols = (next_symbol + np.cumsum(meets_min_count) - 1).astype(sequence.dtype)
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = symbols.take(ranks)
    keep_mask[1:][positions] = False
    rules = candidates[meets_min_count]
    rule_symbols = (rules >> bits).astype(sequence.dtype), rules.astype(sequence.dtype)
    return replaced.compress(keep_mask), *rule_symbols


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` pairs that occur often enough to justify a rule, most frequent first.

    Ties are broken by hash. Breaking them by value would rank each pair of "abcd" below the
    previous one, so only one of them would be replaced per pass.
    """
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    frequent = shifted[shifted == sorted_pairs[: len(shifted)]]
    run_ends = np.flatnonzero(
        np.append(frequent[1:] != frequent[:-1], len(frequent) > 0)
    )
    distinct = frequent[run_ends]
    counts = np.diff(run_ends, prepend=-1)
    sort_key = counts << _SLOT_BITS | _hash_to_slots(distinct).astype(np.int64)
    return distinct[np.argsort(-sort_key)[:limit]]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * (_GOLDEN_RATIO >> 64 - bits) >> bits - _SLOT_BITS


def _lookup_doubled_ranks(
    pairs: np.ndarray, candidates: np.ndarray, unranked: int
) -> np.ndarray:
    """Return twice each pair's index in ``candidates``, or ``unranked`` if it is not found.

    The hash table has one entry per slot, so on a collision the less frequent candidate is
    deferred to a later pass.
    """
    slots, first_indices = np.unique(_hash_to_slots(candidates), return_index=True)
    table = np.zeros(1 << _SLOT_BITS, np.uint16)
    table[slots] = first_indices
    ranks = table.take(_hash_to_slots(pairs))
    return ranks << 1 | (candidates.take(ranks) != pairs) * np.uint16(unranked)
