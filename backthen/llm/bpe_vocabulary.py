"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes. Among the tokens that are suffixes of a prefix, exactly one is therefore compatible with
the last token of the preceding prefix. A table of these last tokens represents the encodings of
all prefixes, and appending bytes never changes an existing entry.
"""

import base64
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from backthen.llm.words import run_offsets, run_sums, to_numpy

_MAX_CACHE_SIZE = 1 << 18
# Below this many pieces, a scalar loop is faster than the vectorized path.
_MIN_VECTORIZED_BATCH = 64


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(str.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _BoundedCache(dict):
    """Memoization cache for an integer function, cleared when it reaches its size limit."""

    def __init__(self, function: Callable[[int], int]):
        super().__init__()
        self._function = function

    def __missing__(self, key: int) -> int:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._function(key))

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        values = map(self.__getitem__, to_numpy(encoded.dictionary).tolist())
        return np.fromiter(values, np.int64)[to_numpy(encoded.indices)]


class Vocabulary:
    """BPE vocabulary in which a token's id is its rank and lower ranks merge first.

    The matching state (the *tail*) of a prefix is its longest suffix that is also a prefix of some
    token. Each state maps to the longest token ending at that position, and each token has a
    suffix link to the next shorter one.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._n_ids = max(ranks.values()) + 1
        self.sizes = np.zeros(self._n_ids, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._reachable = {
            token: rank for token, rank in ranks.items() if len(token) == 1
        }
        for token in sorted(ranks, key=ranks.get):
            self._learn_merge(token)
        self._unreachable = pa.array(ranks.keys() - self._reachable.keys(), pa.binary())

        prefixes = list(
            {token[:end] for token in self._reachable for end in range(len(token) + 1)}
        )
        self._tails = {prefix: state for state, prefix in enumerate(prefixes)}
        self._longest = np.array(
            [_find_longest_suffix(prefix, self._reachable) for prefix in prefixes]
        )
        self._shorter = np.zeros(self._n_ids, np.int64)
        for token, rank in self._reachable.items():
            self._shorter[rank] = _find_longest_suffix(token[1:], self._reachable)
        self._next_tail = _BoundedCache(
            lambda key: _find_longest_suffix(
                prefixes[key >> 8] + bytes([key & 0xFF]), self._tails
            )
        )
        self._may_follow = _BoundedCache(
            lambda key: self._stay_apart(*divmod(key, self._n_ids))
        )

    def extend(self, last_tokens: list[int], piece: bytes) -> None:
        """Extend a prefix table in place so that entry `i` is the last token of `piece[:i + 1]`.

        Existing entries are reused, so the cost is proportional to the number of new bytes.
        """
        sizes = self.sizes.data
        suffix_links = self._shorter.data
        longest_match = self._longest.data
        start = len(last_tokens)
        state = _find_longest_suffix(
            piece[max(start - self.sizes.max(), 0) : start], self._tails
        )
        for end, byte in enumerate(piece[start:], start + 1):
            state = self._next_tail[state << 8 | byte]
            token = longest_match[state]
            # Exactly one candidate is valid, so the final single-byte candidate needs no check.
            while 1 < (size := sizes[token]) < end:
                if self._may_follow[last_tokens[-size] * self._n_ids + token]:
                    break
                token = suffix_links[token]
            last_tokens.append(token)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece by backtracking through its prefix table.

        A piece that exactly matches a vocabulary token is encoded as that token.
        """
        lengths = to_numpy(pc.binary_length(pieces))
        byte_offsets = run_offsets(lengths)
        last_tokens = self._tables(b"".join(to_numpy(pieces)), byte_offsets)
        for i in np.flatnonzero(
            to_numpy(pc.is_in(pieces, self._unreachable)) & (lengths > 0)
        ):
            last_tokens[byte_offsets[i + 1] - 1] = self._ranks[pieces[i].as_py()]
        is_token_end = np.zeros(len(last_tokens), bool)
        starts = byte_offsets[:-1]
        ends = byte_offsets[1:]
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_token_end[ends - 1] = True
            ends -= self.sizes[last_tokens[ends - 1]]
        token_offsets = run_offsets(run_sums(is_token_end, lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, last_tokens[is_token_end].astype(np.int32)
        )

    def _tables(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        """Build prefix tables for concatenated pieces, vectorizing `extend` across pieces."""
        byte_values = np.frombuffer(content, np.uint8)
        last_tokens = np.empty(len(content), np.int64)
        positions = offsets[:-1]
        ends = offsets[1:]
        depth = 0
        states = np.full(len(ends), self._tails[b""])
        while np.count_nonzero(active := positions < ends) >= _MIN_VECTORIZED_BATCH:
            positions = positions[active]
            ends = ends[active]
            depth = depth + 1
            states = self._next_tail.of_all(
                states[active] << 8 | byte_values[positions]
            )
            pending, tokens = positions, self._longest[states]
            while len(pending):
                last_tokens[pending], sizes = tokens, self.sizes[tokens]
                to_check = np.flatnonzero((sizes > 1) & (sizes < depth))
                pair_keys = (
                    last_tokens[(pending - sizes)[to_check]] * self._n_ids
                    + tokens[to_check]
                )
                rejected = to_check[self._may_follow.of_all(pair_keys) == 0]
                pending = pending[rejected]
                tokens = self._shorter[tokens[rejected]]
            positions += 1
        for start, end in zip(positions[active] - depth, ends[active]):
            table = last_tokens[start : start + depth].tolist()
            self.extend(table, content[start:end])
            last_tokens[start:end] = table
        return last_tokens

    def _learn_merge(self, token: bytes) -> None:
        """Record the pair of earlier tokens that merges into `token`, if one exists."""
        for split in range(1, len(token)):
            pair = self._reachable.get(token[:split]), self._reachable.get(
                token[split:]
            )
            if None not in pair and self._stay_apart(*pair):
                self._reachable[token] = self._merges[pair] = self._ranks[token]
                self._halves[self._ranks[token]] = pair
                return

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes merges at the token boundary in reverse order. The check fails if a pair spanning the
        boundary would have merged before either of its tokens was consumed by another merge. Rank
        ties go to the leftmost pair.
        """
        rank_limit = float("inf")
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            left_is_merged = left in self._halves
            right_is_merged = right in self._halves
            if left_is_merged and (left > right or not right_is_merged):
                rank_limit, left = left, self._halves[left][1]
            elif right_is_merged:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _find_longest_suffix(text: bytes, ids: Mapping[bytes, int]) -> int:
    """Return the id of the longest suffix of `text` found in `ids`, or zero if there is none."""
    while text and text not in ids:
        text = text[1:]
    return ids.get(text, 0)
