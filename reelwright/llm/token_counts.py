"""Token counting without materializing tokens, using Viterbi dynamic programming over a shared prefix trie."""

import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.llm.batches import (
    flatten_code_points,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
    sliced_udf,
    as_string_column,
    expand_struct,
)
from reelwright.llm.pieces import TOKEN_COUNT_INDEX, ROOT, PieceModel
from reelwright.llm.words import sorted_distinct

# Deeper trie levels hold too few nodes to benefit from vectorization, so longer pre-tokens are scored one by one.
TRIE_DEPTH = 48
_SLICE_BYTES = 4 * 2**20
_MAX_CACHED_PAIRS = 2_000_000
_ALPHABET_SIZE = sys.maxunicode + 1
# A partial piece match at a trie `node`: the prefix matched so far (`stem`) and the best segmentation before it.
_PARTIAL_MATCH_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("stem", "i8"),
        ("forward", "f8"),
        ("count", "i8"),
        ("last_piece", "i8"),
    ]
)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's position in a non-empty ascending array, and a mask of the keys that were found."""
    positions = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys


class _PiecePrefixes:
    """An index of all piece prefixes by ID. ID 0 is the empty prefix, which also represents an unknown piece."""

    def __init__(self, model: PieceModel):
        self._texts = sorted(
            {
                piece[:length]
                for piece in model.scores
                for length in range(len(piece) + 1)
            }
        )
        id_by_prefix = {text: prefix_id for prefix_id, text in enumerate(self._texts)}
        transitions = np.array(
            [
                id_by_prefix[text[:-1]] * _ALPHABET_SIZE + ord(text[-1])
                for text in self._texts[1:]
            ]
        )
        self._moves = np.sort(transitions)
        self._targets = np.argsort(transitions) + 1
        self.scores = np.array(
            [model.scores.get(text, -np.inf) for text in self._texts]
        )
        self._judge = model.lattice.may_follow
        self._pairs = np.zeros(1, np.int64)
        self._verdicts = np.ones(1, bool)

    def advanced(self, prefix_ids: np.ndarray | int, chars: np.ndarray) -> np.ndarray:
        """Return the ID of each prefix extended by one character, or 0 if no piece starts with the result."""
        positions, found = _search_sorted(
            self._moves, prefix_ids * _ALPHABET_SIZE + chars
        )
        return self._targets[positions] * found

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if len(self._pairs) > _MAX_CACHED_PAIRS:
            self._pairs, self._verdicts = self._pairs[:1], self._verdicts[:1]
        texts = self._texts
        pairs = left_ids << 32 | right_ids
        new_pairs = sorted_distinct(pairs)
        new_pairs = new_pairs[~_search_sorted(self._pairs, new_pairs)[1]]
        allowed = [
            self._judge(texts[pair >> 32], texts[pair % 2**32])
            for pair in new_pairs.tolist()
        ]
        positions = np.searchsorted(self._pairs, new_pairs)
        self._pairs, self._verdicts = np.insert(
            self._pairs, positions, new_pairs
        ), np.insert(self._verdicts, positions, allowed)
        return self._verdicts[np.searchsorted(self._pairs, pairs)]


class TrieCounter:
    """Counts tokens by inserting distinct pre-tokens into a trie, one vectorized level at a time.

    Each node's forward score and token count are computed once and shared by all pre-tokens with that prefix.
    """

    def __init__(self, model: PieceModel):
        self._model = model

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, indices, bounds = self._model.marked_words(texts)
        return make_struct_array(
            n_tokens=np.diff(
                sizes_to_offsets(self.terminal_counts(pre_tokens)[indices])[bounds]
            )
        )

    def terminal_counts(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count at each pre-token's terminal node."""
        chars, starts = flatten_code_points(pre_tokens)
        lengths = np.diff(starts)
        counts = np.zeros(len(lengths), np.int64)
        active = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
        nodes = np.zeros_like(active)
        partials = np.zeros(0, _PARTIAL_MATCH_DTYPE)
        level = np.zeros(1, _PARTIAL_MATCH_DTYPE)
        depth = 0
        while len(active):
            children, nodes = np.unique(
                nodes * _ALPHABET_SIZE + chars[starts[active] + depth],
                return_inverse=True,
            )
            partials, level = self._next_level(
                partials, level, *np.divmod(children, _ALPHABET_SIZE)
            )
            counts[active], depth = level["count"][nodes], depth + 1
            has_more_chars = lengths[active] > depth
            active = active[has_more_chars]
            nodes = nodes[has_more_chars]

        for index in np.flatnonzero(lengths > TRIE_DEPTH):
            path = [ROOT]
            self._model.lattice.extend(path, pre_tokens[index].as_py())
            counts[index] = path[-1][TOKEN_COUNT_INDEX]
        return counts

    @cached_property
    def _stems(self) -> _PiecePrefixes:
        return _PiecePrefixes(self._model)

    def _next_level(
        self,
        partials: np.ndarray,
        level: np.ndarray,
        parents: np.ndarray,
        chars: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the partial matches at the new nodes, and each node's best segmentation as an empty partial match."""
        partials = np.concatenate([partials, level])
        n_children = np.bincount(parents, minlength=len(level))
        children = concat_ranges(
            sizes_to_offsets(n_children)[partials["node"]], n_children[partials["node"]]
        )
        partials = np.repeat(partials, n_children[partials["node"]])
        partials["node"], partials["stem"] = children, self._stems.advanced(
            partials["stem"], chars[children]
        )
        partials = partials.compress(partials["stem"] > 0)

        completed = partials.compress(np.isfinite(self._stems.scores[partials["stem"]]))
        completed = completed.compress(
            self._stems.may_follow(completed["last_piece"], completed["stem"])
        )
        completed["forward"] += self._stems.scores[completed["stem"]]
        completed["count"] += 1
        candidates = np.concatenate(
            [completed, self._unknown_pieces(level, parents, chars)]
        )

        # Longer pieces come first, so taking the lowest index breaks ties in their favour.
        best_scores = np.full(len(chars), -np.inf)
        best_indices = np.full(len(chars), len(candidates))
        np.maximum.at(best_scores, candidates["node"], candidates["forward"])
        top_indices = np.flatnonzero(
            candidates["forward"] == best_scores[candidates["node"]]
        )
        np.minimum.at(best_indices, candidates["node"][top_indices], top_indices)
        level = candidates.take(best_indices)
        level["last_piece"], level["stem"] = level["stem"], 0
        return partials, level

    def _unknown_pieces(
        self, level: np.ndarray, parents: np.ndarray, chars: np.ndarray
    ) -> np.ndarray:
        """Score out-of-vocabulary characters: one token per UTF-8 byte, or one per run without byte fallback."""
        nodes = np.flatnonzero(self._stems.advanced(0, chars) == 0)
        candidates = level.take(parents[nodes])
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], chars[nodes], "right")
        candidates["count"] += (
            n_bytes
            if self._model.byte_ids
            else (candidates["last_piece"] > 0) | (candidates["count"] == 0)
        )
        candidates["forward"] += self._model.lattice.unknown_score
        candidates["node"] = nodes
        return candidates


def count_tokens(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the encoded length of each text excluding BOS and EOS tokens.

    Each task builds its own tries, so there is no shuffle and no skew from frequent words. Null or empty text
    has 0 tokens, and long text is never truncated. Ties between segmentations go to the one with the longest
    last piece. Duplicate rows get the same count, other columns pass through unchanged (including nulls), and an
    existing `n_tokens` column is replaced.
    """
    count_udf = sliced_udf(
        TrieCounter(model).count, "struct<n_tokens: bigint>", _SLICE_BYTES
    )
    return expand_struct(docs, count_udf(as_string_column(text_col)))
