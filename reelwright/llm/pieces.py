"""SentencePiece vocabulary loading and the forward pass of Viterbi segmentation."""

import math
import os
from collections import defaultdict
from functools import cached_property
from itertools import repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from reelwright.llm.batches import flatten_bytes, dictionary_encode_segments

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Approximate size limit for each lattice cache.
_MAX_CACHE_ENTRIES = 300_000

# The best segmentation of a prefix. Fields: forward score, last piece, token count, the last piece's token ids in
# reverse, backpointer to the node before that piece, and the longest suffix that is a proper prefix of some piece.
Node = tuple[float, str, int, tuple[int, ...], tuple | None, str]
TOKEN_COUNT_INDEX = 2
ROOT: Node = (0.0, "", 0, (), None, "")


class PieceModel:
    """The pieces and scores of a serialized unigram or BPE SentencePiece model.

    Each word is segmented into the pieces with the highest total score. BPE scores are merge ranks, so in a BPE model
    two pieces may be adjacent only if running BPE on their concatenation yields the same two pieces. The only
    segmentation satisfying this is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE tokenization",
    2023), so both model types produce the same ids as SentencePiece.
    """

    def __init__(self, serialized: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        trainer_spec = proto.trainer_spec
        piece_types = proto.SentencePiece
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        self._serialized = serialized
        self.is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self.scores = {}
        self.ids = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id, piece in enumerate(proto.pieces):
            surface = b""
            if piece.type == piece_types.NORMAL:
                self.scores[piece.piece], self.ids[piece.piece] = piece.score, piece_id
                surface = piece.piece.replace(SPACE_MARKER, " ").encode()
            elif piece.type == piece_types.BYTE:
                surface = bytes.fromhex(
                    piece.piece.removeprefix("<0x").removesuffix(">")
                )
                self.byte_ids[surface[0]] = piece_id
            elif piece.type == piece_types.UNKNOWN:
                self.unknown_id = piece_id
                surface = trainer_spec.unk_surface.encode()
            self.surfaces.append(surface)
        self.adds_leading_space = proto.normalizer_spec.add_dummy_prefix
        self._splits_at_marks = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default `DEFAULT_MODEL_FILE` in TOKENIZER_DIR. Executors don't need the file."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    def __getstate__(self) -> dict:
        cached_names = {
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Normalize texts and split them before each run of space markers, unless a piece could span that boundary.

        Returns the distinct words, the dictionary index of each word occurrence, and each text's word offset.
        """
        normalized = map(self._normalizer.normalize, texts.fill_null("").to_pylist())
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        is_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_marks:
            first, second, third = SPACE_MARKER.encode()
            is_start[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        is_start[text_offsets] = True
        offsets = np.flatnonzero(is_start)
        distinct_words, indices = dictionary_encode_segments(data, offsets)
        return (
            distinct_words.cast(pa.large_string()),
            indices,
            np.searchsorted(offsets, text_offsets),
        )

    @cached_property
    def lattice(self) -> "Lattice":
        return Lattice(self)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)


class Lattice:
    """The Viterbi forward pass. Transitions and piece adjacency checks are computed lazily and cached."""

    def __init__(self, model: PieceModel):
        self._scores = model.scores
        self._ids = model.ids
        self._is_bpe = model.is_bpe
        self._byte_ids = model.byte_ids
        self._unknown_ids = (model.unknown_id,)
        self.unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._stems = {
            piece[:length] for piece in model.scores for length in range(1, len(piece))
        }
        self._forget()

    def extend(self, path: list[Node], chars: str) -> None:
        """Append one node per character to `path`, which holds the nodes from `ROOT` to the current prefix."""
        if max(self._n_pairs, len(self._moves)) > _MAX_CACHE_ENTRIES:
            self._forget()
        transitions = self._moves
        is_bpe = self._is_bpe
        unknown_ids = self._unknown_ids
        neg_inf = -math.inf
        state = path[-1][-1]
        for char in chars:
            state, edges = transitions.get(state + char) or self._learn_move(
                state + char
            )
            best_score = neg_inf
            for offset, piece, score, ids, adjacency_cache in edges:
                forward_score, prev_piece, n_tokens, _, _, _ = prev_node = path[offset]
                is_allowed = adjacency_cache.get(prev_piece)
                if is_allowed is None:
                    is_allowed = adjacency_cache[prev_piece] = self.may_follow(
                        prev_piece, piece
                    )
                    self._n_pairs += 1
                if is_allowed and forward_score + score > best_score:
                    if ids is unknown_ids and n_tokens and not prev_piece:
                        # Without byte fallback, consecutive unknown characters collapse into one token.
                        ids = ()
                    best_score = forward_score + score
                    node = best_score, piece, n_tokens + len(ids), ids, prev_node, state
                    if is_bpe:
                        # BPE allows at most one piece to end here.
                        break
            path.append(node)

    def _forget(self) -> None:
        self._moves, self._verdicts, self._n_pairs = {}, defaultdict(dict), 0

    def _learn_move(self, text: str) -> tuple[str, list[tuple]]:
        """Compute and cache the transition for `text`, the current state plus one character.

        Returns the next state and an edge for each piece ending there. An unknown character's piece is the empty string.
        """
        suffixes = [text[start:] for start in range(len(text))]
        edges = [
            (-len(suffix), suffix, self._scores[suffix], (self._ids[suffix],))
            for suffix in suffixes
            if suffix in self._scores
        ]
        if text[-1] not in self._scores:
            fallback_ids = (
                tuple(map(self._byte_ids.get, text[-1].encode()[::-1]))
                if self._byte_ids
                else self._unknown_ids
            )
            edges.append((-1, "", self.unknown_score, fallback_ids))
        next_state = next((suffix for suffix in suffixes if suffix in self._stems), "")
        self._moves[text] = next_state, [
            (*edge, self._verdicts[edge[1]]) for edge in edges
        ]
        return self._moves[text]

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether `right` may follow `left`. For BPE, encoding their concatenation must yield the same pieces."""
        if not self._is_bpe or not right:
            return True
        symbols, n_left = list(left + right), len(left)
        while merge_scores := list(
            map(self._scores.get, map(add, symbols, symbols[1:]), repeat(-math.inf))
        ):
            if (best_score := max(merge_scores)) == -math.inf:
                break
            merge_index = merge_scores.index(best_score)
            if merge_index == n_left - 1:
                return False
            n_left -= merge_index < n_left
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return len(symbols) == 1 + bool(left)
