"""SentencePiece encoding and decoding. Encoding uses a Viterbi search that reuses work across common word prefixes."""

from collections.abc import Callable, Iterable
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwright.llm.batches import (
    make_list_array,
    make_struct_array,
    sliced_udf,
    as_string_column,
    expand_struct,
)
from reelwright.llm.pieces import TOKEN_COUNT_INDEX, ROOT, PieceModel
from reelwright.operators.columns import named

# Larger slices allow more reuse, since more of their words are duplicates or share prefixes.
_SLICE_BYTES = 8 * 2**20
_SLICE_TOKENS = 2**19
_ENCODED_FIELDS = "token_ids: array<int>, n_tokens: bigint"


def encode_sorted_words(model: PieceModel, words: Iterable[str]) -> pa.Array:
    """Return the token ids of each word.

    Sorted order is a depth-first traversal of the words' trie, so only the current path from the root is stored. For
    each word, the search backtracks to the prefix shared with the previous word and computes forward scores from there.
    """
    path = [ROOT]
    prev_word = ""
    extend = model.lattice.extend
    token_counts, reversed_ids = [], []
    for word in words:
        common_prefix_len = [*map(eq, word, prev_word), False].index(False)
        del path[common_prefix_len + 1 :]
        extend(path, word[common_prefix_len:])

        node, prev_word = path[-1], word
        token_counts.append(node[TOKEN_COUNT_INDEX])
        while node:
            _, _, _, ids, node, _ = node
            reversed_ids += ids
    sizes = np.array(token_counts, np.int64)
    return make_list_array(sizes[::-1], np.array(reversed_ids[::-1], np.int32)).take(
        np.arange(len(sizes))[::-1]
    )


def _encode(model: PieceModel, texts: pa.Array) -> pa.Array:
    words, indices, bounds = model.marked_words(texts)
    order = pc.sort_indices(words).to_numpy()
    encoded = encode_sorted_words(
        model, words.take(order).to_numpy(zero_copy_only=False)
    )
    in_text_order = encoded.take(np.argsort(order)).take(indices)
    n_tokens = np.diff(in_text_order.offsets.to_numpy()[bounds]).astype(np.int64)
    return make_struct_array(
        token_ids=make_list_array(n_tokens, in_text_order.flatten(), texts.is_null()),
        n_tokens=n_tokens,
    )


def _decode(surfaces: pa.Array, strips_space: bool, sequences: pa.Array) -> pa.Array:
    ids = sequences.flatten().fill_null(-1).to_numpy()
    pieces = surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces))))
    sizes = pc.list_value_length(sequences).fill_null(0).to_numpy()
    joined = pc.binary_join(
        make_list_array(sizes, pieces, sequences.is_null()), b""
    ).to_pylist()
    prefix = b" " if strips_space else b""
    texts = [
        None if data is None else data.removeprefix(prefix).decode(errors="replace")
        for data in joined
    ]
    return make_struct_array(decoded=pa.array(texts, pa.string()))


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    return partial(
        _decode, pa.array(model.surfaces, pa.binary()), model.adds_leading_space
    )


def _encode_and_check_round_trip(
    model: PieceModel, decoder: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    token_ids, n_tokens = _encode(model, texts).flatten()
    round_trips = pc.coalesce(
        pc.equal(decoder(token_ids).field("decoded"), texts), texts.is_null()
    )
    return make_struct_array(
        token_ids=token_ids, n_tokens=n_tokens, round_trips=round_trips
    )


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add `token_ids` (without BOS/EOS tokens) and their count `n_tokens` for each text. Requires no shuffle.

    A null text yields null ids and an empty text an empty list; both have 0 tokens. Texts are never truncated.
    Ties between segmentations go to the one with the longest last piece. Duplicate rows get the same ids. Existing
    columns with the output names are replaced, and all others pass through unchanged, including nulls.
    """
    return expand_struct(
        docs,
        sliced_udf(partial(_encode, model), f"struct<{_ENCODED_FIELDS}>", _SLICE_BYTES)(
            as_string_column(text)
        ),
    )


def encode_with_round_trip_check(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Like `encode`, but also add `round_trips`: whether `decode` reproduces the text exactly (true for null text).

    Encoding and decoding in a single UDF uses one Python worker per task instead of two.
    """
    kernel = partial(_encode_and_check_round_trip, model, _make_decoder(model))
    return_type = f"struct<{_ENCODED_FIELDS}, round_trips: boolean>"
    return expand_struct(
        docs, sliced_udf(kernel, return_type, _SLICE_BYTES)(as_string_column(text))
    )


def decode(
    docs: DataFrame, model: PieceModel, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` column, replacing any existing one.

    The result is the original text after model normalization. As in SentencePiece, a literal U+2581 decodes to a
    space. BOS/EOS tokens produce no output, and invalid UTF-8 bytes become U+FFFD. The result is null if the list is
    null or contains a null or out-of-vocabulary id.
    """
    ids = named(token_ids).try_cast("array<int>")
    return expand_struct(
        docs,
        sliced_udf(_make_decoder(model), "struct<decoded: string>", _SLICE_TOKENS)(ids),
    )
