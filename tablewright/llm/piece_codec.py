"""Encode texts to SentencePiece token ids and decode them back.

Each task normalizes its chunk of texts and splits them into words, segments each distinct word once by
shared-prefix Viterbi search, and reassembles the ids per document. No shuffle is required.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tablewright.llm.batches import (
    LARGE_CHUNK_SIZE,
    as_bytes,
    as_strings,
    chunk_bounds,
    list_array,
    lengths_to_offsets,
    with_arrow_columns,
)
from tablewright.llm.documents import text_or_empty
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.piece_viterbi import PrefixViterbi

CONTINUATION_BYTES = slice(0x80, 0xC0)


class PieceCodec:
    """Encoder and decoder for a SentencePiece model. Input chunks must not contain null rows."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        # Split words between bytes that are never adjacent in any piece, so no valid segmentation is lost.
        self._parts_words = np.ones((256, 256), bool)
        self._parts_words[:, CONTINUATION_BYTES] = False
        for pair in {
            pair
            for piece in map(str.encode, model.ids)
            for pair in zip(piece, piece[1:])
        }:
            self._parts_words[pair] = False

    @cached_property
    def _viterbi(self) -> PrefixViterbi:
        return PrefixViterbi(self._model)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize and split the texts, returning the dictionary-encoded words and each text's word offsets."""
        normalized = [self._model.marked(text) for text in as_bytes(texts)]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = self._marked_words(texts)
        order = pc.sort_indices(words.dictionary).to_numpy()
        ids, offsets = self._viterbi.encode_sorted(
            as_strings(words.dictionary.take(order))
        )
        ids_by_word = (
            list_array(offsets, pa.array(ids, pa.int32()))
            .take(np.argsort(order))
            .take(words.indices)
        )
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[word_offsets]
        if not self._model.byte_ids:
            ids, offsets = _collapse_repeated_id(ids, offsets, self._model.unknown_id)
        return list_array(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
            )
        )
        joined = pc.binary_join(
            list_array(
                lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()), surfaces
            ),
            b"",
        )
        dummy_prefix = " " if self._model.adds_space else ""
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in as_strings(joined)],
            pa.string(),
        )


def _collapse_repeated_id(
    ids: np.ndarray, offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``token_id`` within each text into one."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != token_id) | (ids[:-1] != token_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    The ids match those of the ``sentencepiece`` package, without special tokens or truncation. A null text
    is treated as empty and has no ids. The round trip fails only where the model is lossy: it treats
    U+2581 as a space, and characters may be normalized or out of vocabulary. Ties between unigram paths
    resolve to the one with the longest last piece. Duplicate rows get the same ids, other columns are
    preserved regardless of name, and empty input returns no rows.
    """
    codec = PieceCodec(model)

    def encode_chunk(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        decoded = pa.concat_arrays(
            [codec.decode(ids[start:end]) for start, end in chunk_bounds(texts)]
        )
        return [ids, pc.list_value_length(ids), pc.equal(decoded, texts)]

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_arrow_columns(
        docs, encode_chunk, [text_or_empty()], schema, LARGE_CHUNK_SIZE
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null or empty array decodes to an empty string.

    Control ids produce no output, null and out-of-range ids decode to the unknown piece, and invalid
    UTF-8 bytes become U+FFFD.
    """
    codec = PieceCodec(model)
    ids = coalesce(col("token_ids").cast("array<long>"), array())
    return with_arrow_columns(
        encoded, lambda id_lists: [codec.decode(id_lists)], [ids], "text string"
    )
