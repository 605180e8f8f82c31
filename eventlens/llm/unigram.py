"""SentencePiece encoding and decoding with the Unigram model (Kudo, 2018).

Text is segmented into the sequence of pieces with the highest total log score. No normalization
is applied, so the round trip is lossless when byte fallback is available.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlens.llm.columns import (
    text_or_empty,
    sliced_udf,
    struct_array,
    with_struct_fields,
)
from eventlens.llm.ragged import RaggedArray, gather
from eventlens.llm.segment_cache import SegmentCache
from eventlens.llm.trie import NONE, DoubleArrayTrie
from eventlens.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
ENCODED_SCHEMA = (
    "token_ids array<int>, n_tokens bigint, n_byte_tokens bigint, round_trip boolean"
)

# SentencePiece's whitespace marker, its surface text for the unknown piece, and the penalty it
# subtracts from the minimum piece score for an out-of-vocabulary character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0


def encode_texts(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``n_byte_tokens`` (the byte-fallback token count) and
    ``round_trip`` (whether decoding the ids reproduces the text).

    Each row is encoded independently, without truncation or a shuffle. Null or empty text has no
    tokens. Ties between segmentations go to the one whose later pieces are longer.
    """

    def make_batch_encoder():
        encode = model.encoder()

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            id_lists = ids.to_lists()
            return struct_array(
                token_ids=id_lists,
                n_tokens=ids.lengths(),
                n_byte_tokens=ids.keep(model.is_byte[ids.values]).lengths(),
                round_trip=pc.equal(model.decode(id_lists), texts),
            )

        return encode_batch

    return with_struct_fields(
        documents, sliced_udf(ENCODED_SCHEMA, make_batch_encoder)(text_or_empty("text"))
    )


def decode_ids(
    df: DataFrame, model: UnigramModel, output_col: str = "text"
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``output_col``.

    Whitespace markers become spaces, and the leading marker added by the encoder is stripped. Null
    lists and control pieces decode to empty text, null and out-of-range ids map to the unknown
    piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    decode_udf = sliced_udf("string", lambda: model.decode)
    return df.withColumn(output_col, decode_udf(col("token_ids")))


class UnigramModel:
    """A vocabulary of pieces with log scores.

    ``pieces`` maps each regular piece to its id and score. ``byte_ids`` are the ids of the 256
    byte pieces; without them, each out-of-vocabulary character becomes ``unknown_id``.

    The trie stores the whitespace marker as a plain space. A literal marker in the input therefore
    matches no piece and uses byte fallback, which distinguishes it from a space.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        *,
        byte_ids: Sequence[int] = (),
        unknown_id: int = 0,
        control_ids: Sequence[int] = (),
        leading_marker: bool = True,
    ):
        vocab = {
            text.replace(SPACE_MARKER, " ").encode(): id_
            for text, (id_, _) in pieces.items()
        }
        size = max(unknown_id, *vocab.values(), *byte_ids, *control_ids) + 1
        self.unknown_id = unknown_id
        self.leading_marker = leading_marker
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_byte = np.isin(np.arange(size), self.byte_ids)
        self._trie = DoubleArrayTrie(vocab)
        self._scores = np.zeros(size)
        self._scores[list(vocab.values())] = np.float32(
            [score for _, score in pieces.values()]
        )

        self._adjacent = np.zeros(1 << 16, bool)
        self._adjacent[[a << 8 | b for piece in vocab for a, b in pairwise(piece)]] = (
            True
        )

        surfaces = {id_: piece for piece, id_ in vocab.items()} | {
            unknown_id: UNKNOWN_TEXT.encode()
        }
        surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        self._surfaces = RaggedArray.of_bytes(
            pa.array([surfaces.get(i, b"") for i in range(size)])
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store merge ranks instead of Unigram log probabilities, so their ranks are
        converted to log probabilities using Zipf's law.
        """
        sp_model = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(path, DEFAULT_MODEL)
        )
        all_ids = range(sp_model.get_piece_size())
        special_checks = (
            sp_model.is_byte,
            sp_model.is_control,
            sp_model.is_unknown,
            sp_model.is_unused,
        )
        ids = [
            id_ for id_ in all_ids if not any(check(id_) for check in special_checks)
        ]
        scores = np.array([sp_model.get_score(id_) for id_ in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            {
                sp_model.id_to_piece(id_): (id_, score)
                for id_, score in zip(ids, scores)
            },
            byte_ids=sorted(
                filter(sp_model.is_byte, all_ids), key=sp_model.id_to_piece
            ),
            unknown_id=sp_model.unk_id(),
            control_ids=list(filter(sp_model.is_control, all_ids)),
            leading_marker=sp_model.encode("a", out_type=str)[0].startswith(
                SPACE_MARKER
            ),
        )

    def encoder(self) -> Callable[[pa.Array], RaggedArray]:
        """Return a function that encodes texts to token ids, for use within a single task."""
        cache = SegmentCache(self._best_pieces)

        def encode(texts: pa.Array) -> RaggedArray:
            text = RaggedArray.of_bytes(texts)
            if self.leading_marker:
                prefixed = np.insert(text.values, text.first_positions(), ord(" "))
                text = RaggedArray.of_lengths(
                    prefixed, text.lengths() + (text.lengths() > 0)
                )
            # It is safe to split between two characters that are never adjacent within a piece.
            data = text.values
            is_boundary = _is_utf8_char_start(text.values)
            is_boundary[1:] &= ~self._adjacent[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
            return cache.encode(text, is_boundary)

        return encode

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.of_lists(id_lists)
        is_known = (ids.values >= 0) & (ids.values < len(self._surfaces))
        pieces = self._surfaces.take(np.where(is_known, ids.values, self.unknown_id))
        texts = RaggedArray(pieces.values, pieces.offsets[ids.offsets])
        prefix = " " if self.leading_marker else ""
        decoded = [str(text, "utf-8", "replace").removeprefix(prefix) for text in texts]
        return pa.array(decoded, pa.string())

    def _best_pieces(self, segments: pa.Array) -> RaggedArray:
        text = RaggedArray.of_bytes(segments)
        starts, ends, ids = self._lattice(text)
        scores = np.where(
            ids == NONE, self._scores.min() - UNKNOWN_PENALTY, self._scores[ids]
        )
        path = _viterbi(text, starts, ends, scores)
        starts = starts[path]
        ends = ends[path]
        ids = ids[path]

        has_byte_fallback = len(self.byte_ids) > 0
        repeats = np.where((ids == NONE) & has_byte_fallback, ends - starts, 1)
        bytes_ = gather(text.values, starts, repeats)
        ids = np.repeat(ids, repeats)
        fallback_ids = (
            self.byte_ids[bytes_.values] if has_byte_fallback else self.unknown_id
        )
        offsets = bytes_.offsets[np.searchsorted(starts, text.offsets)]
        return RaggedArray(np.where(ids == NONE, fallback_ids, ids), offsets)

    def _lattice(self, text: RaggedArray) -> list[np.ndarray]:
        """Return the starts, ends and ids of all matched pieces and unknown characters."""
        starts = np.flatnonzero(_is_utf8_char_start(text.values))
        widths = np.diff(starts, append=len(text.values))
        limits = text.offsets[1:][text.row_numbers()[starts]]
        edges, unknown = [], np.ones(len(starts), bool)
        for length, match_idx, ids in self._trie.prefixes(text.values, starts, limits):
            edges.append((starts[match_idx], starts[match_idx] + length, ids))
            unknown[match_idx[widths[match_idx] == length]] = False
        edges.append(
            (starts[unknown], (starts + widths)[unknown], np.full(unknown.sum(), NONE))
        )
        return [np.concatenate(column) for column in zip(*edges)]


def _is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _viterbi(
    text: RaggedArray, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edge indices of each row's best path, in text order. Vectorized across rows."""
    row_idx = text.row_numbers()[starts]
    # A row of n bytes has n + 1 nodes, so its node ids are offset by the row index.
    node_offsets = text.offsets + np.arange(len(text) + 1)
    src, dst = starts + row_idx, ends + row_idx
    best_scores = np.full(node_offsets[-1], -np.inf)
    best_scores[node_offsets[:-1]] = 0.0
    depths = ends - text.offsets[row_idx]
    for edges in RaggedArray.of_lengths(np.argsort(depths), np.bincount(depths)):
        np.maximum.at(best_scores, dst[edges], best_scores[src[edges]] + scores[edges])

    best_edges = np.flatnonzero(best_scores[src] + scores == best_scores[dst])
    backpointers = np.arange(len(best_scores))
    np.minimum.at(backpointers, dst[best_edges], src[best_edges])
    on_path = np.zeros(len(best_scores), bool)
    nodes = node_offsets[1:] - 1
    while len(nodes):
        on_path[nodes] = True
        nodes = backpointers[nodes]
        nodes = nodes[~on_path[nodes]]
    path = best_edges[
        on_path[dst[best_edges]] & (backpointers[dst[best_edges]] == src[best_edges])
    ]
    return path[np.argsort(starts[path])]
