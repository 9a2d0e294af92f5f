"""Byte-level BPE column expressions for encoding, decoding, appending and editing. None requires a shuffle."""

from collections.abc import Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adprism.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_binary_buffers,
    map_texts,
    merge_lists,
    sizes_to_offsets,
    broadcast_per_worker,
    slices,
    sanitize_text,
)
from adprism.llm.prefix_bpe import PrefixEncoder, load_bpe_ranks
from adprism.llm.words import WordCache

# GPT-2 style pre-tokenization pattern; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No SPLIT_PATTERN match crosses from non-whitespace into whitespace, so text can safely be split at these boundaries.
_CHUNK_BOUNDARY_PATTERN = r"(?<=\S)\s"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_SLICE_END = 2**31 - 1


class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. Executors do not need access to the rank file.

    Null texts and null id arrays are treated as empty. Null and out-of-vocabulary ids are skipped when
    decoding. Each row is encoded independently, and texts are never truncated.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        ranks = load_bpe_ranks(ranks_path)
        self._codec = broadcast_per_worker(
            spark, partial(_Codec, ranks, PrefixEncoder(ranks))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        codec = self._codec
        return map_texts(text, lambda texts: codec.value.encode(texts), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. The result can be cast to a string if the ids encode a complete text."""
        codec = self._codec

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    codec.value.decode(id_lists[rows])
                    for rows in slices(_list_lengths(id_lists), SLICE_BYTES)
                ]
            )

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of token `ids` and `decoded` bytes."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return to_struct_array(ids=ids, decoded=codec.value.decode(ids))

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        stop: Column | str,
        replacement: Column | str,
    ) -> Column:
        """Replace code points [start, stop) of an encoded text and return the updated token ids.

        Only the words around the edit are re-encoded. Positions are clamped to the text, and null means its end.
        """
        codec = self._codec

        @F.arrow_udf("array<int>")
        def edit_ids(
            id_lists: pa.Array,
            starts: pa.Array,
            stops: pa.Array,
            replacements: pa.Array,
        ) -> pa.Array:
            batch = pa.record_batch(
                {
                    "ids": id_lists,
                    "start": starts,
                    "stop": stops,
                    "replacement": replacements,
                }
            )
            return pa.concat_arrays(
                [
                    codec.value.edit(batch[rows])
                    for rows in slices(_list_lengths(id_lists), SLICE_BYTES)
                ]
            )

        start, stop = (
            F.greatest(F.coalesce(position, F.lit(_MAX_SLICE_END)), F.lit(0))
            for position in (start, stop)
        )
        return edit_ids(ids, start, F.greatest(start, stop), sanitize_text(replacement))

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Append `text` to an encoded text, returning the same ids as encoding the concatenated texts."""
        return self.edit(ids, F.lit(_MAX_SLICE_END), F.lit(_MAX_SLICE_END), text)


class _Codec:
    """Implements the `ByteBpe` operations on Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int], encoder: PrefixEncoder) -> None:
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(token_by_rank) + 1
        self._token_bytes = pa.array(
            [token_by_rank.get(rank, b"") for rank in range(self._unknown + 1)]
        )
        self._encoder = encoder
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._next_seam = regex.compile(_CHUNK_BOUNDARY_PATTERN).search
        self._last_seam = regex.compile(_CHUNK_BOUNDARY_PATTERN, regex.REVERSE).search
        self._encode_words = WordCache(self._encode_new_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_binary_buffers(texts)
        is_space = (data == 0x20) | (data - 0x09 <= 0x04)
        boundaries = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        boundaries = boundaries[
            (data[boundaries - 1] < 0x80)
            | ~np.isin(data[boundaries - 2], _UNICODE_SPACE_BYTES)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).view(pa.string())
        return merge_lists(
            self._encode_words(words), np.searchsorted(word_offsets, offsets)
        )

    def _encode_new_words(self, words: pa.StringArray) -> pa.ListArray:
        matches = list(map(self._split, words.to_numpy(zero_copy_only=False)))
        pieces = pa.array(list(chain.from_iterable(matches)), pa.string()).view(
            pa.binary()
        )
        unique_pieces = pieces.unique().sort()
        ids = pa.array(
            list(
                self._encoder.encode_all(unique_pieces.to_numpy(zero_copy_only=False))
            ),
            _TOKEN_IDS_TYPE,
        )
        return merge_lists(
            ids.take(pc.index_in(pieces, unique_pieces)),
            sizes_to_offsets(np.fromiter(map(len, matches), int)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        data, token_offsets = self._spell(id_lists.flatten())
        return to_binary_array(
            data, token_offsets[sizes_to_offsets(_list_lengths(id_lists))]
        )

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = ids.fill_null(self._unknown).to_numpy()
        return get_binary_buffers(
            self._token_bytes.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )

    def edit(self, edits: pa.RecordBatch) -> pa.ListArray:
        ids = edits["ids"].flatten().cast(pa.int32())
        offsets = sizes_to_offsets(_list_lengths(edits["ids"]))
        data, token_offsets = self._spell(ids)
        segment_offsets, edited_spans = [0], []
        for edit, row_start, row_end in zip(
            edits.drop_columns("ids").to_pylist(), offsets, offsets[1:]
        ):
            text = (
                data[token_offsets[row_start] : token_offsets[row_end]]
                .tobytes()
                .decode(errors="surrogateescape")
            )
            prev_boundary = self._last_seam(text, 0, edit["start"])
            next_boundary = self._next_seam(text, edit["stop"] + 1)
            left, right = prev_boundary.start() if prev_boundary else 0, (
                next_boundary.start() if next_boundary else len(text)
            )
            edited_span = (
                text[left : edit["start"]]
                + edit["replacement"]
                + text[edit["stop"] : right]
            )
            edited_spans.append(
                edited_span.encode(errors="surrogateescape").decode(errors="replace")
            )
            byte_offsets = [
                token_offsets[row_start]
                + len(text[:pos].encode(errors="surrogateescape"))
                for pos in (left, right)
            ]
            segment_offsets += [
                *(
                    row_start
                    + np.searchsorted(token_offsets[row_start:row_end], byte_offsets)
                ),
                row_end,
            ]

        # Each row has three segments: the ids before the edit, the ids being replaced and the ids after the edit.
        segments = pa.concat_arrays(
            [
                to_list_array(ids, np.array(segment_offsets)),
                self.encode(pa.array(edited_spans, pa.string())),
            ]
        )
        order = np.arange(3 * len(edits))
        order[1::3] = len(order) + np.arange(len(edits))
        return merge_lists(segments.take(order), np.arange(0, len(order) + 1, 3))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
