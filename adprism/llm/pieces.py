"""Tokenizing documents and cutting them into pieces that fit a training sequence."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adprism.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    map_texts,
    merge_lists,
    sizes_to_offsets,
    parent_indices,
    broadcast_per_worker,
    slices,
)
from adprism.llm.words import WordCache, find_words

ID_TYPE = np.dtype("<u4")

_CHARACTERS_PER_CALL = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text), add `end_id`, and cut after every `max_length` ids.

    A piece has its `doc_id`, the number of ids before it (`start`), its `length`, its document's
    `doc_tokens`, and its `ids` as little-endian unsigned 32-bit integers. A null or empty text is one piece
    with just the end id, and a repeated row gives its pieces again. Special tokens that a text spells out
    are ordinary text. A very long text loses nothing: it just has more pieces.

    `tokenizer_path` is a `tokenizers` JSON file that only the application has to be able to open. If that
    tokenizer splits at white space and drops it, set `by_word`: each distinct word is then encoded once.
    """
    encoder = broadcast_per_worker(
        docs.sparkSession,
        partial(_Encoder, Path(tokenizer_path).read_text("utf-8"), by_word),
    )
    pieces = map_texts(
        "text",
        lambda texts: _chunk_token_ids(encoder.value.encode(texts), end_id, max_length),
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>",
    )
    # With an inner explode, Catalyst would tokenize a second time just to check that there are pieces.
    return docs.select("doc_id", F.inline_outer(pieces))


def _chunk_token_ids(lists: pa.ListArray, end_id: int, max_length: int) -> pa.ListArray:
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        lists.flatten().to_numpy().astype(ID_TYPE), np.cumsum(sizes), end_id
    )
    doc_tokens = sizes + 1
    piece_offsets = sizes_to_offsets(-(-doc_tokens // max_length))
    doc = parent_indices(piece_offsets)
    start = (np.arange(len(doc)) - piece_offsets[doc]) * max_length
    length = np.minimum(doc_tokens[doc] - start, max_length)
    piece_ids = to_binary_array(
        ids.view(np.uint8), sizes_to_offsets(length) * ID_TYPE.itemsize
    )
    return to_list_array(
        to_struct_array(
            start=start, length=length, doc_tokens=doc_tokens[doc], ids=piece_ids
        ),
        piece_offsets,
    )


class _Encoder:
    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode_words = WordCache(self._encode_new_words) if by_word else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._encode_words is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))
        words = find_words(texts, lower=False)
        return merge_lists(self._encode_words(words.strings()), words.offsets)

    def _encode_new_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode many words a call, which is twice as fast, and tell their tokens apart by position."""
        strings = words.to_numpy(zero_copy_only=False)
        widths = pc.utf8_length(words).to_numpy() + 1
        ids = []
        offsets = np.zeros(len(words) + 1, np.int64)
        for rows in slices(widths, _CHARACTERS_PER_CALL):
            encoding = self._tokenizer.encode(
                " ".join(strings[rows]), add_special_tokens=False
            )
            token_starts = [start for start, _ in encoding.offsets]
            offsets[1:][rows] = len(ids) + np.searchsorted(
                token_starts, np.cumsum(widths[rows])
            )
            ids += encoding.ids
        return to_list_array(np.array(ids, np.int32), offsets)
