"""Operations on a block of TF-IDF rows X, stored as a sparse matrix in coordinate (COO) format."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The `shape` of X, and the `rows`, `columns` and `values` of its non-zero entries, sorted by row.
SparseBlock = dict[str, np.ndarray]
# Tokenized texts: the row index and term id of each occurrence, and the distinct terms indexed by those ids.
Occurrences = tuple[np.ndarray, np.ndarray, pa.Array]

SPARSE_ROW_SCHEMA = "terms array<int>, weights array<double>"

_TILE_CELLS = 1_000_000
_CODE_POINT_BITS = 21
# With at least this many vectors, one loop over the texts is faster than scanning all entries once per vector.
_MIN_VECTORS_BY_TEXT = 32


def find_words(word_lists: pa.Array) -> Occurrences:
    encoded = word_lists.flatten().dictionary_encode()
    rows = np.repeat(
        np.arange(len(word_lists)), word_lists.value_lengths().fill_null(0)
    )
    return rows, encoded.indices.to_numpy(), encoded.dictionary


def find_ngrams(texts: pa.Array) -> Occurrences:
    """Extract the character 3-, 4- and 5-grams of each word, padded with a space on each side.

    Words are split on any whitespace. N-grams are computed once per distinct word and reused for each occurrence.
    """
    trimmed = pc.utf8_trim_whitespace(texts.cast(pa.string()))
    rows, word_ids, words = find_words(pc.utf8_split_whitespace(trimmed))
    ngram_word_ids, term_ids, terms = _runs_within_words(
        pc.binary_join_element_wise("", words, "", " ")
    )
    ngrams_per_word = np.bincount(ngram_word_ids, minlength=len(words))
    sizes = ngrams_per_word[word_ids]
    indices = _concat_ranges(ngrams_per_word.cumsum()[word_ids], sizes)
    return (
        np.repeat(rows, sizes),
        term_ids[ngram_word_ids.argsort(kind="stable")].take(indices),
        terms,
    )


def _concat_ranges(stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [stop - size, stop) for each stop and size."""
    indices = np.repeat(stops - sizes.cumsum(), sizes)
    indices += np.arange(len(indices))
    return indices


def _runs_within_words(texts: pa.Array) -> Occurrences:
    """Extract the character 3-, 4- and 5-grams with no interior space from the concatenated, padded texts.

    Each n-gram is encoded as its prefix id plus its last character, so strings are built only for distinct n-grams.
    """
    joined = "".join(texts.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    char_rows = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
    in_word = code_points != ord(" ")
    starts = np.flatnonzero(in_word[1:])
    ngram_ids = code_points[starts] << _CODE_POINT_BITS | code_points[starts + 1]
    rows = []
    term_ids = []
    spans = np.zeros((2, 0), np.int64)
    for size in (3, 4, 5):
        can_extend = in_word[starts + size - 2]
        starts = starts[can_extend]
        encoded = pa.array(
            ngram_ids[can_extend] << _CODE_POINT_BITS | code_points[starts + size - 1]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        term_starts = np.empty(len(encoded.dictionary), np.int64)
        term_starts[ngram_ids] = starts
        rows.append(char_rows[starts])
        term_ids.append(ngram_ids + spans.shape[1])
        spans = np.hstack([spans, [term_starts, term_starts + size]])
    return np.concatenate(rows), np.concatenate(term_ids), _substrings(joined, spans)


def _substrings(text: str, spans: np.ndarray) -> pa.Array:
    """Slice `text` at each (start, stop) character offset, copying bytes to avoid creating Python strings."""
    utf8_bytes = np.frombuffer(text.encode(), np.uint8)
    is_char_start = utf8_bytes >> 6 != 0b10
    starts, stops = np.append(np.flatnonzero(is_char_start), len(utf8_bytes))[spans]
    offsets = np.append(0, (stops - starts).cumsum())
    data = utf8_bytes.take(_concat_ranges(stops, stops - starts))
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    ).cast(pa.string())


def term_counts(found: Occurrences) -> pa.RecordBatch:
    """Return each `term` with its document frequency (`df`) and occurrence count (`total`)."""
    rows, term_ids, terms = found
    _, doc_term_ids, _ = _cell_counts(rows, term_ids, len(terms))
    doc_freq, total = (
        np.bincount(ids, minlength=len(terms)) for ids in (doc_term_ids, term_ids)
    )
    return pa.record_batch({"term": terms, "df": doc_freq, "total": total})


def _cell_counts(
    rows: np.ndarray, columns: np.ndarray, n_cols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs in ascending order, with their counts."""
    col_bits = n_cols.bit_length()
    keys = rows << col_bits | columns
    keys, counts = np.unique(
        keys.astype(np.int32 if keys.max(initial=0) < 2**31 else np.int64),
        return_counts=True,
    )
    return keys >> col_bits, keys & (1 << col_bits) - 1, counts


def tfidf_block(
    found: Occurrences, n_rows: int, known: pa.ChunkedArray, idf: np.ndarray
) -> SparseBlock:
    """Compute L2-normalized TF-IDF weights for `n_rows` texts over the vocabulary `known`."""
    rows, local_ids, terms = found
    term_ids = pc.index_in(terms, known).fill_null(-1).to_numpy()[local_ids]
    in_vocabulary = term_ids >= 0
    rows, columns, counts = _cell_counts(
        rows[in_vocabulary], term_ids[in_vocabulary], len(idf)
    )
    values = (1 + np.log(counts)) * idf[columns]
    return {
        "shape": np.array([n_rows, len(idf)]),
        "rows": rows.astype(np.min_scalar_type(n_rows)),
        "columns": columns.astype(np.min_scalar_type(len(idf))),
        "values": values / np.sqrt(np.bincount(rows, values**2))[rows],
    }


def to_sparse_rows(block: SparseBlock) -> pa.RecordBatch:
    """Convert a sparse block to a record batch matching `SPARSE_ROW_SCHEMA`."""
    offsets = np.searchsorted(block["rows"], np.arange(block["shape"][0] + 1)).astype(
        np.int32
    )
    fields = block["columns"].astype(np.int32), block["values"]
    return pa.record_batch(
        [pa.ListArray.from_arrays(offsets, f) for f in fields], ["terms", "weights"]
    )


def to_block(rows: pa.RecordBatch, n_cols: int) -> SparseBlock:
    """Convert a record batch to a sparse block; the inverse of `to_sparse_rows`."""
    return {
        "shape": np.array([len(rows), n_cols]),
        "rows": np.repeat(np.arange(len(rows)), rows["terms"].value_lengths()),
        "columns": rows["terms"].flatten().to_numpy(),
        "values": rows["weights"].flatten().to_numpy(),
    }


def project(block: SparseBlock, vectors: np.ndarray) -> np.ndarray:
    """Compute vectors @ X.T, the dot product of each term-space vector with each row of X."""
    n_rows = block["shape"][0]
    columns = block["columns"]
    values = block["values"]
    if len(vectors) < _MIN_VECTORS_BY_TEXT:
        return _multiply(vectors, values, columns, block["rows"], n_rows)
    term_loadings = np.ascontiguousarray(vectors.T)
    product = np.empty((len(vectors), n_rows), vectors.dtype)
    for row, (start, stop) in enumerate(
        itertools.pairwise(np.searchsorted(block["rows"], np.arange(n_rows + 1)))
    ):
        loadings = term_loadings.take(columns[start:stop], axis=0)
        loadings *= values[start:stop, None]
        product[:, row] = loadings.sum(axis=0)
    return product


def left_multiply(block: SparseBlock, coefficients: np.ndarray) -> np.ndarray:
    """Compute coefficients @ X, a weighted sum of the rows of X for each coefficient vector."""
    return _multiply(
        coefficients,
        block["values"],
        block["rows"],
        block["columns"],
        block["shape"][1],
    )


def _multiply(
    dense: np.ndarray,
    values: np.ndarray,
    src_idx: np.ndarray,
    dst_idx: np.ndarray,
    size: int,
) -> np.ndarray:
    src_idx = src_idx.astype(np.intp)
    dst_idx = dst_idx.astype(np.intp)
    product = np.empty((len(dense), size), dense.dtype)
    for result, vector in zip(product, dense, strict=True):
        result[:] = np.bincount(dst_idx, values * vector.take(src_idx), size)
    return product


def dense_tiles(
    block: SparseBlock,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the block's rows as dense float32 tiles, which are faster to multiply by many vectors.

    Each item holds the tile, the indices of its non-empty columns, and the tile restricted to those columns.
    The tile buffer is reused, so each iteration overwrites the previous tile.
    """
    n_rows, n_cols = block["shape"]
    step = max(_TILE_CELLS // n_cols, 1)
    bounds = np.searchsorted(block["rows"], np.arange(0, n_rows + step, step))
    buffer = np.zeros((min(step, n_rows), n_cols), np.float32)
    for start in range(0, n_rows, step):
        entries = slice(bounds[start // step], bounds[start // step + 1])
        rows = block["rows"][entries].astype(np.intp) - start
        columns = block["columns"][entries].astype(np.intp)
        is_used = np.bincount(columns, minlength=n_cols) > 0
        tile = buffer[: n_rows - start]
        used_cols = np.flatnonzero(is_used)
        compact_tile = np.zeros((len(tile), len(used_cols)), np.float32)
        tile_idx = rows * n_cols + columns
        compact_idx = rows * len(used_cols) + is_used.cumsum().take(columns) - 1
        tile.ravel()[tile_idx] = compact_tile.ravel()[compact_idx] = block["values"][
            entries
        ].astype(np.float32)
        yield tile, used_cols, compact_tile
        tile.ravel()[tile_idx] = 0
