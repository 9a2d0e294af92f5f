"""Byte-pair encoding by dynamic programming over prefixes.

Dropping the last token of an encoding leaves the encoding of the remaining bytes, so a table of each byte
prefix's last token represents the encodings of all prefixes. Appending bytes only adds entries to the table.
After an edit, it is truncated to the unchanged prefix and extended again.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

_NO_TOKEN = -1
_NO_MERGE_RANK = 1 << 30


def load_bpe_ranks(path: str) -> dict[bytes, int]:
    """Load a BPE rank file with a base64-encoded token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PrefixEncoder:
    """Incremental BPE encoder, equivalent to repeatedly merging the lowest-ranked adjacent pair, leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        vocab_size = max(ranks.values()) + 1
        self._ranks = ranks
        self._byte_tokens = [ranks[bytes([byte])] for byte in range(256)]
        self._lengths = [1] * vocab_size
        self._right_parts = [_NO_TOKEN] * vocab_size
        self._merges_by_right: list[dict[int, int]] = [{} for _ in range(vocab_size)]

        unreachable_tokens = []
        for token in sorted(ranks, key=ranks.get):
            rank = ranks[token]
            parts = self.tokens(self.extend([], token))
            self._lengths[rank] = len(token)
            if len(parts) == 2:
                left, self._right_parts[rank] = parts
                self._merges_by_right[parts[1]][left] = rank
            elif len(parts) > 2:
                unreachable_tokens.append(token)
        if any(
            len(self.tokens(self.extend([], token))) == 2
            for token in unreachable_tokens
        ):
            raise ValueError("every merged token must rank after both of its parts")

    def extend(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Append an entry to the `last_tokens` table for each byte of `data`, in place, and return the table.

        Each new byte is merged leftwards repeatedly. Its candidate left neighbours are the preceding last token and,
        recursively, that token's right parts. It merges with the earliest-formed candidate that is not consumed by
        a lower-ranked merge first.
        """
        byte_tokens = self._byte_tokens
        lengths = self._lengths
        right_parts = self._right_parts
        merges_by_right = self._merges_by_right
        for end, byte in enumerate(data, len(last_tokens) + 1):
            token, start = byte_tokens[byte], end - 1
            while start and (merges := merges_by_right[token]):
                merged = _NO_TOKEN
                left = last_tokens[start - 1]
                parent_rank = _NO_MERGE_RANK
                while left != _NO_TOKEN:
                    if left in merges and merges[left] < parent_rank:
                        merged = merges[left]
                    left, parent_rank = right_parts[left], left
                if merged == _NO_TOKEN:
                    break
                token, start = merged, end - lengths[merged]
            last_tokens.append(token)
        return last_tokens

    def tokens(self, last_tokens: list[int]) -> list[int]:
        """Backtrack through the `last_tokens` table to return the encoding of the full input."""
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= self._lengths[tokens[-1]]
        tokens.reverse()
        return tokens

    def encode_all(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode each piece, reusing its common prefix with the previous one. Sorted input saves most of the work."""
        last_tokens, previous = [], b""
        for piece in pieces:
            if piece in self._ranks:
                yield [self._ranks[piece]]
                continue
            prefix_length = 0
            for previous_byte, current_byte in zip(previous, piece):
                if previous_byte != current_byte:
                    break
                prefix_length += 1
            del last_tokens[prefix_length:]
            yield self.tokens(self.extend(last_tokens, piece[prefix_length:]))
            previous = piece
