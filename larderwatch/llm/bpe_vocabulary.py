"""A byte-level BPE vocabulary that encodes pre-tokenized pieces to token ids and decodes ids back to bytes."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from larderwatch.llm import arrays

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# A vocabulary of this size takes about 50 MB when it is broadcast.
MAX_TOKENS = 1 << 20

_NO_MERGE = MAX_TOKENS
# Pieces up to this size use the vectorized merge, whose cost is quadratic in the piece length.
_SHORT_PIECE_BYTES = 48


class Vocabulary:
    """Tokens indexed by id, and a merge table mapping token pairs to the id (also the rank) of their concatenation."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte, and ranks below {MAX_TOKENS}"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        fields = path.read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece's bytes to token ids by merging the leftmost lowest-ranked pair until no merge applies."""
        data, offsets = arrays.get_string_buffers(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        for piece_idx in np.flatnonzero(lengths > _SHORT_PIECE_BYTES):
            merged = self._merge_long(ids[offsets[piece_idx] : offsets[piece_idx + 1]])
            ids[offsets[piece_idx] :][: len(merged)], lengths[piece_idx] = merged, len(
                merged
            )
        self._merge_short(ids, offsets, lengths)
        return arrays.to_list_array(
            ids[arrays.concat_ranges(offsets[:-1], lengths)].astype(np.int32), lengths
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to raw bytes. Raises an error if an id is not in the vocabulary."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("some ids are not in the vocabulary")
        data, offsets = arrays.get_string_buffers(tokens)
        return arrays.to_binary_array(
            data,
            np.diff(offsets[arrays.lengths_to_offsets(ids.value_lengths().to_numpy())]),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer((left * MAX_TOKENS + right).ravel())
        ].reshape(left.shape)

    def _merge_short(
        self, ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short pieces in place, using one matrix per width. Each merge moves a row to the next narrower matrix."""
        sizes = np.diff(offsets)
        max_width = sizes[sizes <= _SHORT_PIECE_BYTES].max(initial=1)
        piece_idx = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_idx = np.flatnonzero(sizes == width)
            piece_idx = np.append(piece_idx, new_idx)
            rows = np.vstack([rows, ids[offsets[new_idx, None] + columns]])
            # Pack rank and position into one integer so the minimum is the leftmost lowest-ranked pair.
            candidates = self._ranks(rows[:, :-1], rows[:, 1:]) * width + columns[:-1]
            rank, pos = np.divmod(
                candidates.min(axis=1, initial=_NO_MERGE * width), width
            )

            done = rank == _NO_MERGE
            ids[offsets[piece_idx[done], None] + columns], lengths[piece_idx[done]] = (
                rows[done],
                width,
            )
            piece_idx = piece_idx[~done]
            rows = rows[~done]
            rank = rank[~done]
            pos = pos[~done]
            rows = np.where(columns[:-1] < pos[:, None], rows[:, :-1], rows[:, 1:])
            rows[np.arange(len(rows)), pos] = rank

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge one piece of any length, using a linked list of tokens and a min-heap of candidate merges."""
        ids, end = piece.tolist(), len(piece)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        candidates = zip(
            self._ranks(piece[:-1], piece[1:]).tolist(), range(end), ids, ids[1:]
        )
        heap = sorted(
            candidate for candidate in candidates if candidate[0] != _NO_MERGE
        )
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] != left or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    first >= 0
                    and second < end
                    and (pair := ids[first] * MAX_TOKENS + ids[second]) in self._pairs
                ):
                    heapq.heappush(
                        heap,
                        (
                            int(self._merged[self._pairs.get_loc(pair)]),
                            first,
                            ids[first],
                            ids[second],
                        ),
                    )
        return [token_id for token_id in ids if token_id is not None]
