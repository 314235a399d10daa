"""Encodes texts as token ids of a SentencePiece BPE model, with seeded BPE-dropout, and decodes them."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.columns import utf8, with_struct_fields
from filmstrata.llm.hashing import GOLDEN_GAMMA
from filmstrata.llm.merge_agenda import MergeTable, Segmentation
from filmstrata.llm.tasks import make_chunk_udf
from filmstrata.llm.vocabulary import Vocabulary

DROPOUT = 0.1

# Approximate slice size, to bound memory: merging uses about 60 bytes per character. Does not affect the token ids.
STRETCH_CHARACTERS = 2**20

_ENCODING_SCHEMA = "token_ids array<int>, n_tokens long, lossless boolean"


class PieceCodec:
    """Converts chunks of UTF-8 texts to and from lists of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = MergeTable(vocabulary)
        self._unknown = vocabulary.unknown_id
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._character_ids = np.full(sys.maxunicode + 1, self._unknown, np.int32)
        for piece_id, piece in enumerate(vocabulary.pieces):
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        byte_pieces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        self._bytes = pa.array(
            [
                byte_pieces.get(i, piece.encode())
                for i, piece in enumerate(vocabulary.pieces)
            ]
        )

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self._character_ids.take(code_points).astype(np.int64)

    def _stretches(self, code_points: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (start, end) slices covering the input, each extended from the target size to the next run boundary."""
        start = 0
        while start < len(code_points):
            end = min(start + STRETCH_CHARACTERS, len(code_points))
            while end < len(code_points):
                lookahead = self._symbols(code_points[end - 1 : end + 1024])
                if len(run_starts := self._merges.run_starts(lookahead)) > 1:
                    end += int(run_starts[1]) - 1
                    break
                end += len(lookahead) - 1
            yield start, end
            start = end

    def _encode_stretch(
        self,
        code_points: np.ndarray,
        sentinel_indices: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a slice's token ids and the number of tokens starting at each character. Sentinels emit no tokens."""
        symbols = np.append(self._symbols(code_points), self._unknown)
        symbols[sentinel_indices] = self._unknown
        id_counts = Segmentation(self._merges, symbols, keys, dropout).is_start.astype(
            np.int64
        )
        id_counts[sentinel_indices] = id_counts[-1] = 0

        unknown_indices = np.flatnonzero((symbols == self._unknown) & (id_counts > 0))
        id_counts[unknown_indices] = np.digitize(
            code_points[unknown_indices], [0, 0x80, 0x800, 0x10000]
        )
        fallback_bytes = (
            code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
        )
        ids = symbols.astype(np.int32).repeat(id_counts)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, id_counts[:-1]

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.ListArray:
        """Encode each text as token ids. Dropout is deterministic given the text's key and each merge's position."""
        # Terminate each text with a sentinel that never merges.
        padded = [
            f" {text.decode(errors='replace')}\0" if text else "\0"
            for text in texts.to_pylist()
        ]
        text_offsets = np.cumsum([0, *map(len, padded)])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        base_keys = (
            keys.to_numpy().view(np.uint64)
            - text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        )

        parts = []
        token_offsets = np.zeros(len(text_offsets), np.int64)
        for start, end in self._stretches(code_points):
            local_offsets = np.clip(text_offsets, start, end) - start
            sentinel_indices = (
                local_offsets[(text_offsets > start) & (text_offsets <= end)] - 1
            )
            char_keys = (
                base_keys.repeat(np.diff(local_offsets))
                + np.arange(start, end, dtype=np.uint64) * GOLDEN_GAMMA
            )
            ids, id_counts = self._encode_stretch(
                code_points[start:end], sentinel_indices, char_keys, dropout
            )
            parts.append(ids)
            token_offsets += np.append(0, np.cumsum(id_counts))[local_offsets]
        return pa.ListArray.from_arrays(token_offsets, np.concatenate(parts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, or to null if the list is null or contains a null or out-of-range id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self._bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._bytes)))
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Tokenize each (doc_id, text) row, adding `token_ids`, `n_tokens` and `lossless` (whether the text round-trips).

    Each candidate merge is dropped with probability `dropout`, based on a hash of the seed, `doc_id`, position
    and merge. A word's segmentation therefore varies by position and seed, but is deterministic across task retries.
    Texts are not normalized. Without dropout the ids match SentencePiece's for the same model, except that its
    whitespace marker, U+2581, is encoded with byte fallback so that it round-trips.

    Null and empty texts produce no tokens, and long texts and words are never truncated. A null `doc_id` is a valid
    key, and duplicate rows get identical tokens. Existing columns are kept unless an output overwrites them.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    codec = docs_df.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    def encode(texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts, keys, dropout)
        columns = (
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(codec.value.decode(ids), texts),
        )
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "n_tokens", "lossless"]
        )

    doc_key = F.xxhash64(F.lit(seed), "doc_id")
    return with_struct_fields(
        docs_df,
        make_chunk_udf(encode, _ENCODING_SCHEMA)(utf8("text"), doc_key),
        _ENCODING_SCHEMA,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column, overwriting any existing column of that name.

    Control tokens decode to an empty string. `text` is null if the list is null or contains a null or out-of-range id.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))
    decode_udf = make_chunk_udf(lambda id_lists: codec.value.decode(id_lists), "binary")
    return encoded_df.withColumn("text", decode_udf("token_ids").cast("string"))
