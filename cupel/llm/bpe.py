"""Byte-level BPE encoding and decoding, by splitting at guaranteed token boundaries.

If two bytes are never adjacent within a vocabulary token, no merge can join them, so there must be
a token boundary between them. Texts are split at these boundaries and between pre-tokens. The
distinct fragments in a batch are encoded independently, and their tokens are concatenated.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training loaders
memory-map. Read them with ``numpy.frombuffer(token_ids, "<u4")``. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    MEGABYTE,
    BatchCache,
    as_struct,
    split_segments,
    from_bytes,
    map_distinct,
    iter_slices,
    apply_to_texts_iter,
    to_bytes,
)
from cupel.llm.shipping import ship_package
from cupel.llm.vocabulary import Vocabulary, split_at_spaces

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 2 * MEGABYTE
_CACHE_BYTES = 16 * MEGABYTE


def _concatenate(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, part_offsets = to_bytes(parts)
    return from_bytes(data, part_offsets[offsets])


def _pack(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(
        ids.astype(_TOKEN_ID_DTYPE).view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
    )


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packed)
    if (offsets % _TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("Packed token ids must be four bytes each")
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


class Codec:
    """BPE encoder and decoder for batches of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._of_words = vocabulary, BatchCache(
            self._encode_words, _CACHE_BYTES
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        words, text_offsets = split_at_spaces(texts)
        return _concatenate(self._of_words(words), text_offsets).cast(pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, pre_tokens, word_offsets = self._vocabulary.pre_tokeniser.letters(
            words
        )
        is_boundary = ~self._vocabulary.joinable[letters[:-1], letters[1:]]
        fragment_offsets, pre_token_offsets = split_segments(pre_tokens, is_boundary)
        fragments = _pack(
            self._vocabulary.symbols(letters, pre_tokens), fragment_offsets
        )
        encoded = map_distinct(self._encode_fragments, fragments)
        return _concatenate(encoded, pre_token_offsets[word_offsets])

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        return _pack(*self._vocabulary.merges.merge(*_unpack(fragments)))

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed token ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        (ids, offsets), tokens = _unpack(packed), self._vocabulary.token_bytes
        parts = tokens.take(pa.array(ids, mask=ids >= len(tokens))).fill_null(b"")
        text_bytes = _concatenate(parts, offsets).to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in text_bytes], pa.string()
        )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document, returning its ``doc_id``, packed ``token_ids`` and ``n_tokens``.

    The ids match the tokenizers library, without BOS or EOS tokens, truncation or padding. A
    special token's string is encoded as that token. Null and empty texts produce no tokens.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    ids = apply_to_texts_iter(
        lambda t: codec_bc.value.encode(t), "text", "binary", _SLICE_BYTES
    )
    return _with_token_count(docs.select("doc_id", ids.alias("token_ids")))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from packed ``token_ids`` (empty if null)."""
    ship_package(encoded.sparkSession)
    codec_bc = encoded.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield from map(codec_bc.value.decode, iter_slices(packed, _SLICE_BYTES))

    return encoded.select(
        "doc_id", decode_udf(F.coalesce("token_ids", F.lit(b""))).alias("text")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``decoded`` to the ``encode_documents`` output."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return as_struct(token_ids=ids, decoded=codec_bc.value.decode(ids))

    result_type = "struct<token_ids: binary, decoded: string>"
    result = apply_to_texts_iter(encode_and_decode, "text", result_type, _SLICE_BYTES)
    return _with_token_count(
        docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")
    )
