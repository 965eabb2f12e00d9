"""Batch text encoding with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Neither tokenizer merges a visible character with a following space, so a text can be split there into words that
are encoded independently. Each task caches the words it has encoded, which avoids most of the tokenization work.
"""

import json
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carbonmix.llm.arrays import (
    to_list_array,
    from_byte_buffer,
    segment_sums,
    to_byte_buffer,
)
from carbonmix.llm.inputs import broadcast_tokenizer_file

DEFAULT_BYTE_LEVEL = "byte_bpe_50k.json"
DEFAULT_SENTENCE_PIECE = "piece_bpe_32k.model"

_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_CALL = 32


class TokenizerFiles(NamedTuple):
    """The contents of both tokenizer files, broadcast to the executors."""

    byte_level: Broadcast
    sentence_piece: Broadcast


class TokenBatch(NamedTuple):
    """Concatenated token `ids` of several texts, with end byte offsets (`ends`) and per-text token `counts`."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def load_tokenizers(
    spark: SparkSession,
    byte_level_path: str | None = None,
    sentence_piece_path: str | None = None,
) -> TokenizerFiles:
    """Broadcast a `tokenizers` JSON file and a SentencePiece model, read from `TOKENIZER_DIR` by default."""
    return TokenizerFiles(
        broadcast_tokenizer_file(spark, byte_level_path, DEFAULT_BYTE_LEVEL),
        broadcast_tokenizer_file(spark, sentence_piece_path, DEFAULT_SENTENCE_PIECE),
    )


class TokenizerPair:
    """Runs both tokenizers within one task. Special token strings are treated as plain text."""

    def __init__(self, byte_level_file: bytes, sentence_piece_file: bytes):
        self._sides = {
            "a": _ByteLevelTokenizer(byte_level_file),
            "b": _SentencePieceTokenizer(sentence_piece_file),
        }
        self.n_ids = max(
            len(tokenizer.token_bytes) for tokenizer in self._sides.values()
        )
        self._known = self._encode_words(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text, prefixed with a space, with tokenizers A and B.

        A text gets no tokens if it is null or empty, or if either encoding does not round-trip to the original bytes.
        """
        words, n_words = _split_into_words(texts)
        cache_indices = self._look_up(words)
        is_lossless = (
            segment_sums(
                self._known["is_misspelt"].to_numpy(zero_copy_only=False)[
                    cache_indices
                ],
                n_words,
            )
            == 0
        )
        cache_indices, n_words = (
            cache_indices[np.repeat(is_lossless, n_words)],
            n_words * is_lossless,
        )

        def build_token_batch(name: str) -> TokenBatch:
            ids_by_word = self._known[name].take(cache_indices)
            ids = ids_by_word.flatten().to_numpy()
            n_bytes = pc.binary_length(self._sides[name].token_bytes).to_numpy()
            return TokenBatch(
                ids,
                np.cumsum(n_bytes.take(ids)),
                segment_sums(ids_by_word.value_lengths().to_numpy(), n_words),
            )

        return build_token_batch("a"), build_token_batch("b")

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index in the cache, encoding and adding any uncached words first."""
        if self._known["word"].nbytes > _REMEMBERED_BYTES:
            self._known = self._known[:0]
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known["word"], words]
        ).dictionary_encode()
        self._known = pa.concat_batches(
            [self._known, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        columns = {"word": words}
        is_lossy = np.zeros(len(words), bool)
        for name, tokenizer in self._sides.items():
            columns[name] = ids = tokenizer.encode(words)
            pieces = pa.ListArray.from_arrays(
                ids.offsets, tokenizer.token_bytes.take(ids.values)
            )
            decoded = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
            is_lossy |= pc.not_equal(decoded, words.cast(pa.large_binary())).to_numpy(
                zero_copy_only=False
            )
        return pa.record_batch(columns | {"is_misspelt": is_lossy})


class _ByteLevelTokenizer:
    def __init__(self, file_bytes: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file_bytes)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(file_bytes)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if config["normalizer"] or not splits_words:
            raise ValueError(
                "The first tokenizer must be a byte-level one that splits words and normalises nothing"
            )

        # Byte-level BPE maps printable bytes to themselves and all other bytes to code points from 256 upwards.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        to_latin_1 = dict(enumerate(unprintable, start=256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        decoded = [
            token.translate(to_latin_1).encode("latin-1", "replace") for token in tokens
        ]
        self.token_bytes = pa.array(decoded, pa.large_binary())

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Independent words are encoded as one text to amortise per-call overhead."""
        data, offsets = to_byte_buffer(words)
        is_chunk_start = (np.arange(len(offsets)) % _WORDS_PER_CALL == 0) | ~np.append(
            _is_word_start(data), False
        )[offsets]
        texts = from_byte_buffer(data, offsets[is_chunk_start]).to_pylist()
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encoded], pa.list_(pa.int32())
        ).flatten()
        end_offsets = np.cumsum(pc.binary_length(self.token_bytes).take(ids).to_numpy())
        return to_list_array(
            ids, np.diff(np.searchsorted(end_offsets, offsets, side="right"))
        )


class _SentencePieceTokenizer:
    def __init__(self, file_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=file_bytes)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if any(
            re.search(f"[^{_PIECE_SPACE}]{_PIECE_SPACE}", piece) for piece in pieces
        ):
            raise ValueError("The second tokenizer must have no piece that spans words")
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(id_)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for id_, piece in enumerate(pieces)
        ]
        self.token_bytes = pa.array(decoded, pa.large_binary())

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. The leading space is stripped because the model adds its own."""
        stripped_words = [word[1:] for word in words.to_pylist()]
        return pa.array(
            self._model.encode(stripped_words, num_threads=1), pa.list_(pa.int32())
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it, returning the words and the word count per text.

    Each word is a space followed by at least one more character.
    """
    raw_data, raw_offsets = to_byte_buffer(texts)
    has_text = np.diff(raw_offsets) > 0
    data = np.insert(raw_data, raw_offsets[:-1][has_text], ord(" "))
    offsets = raw_offsets + np.append(0, np.cumsum(has_text))
    is_boundary = np.append(_is_word_start(data), False)
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Flag each space that follows visible ASCII or a character from U+00C0 to U+07FF, none of which is whitespace."""
    follows_visible = np.zeros(len(data), bool)
    follows_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return follows_visible & (data == ord(" "))
