"""Byte-level BPE encoding and decoding with a SentencePiece model built from a ranked vocabulary.

SentencePiece merges characters, so each byte is mapped to a unique character. It merges the
adjacent pair with the highest score, so a token's score is its negated rank. With all
normalisation disabled, it produces the same merges as byte-level BPE.
"""

import base64
import codecs
import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from rollbook.functions.columns import column
from rollbook.llm.blocks import (
    Columns,
    Texts,
    broadcast_with_code,
    with_computed_columns,
)
from rollbook.llm.frames import valid_text

# GPT-2 pre-tokenization: contractions, then letters, digits or punctuation after an optional space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

# Byte b maps to U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))

_PRE_TOKEN_CACHE_SIZE = 300_000
_NUM_CODE_POINTS = 0x110000
_NONCHARACTER = 0xFFFF


@dataclass(frozen=True)
class Vocabulary:
    """BPE `tokens` ordered by rank, which is also their id, and the pre-tokenization `pattern`."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        distinct = set(self.tokens) - {b""}
        if len(distinct) < len(self.tokens) or sum(len(t) == 1 for t in distinct) < 256:
            raise ValueError(
                "Tokens must be distinct and not empty, and include every single byte"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if by_rank.keys() != set(range(len(entries))):
            raise ValueError(f"The ranks in {path} do not count from 0 without gaps")
        return cls([by_rank[rank] for rank in range(len(entries))], pattern)

    def sentencepiece_model(self) -> bytes:
        """Build a serialised `ModelProto`, using field numbers from sentencepiece_model.proto."""
        normal, unknown, bpe = 1, 2, 2
        pieces = [
            *(
                {1: _token_to_piece(t), 2: -float(rank), 3: normal}
                for rank, t in enumerate(self.tokens)
            ),
            {1: "<unk>", 2: 0.0, 3: unknown},
        ]
        # model_type, vocab_size and unk_id.
        trainer_spec = {3: bpe, 4: len(pieces), 40: len(self.tokens)}
        # name, add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
        normalizer_spec = {1: "identity", 3: False, 4: False, 5: False}
        messages = [
            *({1: piece} for piece in pieces),
            {2: trainer_spec, 3: normalizer_spec},
        ]
        return b"".join(map(_encode_protobuf_message, messages))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `n_tokens` without a shuffle.

    Ids are packed into one binary value of little-endian uint32s, the layout that training loaders
    memory-map. No special tokens are added. Null or empty text yields no ids. Each row is encoded
    independently, without truncation. Other columns pass through unless an output replaces them.
    """
    encoder = broadcast_with_code(docs.sparkSession, _Encoder(vocabulary))

    def encode_block(block: pa.RecordBatch) -> Columns:
        ids = encoder.value.encode(block["text"].to_pylist())
        return {
            "token_ids": ids,
            "n_tokens": [len(packed_ids) // ID_BYTES for packed_ids in ids],
        }

    schema = "token_ids binary, n_tokens long"
    return with_computed_columns(docs, schema, encode_block, text=valid_text(text_col))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids from `encode` into a `decoded` column, replacing any existing one.

    The output is binary because a truncated sequence may end mid-character. Null or empty input
    yields empty bytes. A value that contains an unknown or incomplete id yields null.
    """
    decoder = broadcast_with_code(df.sparkSession, _Decoder(vocabulary))
    return with_computed_columns(
        df,
        "decoded binary",
        lambda block: {
            "decoded": list(map(decoder.value.decode, block["text"].to_pylist()))
        },
        text=coalesce(column(ids_col), lit(b"")),
    )


class _PreTokenizer:
    """Splits text into pre-tokens, matching tiktoken's Unicode version.

    The `regex` package may recognise letters and digits that tiktoken treats as unassigned. These
    are masked before matching so that the token ids agree with tiktoken's.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")
        assigned_chars = regex.sub(
            r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(_NUM_CODE_POINTS)))
        )
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        unassigned_encoding = tiktoken.Encoding(
            "unassigned",
            pat_str=r"\p{Cn}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        self._is_newer = np.zeros(_NUM_CODE_POINTS, dtype=bool)
        self._is_newer[
            _to_code_points(
                unassigned_encoding.decode(
                    unassigned_encoding.encode_ordinary(assigned_chars)
                )
            )
        ] = True

    def pre_tokens(self, text: str) -> list[str]:
        if (
            text.isascii()
            or not self._is_newer.take(code_points := _to_code_points(text)).any()
        ):
            return self._pattern.findall(text, concurrent=False)
        masked = np.where(
            self._is_newer[code_points], _NONCHARACTER, code_points
        ).tobytes()
        return [
            text[slice(*m.span())]
            for m in self._pattern.finditer(masked.decode("utf-32-le"))
        ]


class _Encoder:
    """Encodes text by pre-token, with a bounded cache of results on each worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._model = SentencePieceProcessor(
            model_proto=vocabulary.sentencepiece_model()
        )
        self._splitter = _PreTokenizer(vocabulary.pattern)
        # A pre-token in the vocabulary encodes to a single token, even if no merges produce it.
        merged = zip(vocabulary.tokens, self._merge(vocabulary.tokens))
        self._unreachable = {
            token.decode(errors="surrogateescape"): _pack_ids([rank])
            for rank, (token, ids) in enumerate(merged)
            if ids != [rank]
        }
        self._known = dict(self._unreachable)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > _PRE_TOKEN_CACHE_SIZE:
            self._known = dict(self._unreachable)
        pre_tokenized = list(map(self._splitter.pre_tokens, texts))
        cache_misses = set(
            filterfalse(self._known.__contains__, chain.from_iterable(pre_tokenized))
        )
        self._known.update(
            zip(
                cache_misses, map(_pack_ids, self._merge(map(str.encode, cache_misses)))
            )
        )
        return [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]

    def _merge(self, pre_tokens: Iterable[bytes]) -> list[list[int]]:
        return self._model.encode(list(map(_token_to_piece, pre_tokens)), num_threads=1)


class _Decoder:
    """Decodes token ids to bytes by inverting the byte-to-character mapping of the model pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = SentencePieceProcessor(model_proto=vocabulary.sentencepiece_model())
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
        }
        pieces = model.id_to_piece(list(range(len(vocabulary.tokens))))
        self._tokens = pa.array(
            [piece.translate(char_to_byte).encode("latin-1") for piece in pieces]
        )

    def decode(self, packed_ids: bytes) -> bytes | None:
        if len(packed_ids) % ID_BYTES:
            return None
        ids = np.frombuffer(packed_ids, "<u4")
        if ids.max(initial=0) >= len(self._tokens):
            return None
        return Texts.of(self._tokens.take(ids)).data.tobytes()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_protobuf_message(fields: dict) -> bytes:
    """Encode ints, floats, strings and nested messages, keyed by field number, as protobuf."""
    buffer = bytearray()
    for field_number, value in fields.items():
        if isinstance(value, int):
            buffer += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            buffer += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            buffer += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return bytes(buffer)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
