"""Exact token counts for a byte-level BPE tokenizer, without materialising the tokens.

The tokenizer is compiled into two chained deterministic transducers: the first splits the text into
pre-tokens, and the second counts the tokens that remain after applying the merges.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.blocks import Texts, broadcast_with_code, with_computed_columns
from rollbook.llm.frames import valid_text
from rollbook.llm.merge_transducer import MAX_ROWS, MergeTransducer
from rollbook.llm.split_transducer import SplitTransducer

# Each distinct pre-token is processed once per block, so larger blocks save work.
_BLOCK_BYTES = 1024 * 1024


class TokenCounter:
    """Counts tokens using a compiled `tokenizer.json`. Only plain byte-level BPE is accepted."""

    def __init__(self, path: str, max_rows: int = MAX_ROWS) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if unsupported := _unsupported_settings(config):
            raise ValueError(
                f"{path} is not plain byte-level BPE: see {', '.join(unsupported)}"
            )

        to_bytes = _bytes_by_character()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            tuple(part.translate(to_bytes).encode("latin-1") for part in p)
            for p in pairs
        ]
        self._splitter = SplitTransducer(ByteLevel(add_prefix_space=False))
        self._merger = MergeTransducer(merges, max_rows)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = "|".join(map(_literal_pattern, reversed(added_tokens)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each string in an Arrow array."""
        if not self._added:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._added)
        text_indexes = segments.value_parent_indices().to_numpy()
        counts_with_separator = self._count_ordinary(segments.flatten()) + 1
        return (
            np.bincount(text_indexes, counts_with_separator, len(texts)).astype(
                np.int64
            )
            - 1
        )

    def _count_ordinary(self, array: pa.Array) -> np.ndarray:
        texts = Texts.of(array)
        boundaries = np.append(self._splitter.starts(texts), len(texts.data))
        pre_tokens = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        counts = self._merger.count(Texts.of(pre_tokens.dictionary))
        token_offsets = lengths_to_offsets(counts.take(pre_tokens.indices.to_numpy()))
        return np.diff(token_offsets[np.searchsorted(boundaries, texts.offsets)])


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `n_tokens` column with each text's token count, without a shuffle.

    No BOS or EOS token is added. A special token that appears literally in a text counts as one
    token. Null and empty texts have zero tokens. Each row is counted independently, without
    truncation. The tokenizer file is only needed on the driver.
    """
    counter = broadcast_with_code(docs.sparkSession, TokenCounter(tokenizer_path))
    return with_computed_columns(
        docs,
        "n_tokens long",
        lambda block: {"n_tokens": counter.value.count(block["text"])},
        block_bytes=_BLOCK_BYTES,
        text=valid_text(text_col),
    )


def _unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    violations = {
        "normalizer": config["normalizer"],
        "pre_tokenizer": splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True),
        "add_prefix_space": splitter.get("add_prefix_space"),
        "model": model.get("type") != "BPE" or any(map(model.get, model_options)),
        "added_tokens": any(
            token[name] for token in config["added_tokens"] for name in match_flags
        ),
    }
    return [name for name, is_unsupported in violations.items() if is_unsupported]


def _bytes_by_character() -> dict[int, int]:
    """Map vocabulary code points from U+0100 on to bytes. Printable Latin-1 needs no mapping."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}


def _literal_pattern(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
