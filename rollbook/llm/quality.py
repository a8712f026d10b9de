"""Repetition-based quality filters for documents.

The metrics and default thresholds come from Rae et al., "Scaling Language Models: Methods,
Analysis & Insights from Training Gopher" (2021), table A1. Only occurrences after the first count
as duplicate characters, so a short page is not dropped just because its footer repeats its header.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, try_divide

from rollbook.functions.columns import first_matching_label
from rollbook.llm.arrays import (
    is_repeated,
    lengths_to_offsets,
    extend_rolling_hashes,
    mix64,
)
from rollbook.llm.blocks import Columns, Texts, with_computed_columns
from rollbook.llm.frames import text_bytes, unique_column_name

_SYMBOLS = b"#*$%&|<>"
_BASE_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. All but the first two are fractions (0 to 1)."""

    least_words: int = 50
    repeat_word_percent: int = 50
    duplicate_line_chars: float = 0.20
    # Keyed by n: maximum fraction of characters in the repeated n-gram that accounts for the most.
    top_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    # Keyed by n: maximum fraction of characters in n-grams that duplicate an earlier one.
    duplicate_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def evaluate_repetition(
    docs: DataFrame,
    text_col: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add repetition metrics and a pass/fail result for each text, without a shuffle.

    Words are split on ASCII whitespace, and characters are counted as code points within words.

    - `n_words`, `word_chars`, and `n_symbols`, which counts `# * $ % & | < >`;
    - `n_lines` (non-blank), `n_dup_lines` (equal to an earlier line), and their `dup_line_chars`;
    - `n_repeat_words`: words in any three-word window that occurs more than once;
    - `top_Ngram_chars` and `dup_Ngram_chars`, for each N that has a threshold;
    - `base_failed`: too few words or too many repeated words;
    - `reason`: the first threshold violated, and `kept`: true if there is no violation.

    Null or empty text has no words, so all counts are zero and it fails. Rows are evaluated
    independently, and text is never truncated. Other columns pass through unless they share a name
    with an output column.
    """
    metric_names = [
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("n_lines", "dup_line_chars"),
        *(f"top_{n}gram_chars" for n in limits.top_ngram_chars),
        *(f"dup_{n}gram_chars" for n in limits.duplicate_ngram_chars),
    ]
    schema = ", ".join(f"{name} long" for name in metric_names)
    with_metrics = with_computed_columns(
        docs, schema, partial(_compute_metrics, limits), text=text_bytes(text_col)
    )
    violations = _threshold_violations(limits)
    reason = first_matching_label(violations)
    base_failed = violations["too_short"] | violations["repeated_words"]
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": reason.isNull(), "reason": reason}
    )


def drop_repetitive(
    docs: DataFrame,
    text_col: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, unchanged even if column names collide."""
    row_col = unique_column_name(docs, "_row")
    evaluated = evaluate_repetition(
        docs.withColumn(row_col, struct("*")), text_col, limits
    )
    return evaluated.where("kept").select(f"{row_col}.*")


def _threshold_violations(limits: QualityThresholds) -> dict[str, Column]:
    n_words = col("n_words")
    word_chars = col("word_chars")
    max_fractions = {
        "dup_line_chars": limits.duplicate_line_chars,
        **{f"top_{n}gram_chars": limit for n, limit in limits.top_ngram_chars.items()},
        **{
            f"dup_{n}gram_chars": limit
            for n, limit in limits.duplicate_ngram_chars.items()
        },
    }
    return {
        "too_short": n_words < limits.least_words,
        "repeated_words": 100 * col("n_repeat_words")
        > limits.repeat_word_percent * n_words,
        **{
            name: try_divide(name, word_chars) > limit
            for name, limit in max_fractions.items()
        },
    }


class _Words:
    """The words in a block of texts, with the start offset, row index, length and hash of each."""

    def __init__(self, texts: Texts) -> None:
        data = texts.data
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = texts.offsets[texts.offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]

        word_bytes = data[in_word]
        words = Texts(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        continuations = words.owners(np.flatnonzero(word_bytes & 0xC0 == 0x80))
        self.starts = np.flatnonzero(is_word_start)
        self.owners = texts.owners(self.starts)
        self.chars = np.diff(words.offsets) - np.bincount(
            continuations, minlength=len(words)
        )
        self.chars_before = lengths_to_offsets(self.chars)
        self.hashes = mix64(words.to_arrow().dictionary_encode().indices.to_numpy())

    def repeated_ngrams(
        self, max_n: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n, start word indices, hashes) for n-grams repeated within a text, from n = 2.

        An n-gram can repeat only if its first n - 1 words do, so each iteration extends only the
        rolling hashes that were repeated in the previous one.
        """
        starts = np.arange(len(self.hashes))
        text_ends = np.searchsorted(self.owners, self.owners, side="right")
        hashes = extend_rolling_hashes(mix64(~self.owners), self.hashes)
        for n in range(2, max_n + 1):
            in_bounds = starts + n <= text_ends[starts]
            starts = starts[in_bounds]
            hashes = extend_rolling_hashes(
                hashes[in_bounds], self.hashes[starts + n - 1]
            )
            repeated = is_repeated(hashes)
            starts = starts[repeated]
            hashes = hashes[repeated]
            yield n, starts, hashes


def _compute_metrics(limits: QualityThresholds, block: pa.RecordBatch) -> Columns:
    texts = Texts.of(block["text"])
    words = _Words(texts)
    sum_by_row = partial(np.bincount, minlength=len(texts))
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    metrics = {
        "n_words": sum_by_row(words.owners),
        "word_chars": sum_by_row(words.owners, words.chars),
        "n_symbols": sum_by_row(
            texts.owners(np.flatnonzero(is_symbol.take(texts.data)))
        ),
        **_compute_line_metrics(texts, words),
    }

    max_n = max([_BASE_WINDOW, *limits.top_ngram_chars, *limits.duplicate_ngram_chars])
    for n, starts, hashes in words.repeated_ngrams(max_n):
        row_indices = words.owners[starts]
        _, first_indices, ngram_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        if n == _BASE_WINDOW:
            metrics["n_repeat_words"] = sum_by_row(
                row_indices, _ngram_ends(starts, n) - starts
            )
        if n in limits.duplicate_ngram_chars:
            dup_starts = np.delete(starts, first_indices)
            dup_chars = (
                words.chars_before[_ngram_ends(dup_starts, n)]
                - words.chars_before[dup_starts]
            )
            metrics[f"dup_{n}gram_chars"] = sum_by_row(
                words.owners[dup_starts], dup_chars
            )
        if n in limits.top_ngram_chars:
            chars = np.bincount(
                ngram_ids, words.chars_before[starts + n] - words.chars_before[starts]
            )
            max_chars = metrics[f"top_{n}gram_chars"] = np.zeros(len(texts))
            np.maximum.at(max_chars, row_indices, chars[ngram_ids])
    return metrics


def _ngram_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return each n-gram's end index, clipped to the next start so overlaps are counted once."""
    stops = starts + n
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return stops


def _compute_line_metrics(texts: Texts, words: _Words) -> dict[str, np.ndarray]:
    lines_by_row = pc.split_pattern(texts.to_arrow(), "\n")
    lines = lines_by_row.flatten()
    row_indices = lines_by_row.value_parent_indices().to_numpy()
    newlines_before = np.arange(len(lines)) - row_indices
    starts = Texts.of(lines).offsets[:-1] + newlines_before
    first_words = np.searchsorted(words.starts, np.append(starts, len(texts.data)))
    has_word = np.diff(first_words) > 0

    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(row_indices << 32 | line_ids, return_index=True)[1]] = False
    sum_by_row = partial(np.bincount, minlength=len(texts))
    return {
        "n_lines": sum_by_row(row_indices[has_word]),
        "n_dup_lines": sum_by_row(row_indices[is_duplicate]),
        "dup_line_chars": sum_by_row(
            row_indices[is_duplicate],
            np.diff(words.chars_before[first_words])[is_duplicate],
        ),
    }
