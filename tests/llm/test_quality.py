from collections import Counter

from rollbook.llm.quality import QualityThresholds, drop_repetitive, evaluate_repetition
from rollbook.llm.queries import repetition_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    load_sample_documents,
    generate_text,
)
from tests.support import get_physical_plan, read_table_rows, collect_tuples


def reference_quality_metrics(text):
    raw = (text or "").encode()
    words = [word.decode() for word in raw.split()]
    lines = [line for line in raw.split(b"\n") if line.split()]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word.decode()) for line in duplicate_lines for word in line.split()
        ),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        covered_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(n)
        }
        if n == 3:
            metrics["n_repeat_words"] = len(covered_positions)
        if n <= 4:
            char_counts = (
                count * len("".join(ngram))
                for ngram, count in counts.items()
                if count > 1
            )
            metrics[f"top_{n}gram_chars"] = max(char_counts, default=0)
        else:
            first_positions = {
                ngram: pos for pos, ngram in reversed(list(enumerate(ngrams)))
            }
            duplicate_positions = {
                pos + i
                for pos, ngram in enumerate(ngrams)
                if first_positions[ngram] < pos
                for i in range(n)
            }
            metrics[f"dup_{n}gram_chars"] = sum(
                len(words[pos]) for pos in duplicate_positions
            )
    return metrics


def test_metrics_match_reference(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            generate_text(80, seed, vocabulary=3).replace(" ", "\n", 30)
            for seed in range(20)
        ),
        generate_text(60_000, 1, vocabulary=40),
        *(text for _, text in load_sample_documents(small_dir)),
    ]
    result_rows = evaluate_repetition(
        create_df(spark, list(enumerate(texts)))
    ).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        expected = reference_quality_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_reports_rejection_reason_for_each_threshold(spark):
    passage = generate_text(15, 9)
    expected_reasons = {
        None: "too_short",
        generate_text(49, 1): "too_short",
        generate_text(50, 1): None,
        f"{passage} {passage} {generate_text(29, 2)}": "repeated_words",
        f"{passage} {passage} {generate_text(30, 2)}": "dup_5gram_chars",
        f"{passage} {passage} {generate_text(400, 2)}": None,
        f"{generate_text(8, 3)}\n{generate_text(80, 4)}\n{generate_text(8, 3)}": None,
        generate_text(60, 3) + f"\n{'=' * 70}" * 3: "dup_line_chars",
        " ".join(
            f"buy cheapest {generate_text(3, seed)}" for seed in range(20)
        ): "top_2gram_chars",
    }
    result_df = evaluate_repetition(create_df(spark, list(enumerate(expected_reasons))))
    assert dict(collect_tuples(result_df, "text", "reason")) == expected_reasons
    assert all(
        is_kept == (reason is None)
        for is_kept, reason in collect_tuples(result_df, "kept", "reason")
    )


def test_colliding_columns_are_overwritten_by_evaluation_and_preserved_by_filtering(
    spark,
):
    rows = [(None, "a b c", "mine", 7)] * 2 + [(2, "a", "mine", 7)]
    docs_df = create_df(
        spark, rows, "doc_id long, `my.text` string, kept string, _row int"
    )
    thresholds = QualityThresholds(least_words=2)
    assert collect_tuples(drop_repetitive(docs_df, "my.text", thresholds)) == rows[:2]
    result_df = evaluate_repetition(docs_df, "my.text", thresholds)
    assert sorted(collect_tuples(result_df, "kept", "_row")) == [
        (False, 7),
        (True, 7),
        (True, 7),
    ]


def test_query_retains_documents_labelled_high_quality(spark, medium_dir):
    result_df = repetition_verdicts(spark, medium_dir)
    assert result_df.columns[5:8] == ["n_repeat_words", "base_failed", "kept"]
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(medium_dir, "labels") if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in result_df.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) > 0.99 * len(kept_flags)


def test_empty_table(spark):
    assert evaluate_repetition(create_df(spark, [])).collect() == []


def test_computes_metrics_once_without_shuffle(spark, small_dir):
    plan = get_physical_plan(
        drop_repetitive(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan
