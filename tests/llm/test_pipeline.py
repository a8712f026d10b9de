import pytest

import corpus_pipeline
from rollbook.llm.frames import materialize_and_clean_shuffle
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    generate_text,
)
from tests.support import collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_content_and_preserves_clean_documents(spark):
    line = generate_text(70, 1)
    passage = generate_text(60, 2)
    duplicate_text = generate_text(900, 3)
    texts = {
        1: f"{generate_text(80, 4)}\n{line}",
        2: f"{replace_random_words(line, 1, 0)}\n{generate_text(80, 5)}",
        3: duplicate_text,
        4: duplicate_text,
        5: duplicate_text.upper(),
        6: f"{generate_text(300, 6)} {passage}",
        7: f"{passage}|{generate_text(300, 7)}",
        8: "the same words again " * 40,
        None: generate_text(3000, 8),
        **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = create_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS kept", "0 AS cluster"
    )
    input_dtypes, stage_dfs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_dfs.append(
            docs_df := materialize_and_clean_shuffle(stage(spark, docs_df, ""))
        )

    ids = [
        sorted(n or 0 for (n,) in collect_tuples(stage_df, "doc_id"))
        for stage_df in stage_dfs
    ]
    assert ids[0] == [0, 1, 1, 2, 3, 4, 5, 6, 7]
    assert ids[1] == [0, 1, 1, 2, 3, 5, 6, 7]
    assert ids[2] == ids[3] == sorted(set(ids[4])) == [0, 1, 2, 3, 6, 7]
    expected_texts = {
        **{n: texts[n] for n in (None, 1, 3, 6)},
        2: generate_text(80, 5),
        7: f"|{generate_text(300, 7)}",
    }
    assert set(collect_tuples(stage_dfs[3], "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [0, 3, 3]),
        ("line_dedup", [0, 3, 3]),
        ("simhash_dedup", [0, 1, 3]),
        ("suffix_array_dedup", [0, 3, 3]),
        ("best_fit_packing", [0, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    docs = [
        (1, None),
        (2, ""),
        *[(3, generate_text(60, 1))] * 2,
        (None, generate_text(200_000, 2)),
    ]
    docs_df = create_df(
        spark, [(*doc, None, None, None) for doc in docs], DOCUMENTS_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"0 AS {n}" for n in ("n_tokens", "doc", "row", "_computed"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    if name == "best_fit_packing":
        result_df = result_df.where("first_token = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert sorted(n or 0 for (n,) in collect_tuples(result_df, "doc_id")) == ids


def test_empty_table(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
