"""End-to-end tests for the corpus pipeline. The credential and the benchmark item are synthetic test data."""

import corpus_pipeline
from meterbook.llm.frames import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = random_text(500, 20)
CLEAN_ROWS = [
    (
        n,
        random_text(n, 80, "abdeg" if n % 2 else "abdeghiklmnoprstu"),
        f"l{n % 2}",
        f"s{n % 3}",
    )
    for n in range(30)
]
DEFECTIVE_ROWS = [
    (40, None, "l0", "s0"),
    (41, "123 ...", None, None),
    (42, replace_random_words(CLEAN_ROWS[2][1], 1, 0), "l0", "s0"),
    CLEAN_ROWS[4],
    (43, f"{random_text(43, 50)} {BENCHMARK_ITEM}", "l0", "s1"),
    (44, f"{random_text(44, 80)} token=0f1e2d3c4b5a6978", None, None),
]


def write_corpus(spark, data_dir, rows: list) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, [BENCHMARK_ITEM]).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_only_affects_its_target_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_ROWS + DEFECTIVE_ROWS)
    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])
    for docs, remaining_defective_ids in zip(
        outputs[1:], ([4, 42, 43, 44], [43, 44], [44], [44])
    ):
        assert collect_sorted_rows(docs, "doc_id") == sorted(
            (n,) for n in [*range(30), *remaining_defective_ids]
        )
    masked_rows = index_by_id(outputs[4])
    assert masked_rows[44].text.endswith(" token=<SECRET>") and all(
        masked_rows[n].text == CLEAN_ROWS[n][1] for n in range(30)
    )
    assert (
        outputs[4]
        .union(outputs[5].select(outputs[4].columns))
        .where("n_chars <> length(text)")
        .isEmpty()
    )
    sampled_words_by_source = collect_sorted_rows(
        outputs[5].groupBy("source").sum("taken")
    )
    assert sampled_words_by_source == [
        (None, 243),
        ("s0", 1399),
        ("s1", 560),
        ("s2", 280),
    ]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_handles_unlabelled_edge_case_and_long_texts_with_conflicting_mix_columns(
    spark, tmp_path
):
    long_text = random_text(1, 60_000)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, random_text(2, 80)), long_text]
    ).selectExpr("*", "'mine' AS shard", "-1 AS taken")
    data_dir = write_corpus(spark, tmp_path, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    assert collect_sorted_rows(docs, "text") == sorted(
        (text,)
        for text in [
            EDGE_CASE_TEXTS[3],
            *EDGE_CASE_TEXTS[5:],
            random_text(2, 80),
            long_text,
        ]
    )
    assert docs.where(
        "shard <> 'mine' OR taken <> -1 OR shard_ IS NULL OR taken_ < 1"
    ).isEmpty()
