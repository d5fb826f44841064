import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm import __main__ as command_line
from patronage.sources import scratch
from patronage.sources.storage import read_published
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
)

BENCHMARK_ITEM = generate_text(900, 30)

# The password and the low-quality text are synthetic test data.
PIPELINE_DOCS = [
    (1, generate_text(1, 200)),
    (2, "buy now " * 50),
    (3, generate_text(1, 200)),
    (4, generate_text(1, 200).replace("the", "The") + " again"),
    (5, f"{generate_text(5, 80)} {BENCHMARK_ITEM}"),
    (6, f"{generate_text(6, 50)} password = not-a-real-one\n{generate_text(7, 20)}"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, rows):
    null_string = F.lit(None).cast("string")
    return make_documents_df(spark, rows).withColumns(
        {"lang": null_string, "source": null_string, "n_chars": F.length("text")}
    )


def test_stages_produce_expected_output_and_run_chains_them(spark, data_dir):
    docs_df = input_df = table(spark, PIPELINE_DOCS)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[1, 3, 4, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == list(zip(expected_ids))

    expected_docs = [
        PIPELINE_DOCS[0],
        (6, PIPELINE_DOCS[5][1].replace("not-a-real-one", "[REDACTED]")),
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_docs
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(corpus_pipeline.pack(spark, docs_df, data_dir))


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([6, 10, 14, 14, None])))
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, number, n_rows):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = table(spark, EDGE_CASE_DOCS)
    result_df = stage(spark, docs_df, data_dir)
    if n_rows is None:
        assert collect_sorted_rows(
            result_df.filter("piece = 0"), "doc_id"
        ) == collect_sorted_rows(docs_df, "doc_id")
    else:
        output_rows = collect_sorted_rows(result_df)
        assert len(output_rows) == n_rows and set(output_rows) <= set(
            collect_sorted_rows(docs_df)
        )
    empty_result_df = stage(spark, table(spark, []), data_dir)
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()


def test_cli_cleans_up_scratch_tables(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "patronage.sources.scratch.shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    command_line.main(
        ["deduplicated-lines", "--data", small_dir, "--output", str(tmp_path / "out")]
    )
    assert (
        not list((tmp_path / "shared").iterdir())
        and read_published(spark, str(tmp_path / "out")).count()
    )


def test_cli_publishes_result(spark, small_dir, tmp_path):
    command_line.main(["token-index", "--data", small_dir, "--output", str(tmp_path)])
    assert (
        read_published(spark, str(tmp_path)).count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
