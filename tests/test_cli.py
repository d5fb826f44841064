import shutil

import pytest

from patronage import cli
from patronage.sources.schemas import EXPORT_HEADER
from patronage.sources.storage import read_published
from tests.samples import VALID_LINE, make_line_with_field

LOG = "--purchases {data}/purchases.parquet"
TRAIN = "--train {data}/train_customers.parquet"
FAST_TRAINING_ARGS = "--max-neighbours 3 --max-depth 2"

# Job name -> (CLI options, expected output table, expected result column).
BATCH_JOBS = {
    "ingest": ("--lines {data}/export_lines.parquet", "quarantine", "line_id"),
    "load-archive": ("--files {inbox}", "", "row_no"),
    "clean": (LOG, "", "is_weekend"),
    "features": (LOG, "", "cltv"),
    "value-history": (LOG, "", "month"),
    "backtest": (f"{LOG} --test-months 6", "customers", "lift"),
    "cohorts": (LOG, "", "retention"),
    "profile-purchases": (LOG, "headline", "n_rows"),
    "profile-customers": (f"{LOG} --binned-densities", "density_curves", "corr"),
    "compare": (
        f"{TRAIN} --test {{data}}/test_customers.parquet {FAST_TRAINING_ARGS}",
        "predictions",
        "f1",
    ),
    "holdout": (f"{LOG} {FAST_TRAINING_ARGS}", "tree_nodes", "lasso_score"),
    "cross-validate": (f"{LOG} {FAST_TRAINING_ARGS} --folds 2", "mean_scores", "fold"),
    "evaluate": ("--model-outputs {data}/model_outputs.parquet", "mean_roc", "mean_f1"),
    "differences": ("--model-outputs {data}/model_outputs.parquet", "", "std_error"),
    "calibrate": (
        "--model-outputs {data}/model_outputs.parquet --bins 5",
        "",
        "calibration_error",
    ),
    "importance": (
        f"{TRAIN} --test {{data}}/test_customers.parquet",
        "",
        "loss_increase",
    ),
    "score": (f"{TRAIN} {LOG}", "scores", "probability"),
    "drift": (f"{TRAIN} {LOG}", "", "distance"),
    "merge-feed": (
        f"{LOG} --feed {{data}}/purchase_feed.parquet",
        "purchases/changes",
        "origin",
    ),
    "refresh-values": (
        f"{LOG} --feed {{data}}/purchase_feed.parquet",
        "values",
        "cltv",
    ),
}

# Job name -> (input table, extra CLI options, expected output table).
STREAMING_JOBS = {
    "stream-exports": ("export_lines", "", "load_counts"),
    "stream-sales": ("purchases", "", "months"),
    "stream-customers": ("purchases", "", "customers/changes"),
    "stream-feed": ("purchase_feed", "", "messages"),
    "stream-scores": ("test_customers", TRAIN, "predictions"),
}


@pytest.fixture
def run(spark):
    def run_job(command):
        args = cli.parse(command.split())
        return args.job(spark, args)

    return run_job


def test_features_job_reads_ingest_output_and_raw_csv(run, tmp_path):
    lines = [
        ",".join(EXPORT_HEADER),
        VALID_LINE,
        make_line_with_field(2, "books"),
        make_line_with_field(0, "2"),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    assert (
        run(f"ingest --files {tmp_path}/export.csv --output {tmp_path}/loaded").count()
        == 3
    )

    options = f"--age-cuts 20 40 --categories --payment-methods cash --output {tmp_path}/features"
    for source in (f"{tmp_path}/loaded/purchases", f"{tmp_path}/export.csv --csv"):
        features = run(f"features --purchases {source} {options}").orderBy(
            "customer_id"
        )
        assert features.columns[-5:] == [
            "age_20_40",
            "category_books",
            "category_toys",
            "payment_cash",
            "cltv",
        ]
        assert [row[-5:-1] for row in features.collect()] == [
            (1, 0.5, 0.5, 0),
            (1, 0, 1, 0),
        ]


def test_streaming_job_processes_available_data_and_stops(run, small_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_dir}/purchases.parquet", tmp_path / "inbox")
    assert (
        run(f"stream-sales --source {tmp_path}/inbox --output {tmp_path}/sales")
        .filter("NOT complete")
        .count()
        == 1
    )


def test_all_jobs_are_covered():
    assert {*BATCH_JOBS, *STREAMING_JOBS} == {
        job.__name__.replace("_", "-") for job in cli.JOBS
    }


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_writes_table_and_returns_rows(spark, run, small_dir, tmp_path, job):
    options, table, column = BATCH_JOBS[job]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "export.csv").write_text(
        f"{','.join(EXPORT_HEADER)}\n{VALID_LINE}"
    )
    result = run(
        f"{job} {options.format(data=small_dir, inbox=tmp_path / 'inbox')} --output {tmp_path}/out"
    )
    assert not result.dropna(subset=column).isEmpty()
    assert not read_published(spark, f"{tmp_path}/out/{table}").isEmpty()


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streaming_job_handles_empty_source_then_processes_new_files(
    spark, run, small_dir, tmp_path, job
):
    source, options, table = STREAMING_JOBS[job]
    (tmp_path / "inbox").mkdir()
    command = f"{job} {options.format(data=small_dir)} --source {tmp_path}/inbox --output {tmp_path}/out"
    before = run(command)
    assert not any(map(any, before.collect()))

    shutil.copy(f"{small_dir}/{source}.parquet", tmp_path / "inbox")
    after = run(command)
    assert after.dtypes == before.dtypes and any(map(any, after.collect()))
    assert not read_published(spark, f"{tmp_path}/out/{table}").isEmpty()


def test_tuning_options_are_passed_to_job(run, small_dir, monkeypatch):
    monkeypatch.setattr(cli.experiments, "holdout_study", lambda *args: args)
    call_args = run(
        f"holdout --purchases {small_dir}/purchases.parquet --output out --seed 7 --no-exact-neighbours"
    )
    assert call_args[1:4] == (
        "out",
        cli.Settings(lasso_folds=5, extra_depth=0, seed=7, exact_neighbours=False),
        0.2,
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.parse([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out
