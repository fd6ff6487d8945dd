import pytest

from tastemill import cli
from tastemill.sources.tables import table_path
from tests.support import assert_rows, data_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert f"usage: tastemill {command}" in capsys.readouterr().out


def test_pipeline_stages_run_separately_via_intermediate_files(run, tmp_path):
    interactions = tmp_path / "interactions.parquet"
    recommendations = tmp_path / "lists"
    run("prepare", table_path(data_dir("sf0.001"), "ratings"), tmp_path)
    run(
        "train",
        interactions,
        tmp_path / "model",
        recommendations,
        "--factors",
        30,
        "--k",
        5,
    )
    output = run(
        "evaluate",
        interactions,
        recommendations,
        tmp_path / "report",
        "--factors",
        30,
        "--k",
        5,
    )
    assert "ndcg_at_5" in output and "|SVD       |30 " in output


def test_saved_query_result_can_be_used_as_stream_source(run, spark, tmp_path):
    run("--save", tmp_path / "inbox", "query", "preview_rows", data_dir("sf0.001"))
    assert "quarantined" in run(
        "stream", "ingest", tmp_path / "job", tmp_path / "inbox"
    )
    assert (
        spark.read.parquet(str(tmp_path / "job" / "{landed,quarantine}" / "*")).count()
        == 10
    )


def test_csv_batches_are_appended_in_arrival_order(run, spark, tmp_path):
    for name, rows in (
        ("first.csv", "m,x,1,5\nm,y,2,5\n"),
        ("second.csv", "m,a,3,5\nm,x,4,6\n"),
    ):
        (tmp_path / name).write_text(f"user_id,parent_asin,rating,timestamp\n{rows}")
        run(
            "--save", tmp_path / "merged", "append", tmp_path / name, tmp_path / "store"
        )
    merged = spark.read.parquet(str(tmp_path / "merged")).select(
        "seq", "parent_asin", "item_idx"
    )
    assert_rows(merged, [(1, "x", 0), (2, "y", 1), (3, "a", 2)])


def test_pipeline_runs_end_to_end_from_append_to_leaderboard(run, spark, tmp_path):
    store, split, registry = (
        tmp_path / name for name in ("store", "split", "register")
    )
    for name in ("ratings", "new_ratings"):
        run("append", table_path(data_dir("sf0.001"), name), store)
    run("split-last", store, split)
    run("train-popularity", split, tmp_path / "popular", "--register", registry)
    run(
        "train",
        split,
        tmp_path / "model",
        tmp_path / "lists",
        "--factors",
        20,
        "--register",
        registry,
    )
    run("--save", tmp_path / "board", "leaderboard", split, registry)
    leaderboard = spark.read.parquet(str(tmp_path / "board"))
    n_users = spark.read.parquet(str(store / "users" / "*")).count()
    expected = [(1, "popularity", n_users), (2, "svd-20", n_users)]
    assert_rows(leaderboard.select("run_id", "run_name", "users_evaluated"), expected)
    assert_rows(leaderboard.select("place"), [(1,), (2,)])
