"""Tests for batch job outputs, input validation and the CLI."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from inningscast import Rules
from inningscast.cli import main
from inningscast.operators.columns import MissingColumnsError
from inningscast.plans.preparation import (
    build_deliveries,
    clean_archive,
    write_model_table,
)
from inningscast.queries.catalog import all_queries
from inningscast.rules import COUNT_COLUMNS
from inningscast.sources.csv_files import restore_files
from inningscast.sources.sinks import read_accepted
from inningscast.sources.tables import Tables
from inningscast.workspace import (
    CHECKPOINT_SETTING,
    LOCAL_DIR_ENV_VAR,
    new_temp_path,
    get_shared_dir,
)
from tests.support import assert_same_rows, make_df

RULES = Rules(("B", "A"))
BALL = {
    "match_date": "2016-4-9",
    "bat_team": "A",
    "bowl_team": "B",
    "overs": 6.2,
    "total": 150,
}


def deliveries(spark, *overrides):
    base_row = BALL | dict.fromkeys(COUNT_COLUMNS, 1)
    rows = [
        base_row | {"row_id": row_id} | override
        for row_id, override in enumerate(overrides)
    ]
    return make_df(spark, "deliveries", rows)


def test_cleaning_quarantines_in_scope_rows_with_invalid_dates(spark, tmp_path):
    bad_date = {"match_date": "2017-02-30"}
    overrides = {}, bad_date, {"match_date": None}, bad_date | {"overs": 1.0}
    cleaned = clean_archive(deliveries(spark, *overrides), RULES, str(tmp_path / "out"))
    assert_same_rows(cleaned.accepted.select("row_id"), [(0,)])
    quarantined_df = cleaned.quarantined.select("row_id", "date_text")
    assert_same_rows(quarantined_df, [(1, "2017-02-30"), (2, None)])


@pytest.mark.parametrize("text", ["18/04/2008", None])
def test_strict_cleaning_raises_only_for_in_scope_invalid_dates(spark, tmp_path, text):
    bad_date = {"match_date": text}
    out_of_scope_df = deliveries(
        spark, {}, bad_date | {"overs": 1.0}, bad_date | {"bat_team": "C"}
    )
    cleaned = clean_archive(out_of_scope_df, RULES, str(tmp_path / "a"), strict=True)
    assert cleaned.accepted.count() == 1
    with pytest.raises(SparkRuntimeException, match="Unusable match date"):
        clean_archive(
            deliveries(spark, {}, bad_date), RULES, str(tmp_path / "b"), strict=True
        )


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (clean_archive, "venue"),
        (clean_archive, "total"),
        (write_model_table, "runs_last_5"),
    ],
)
def test_jobs_report_missing_column_by_name(spark, tmp_path, job, absent):
    with pytest.raises(MissingColumnsError, match=absent):
        job(deliveries(spark, {}).drop(absent), RULES, str(tmp_path / "out"))


def test_existing_output_is_not_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        clean_archive(deliveries(spark, {}), RULES, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_model_table_is_written_with_feature_names_and_shapes(spark, tmp_path):
    write_model_table(
        deliveries(spark, {}, {}, {"match_date": "2017-1-1"}), RULES, str(tmp_path)
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_same_rows(read_output("shapes"), [("train", 2, 9), ("test", 1, 9)])
    names = [
        row.feature for row in read_output("feature_names").orderBy("slot").collect()
    ]
    assert names[:5] == [
        "bat_team_A",
        "bat_team_B",
        "bowl_team_A",
        "bowl_team_B",
        "overs",
    ]
    [test_row] = read_output("sets/side=test").collect()
    assert (test_row.row_id, test_row.features, test_row.total) == (
        2,
        [1, 0, 0, 1, 6.2, 1, 1, 1, 1],
        150,
    )


def test_balls_without_matching_fixture_are_quarantined(spark, tmp_path):
    events_df = make_df(
        spark, "ball_events", [{"event_id": n, "mid": n, "seq": 1} for n in (1, 2)]
    )
    result = build_deliveries(
        events_df, make_df(spark, "fixtures", [{"mid": 1}]), str(tmp_path / "out")
    )
    assert [[row.mid for row in df.collect()] for df in result] == [[1], [2]]


def test_cluster_session_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(session)
    session.conf[CHECKPOINT_SETTING] = "hdfs:///shared/"
    assert new_temp_path(session, "models").startswith("hdfs:///shared/models-")


def test_env_var_overrides_shared_dir_only_in_local_mode(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=context
    )
    monkeypatch.delenv(LOCAL_DIR_ENV_VAR, raising=False)
    assert get_shared_dir(session) == "file:/tables/work"
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, "/scratch")
    assert get_shared_dir(session) == "/scratch"
    context.master = "local-cluster[2,1,1024]"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(session)


def test_cli_runs_end_to_end_from_csv_to_forecasts(spark, tiny_dir, tmp_path, capsys):
    restore_files(Tables(spark, tiny_dir).read("delivery_lines"), f"{tmp_path}/csv")
    (tmp_path / "asked.csv").write_text("request_id,overs,runs\n1,9.2,79\n01,NA,50\n")
    register_arg = f"--register {tiny_dir}/teams.parquet"
    for command in (
        f"ingest --csv {tmp_path}/csv --output {tmp_path}/raw",
        f"clean --deliveries {tmp_path}/raw {register_arg} --output {tmp_path}/clean",
        f"train --deliveries {tmp_path}/clean {register_arg} --output {tmp_path}",
        f"score --models {tmp_path}/models --requests {tmp_path}/asked.csv --output {tmp_path}/out",
    ):
        main(command.split())
    forecasts_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        forecasts_df.select("request_id", "valid"), [("1", True), ("01", False)]
    )
    assert forecasts_df.filter("valid").first().band in capsys.readouterr().out


def test_read_accepted_excludes_quarantined_rows(spark, tmp_path):
    clean_archive(
        deliveries(spark, {}, {"match_date": None}), RULES, str(tmp_path / "out")
    )
    assert [
        row.row_id for row in read_accepted(spark, str(tmp_path / "out")).collect()
    ] == [0]


def test_cli_runs_query_by_name(spark, tiny_dir, tmp_path):
    main(
        ["query", "stage_audit", "--data", tiny_dir, "--save", str(tmp_path / "audit")]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 9


def test_cli_accepts_output_option_only_for_queries_that_write(
    spark, tiny_dir, tmp_path
):
    options = ["--data", tiny_dir, "--output", str(tmp_path)]
    main(["query", "stream_ball_upsert", *options])
    assert (tmp_path / "checkpoint").is_dir()
    with pytest.raises(SystemExit, match="takes no --output"):
        main(["query", "stage_audit", *options])


def test_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
