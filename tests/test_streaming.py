"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import shutil
from pathlib import Path

import pytest

from inningscast import Rules
from inningscast.models.features import FeatureSpace
from inningscast.models.linear import LinearModel, fit_linear
from inningscast.operators.joins import materialize_with_size
from inningscast.queries import streams
from inningscast.queries.inputs import Inputs
from inningscast.schemas import CSV_HEADER
from inningscast.session import override_settings
from inningscast.sources.commits import CommitStore
from inningscast.sources.tables import Tables
from inningscast.streaming.exports import ExportLoader
from inningscast.streaming.feed import LiveForecaster
from inningscast.streaming.refresh import ModelRefresher
from inningscast.streaming.runtime import PARTITIONS_SETTING
from inningscast.streaming.upserts import UpsertTable, live_commits
from tests.support import assert_same_rows, executed_plan, make_df

STREAMED_TABLES = {
    "stream_score_requests": ["forecast_requests"],
    "stream_score_messages": ["request_messages"],
    "stream_ball_upsert": ["ball_events"],
    "stream_live_scoreboard": ["ball_events"],
    "stream_live_forecast": ["ball_events"],
    "stream_backtest_daily": ["forecast_requests", "innings_results"],
    "stream_model_refresh": ["deliveries"],
}


def simulate_crash_before_commit(output_dir, outputs_finished):
    """Remove commit markers to mimic a crash in the last batch, before or after writing outputs."""
    last_commit = max(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    if not outputs_finished:
        patterns = (
            f"*/commit={last_commit.name}_*/_SUCCESS",
            f"*/_spark_metadata/*{last_commit.name}*",
        )
        for marker in [
            path for pattern in patterns for path in output_dir.glob(pattern)
        ]:
            marker.unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_batch_boundaries_and_crashes(
    spark, awkward_dir, tmp_path, name
):
    query = getattr(streams, name)
    source_dir = Path(awkward_dir)
    input_dir = tmp_path / "tables"
    output_dir = tmp_path / "job"
    streamed_tables = [f"{table}.parquet" for table in STREAMED_TABLES[name]]
    shutil.copytree(
        source_dir, input_dir, ignore=shutil.ignore_patterns(*streamed_tables)
    )

    for part in range(3):
        for table in streamed_tables:
            (input_dir / table).mkdir(exist_ok=True)
            shutil.copy(source_dir / table / f"part-{part}.parquet", input_dir / table)
        result_df = query(spark, str(input_dir), str(output_dir))
        if part < 2:
            simulate_crash_before_commit(output_dir, outputs_finished=bool(part))

    assert_same_rows(result_df, query(spark, awkward_dir).collect())


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_empty_before_input_arrives(spark, awkward_dir, tmp_path, name):
    streamed_tables = [f"{table}.parquet" for table in STREAMED_TABLES[name]]
    shutil.copytree(
        awkward_dir,
        tmp_path / "tables",
        ignore=shutil.ignore_patterns(*streamed_tables),
    )
    for table in streamed_tables:
        (tmp_path / "tables" / table).mkdir()
    assert getattr(streams, name)(spark, str(tmp_path / "tables")).isEmpty()


def test_exports_are_loaded_exactly_once(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    output_dir = tmp_path / "job"
    csv_dir.mkdir()
    loader = ExportLoader(spark, str(output_dir))
    for index, match_date in enumerate(["2016-4-9", "2017-4-9", "2017-2-30"]):
        # Synthetic records: one in scope, one in the warm-up overs, and one truncated.
        lines = [
            f"1,{match_date},Oval,A,B,Batter,Bowler,50,1,{overs},40,1,20,10,160"
            for overs in (6, 2)
        ]
        path = csv_dir / f"export-{index}.csv"
        path.write_text("\n".join([",".join(CSV_HEADER), *lines, "1,20"]))
        if index == 1:
            os.utime(path, (0, 0))
        loader.start(str(csv_dir), Rules(("A", "B"))).awaitTermination()
        if index < 2:
            simulate_crash_before_commit(output_dir, outputs_finished=bool(index))

    (csv_dir / "export-3.csv").write_text(",".join(CSV_HEADER))
    loader.start(str(csv_dir), Rules(("A", "B"))).awaitTermination()

    deliveries = loader.deliveries()
    accepted_df = deliveries.accepted.select("file_id", "line_no", "season")
    assert_same_rows(accepted_df, [(0, 2, 2016), (1, 2, 2017)])
    quarantine_counts_df = deliveries.quarantined.groupBy("status").count()
    assert_same_rows(quarantine_counts_df, [("bad_shape", 3), ("bad_date", 1)])
    assert list(output_dir.glob("deliveries/*/outcome=accepted/season=2017"))


def test_live_forecaster_applies_corrections(spark, tmp_path):
    rules = Rules(("A",))
    space = FeatureSpace(rules.teams)
    double_runs_model = LinearModel(
        space, (0.0, *(2.0 * (name == "runs") for name in space.names))
    )
    fixtures_df = make_df(
        spark, "fixtures", [{"mid": 1, "bat_team": "A", "bowl_team": "A"}]
    )
    job = LiveForecaster(spark, str(tmp_path / "job"), interval="100 milliseconds")
    (tmp_path / "ball_events.parquet").mkdir()
    events_df = Tables(spark, str(tmp_path)).stream("ball_events")
    query = job.start(events_df, lambda: fixtures_df, double_runs_model, rules)

    def append_event_and_get_scores(**event):
        new_event_df = make_df(spark, "ball_events", [{"mid": 1, "seq": 1} | event])
        new_event_df.write.parquet(str(tmp_path / "ball_events.parquet"), mode="append")
        query.processAllAvailable()
        return [row.score for row in job.forecasts().collect()]

    try:
        assert append_event_and_get_scores(event_id=5, overs=5.1, ball_runs=4) == [8]
        assert append_event_and_get_scores(event_id=2, overs=5.1, ball_runs=6) == [8]
        assert append_event_and_get_scores(event_id=7, overs=0.1, ball_runs=4) == []
    finally:
        query.stop()


def test_late_or_changed_fixture_updates_forecast_without_new_events(spark, tmp_path):
    rules = Rules(("A", "B"))
    space = FeatureSpace(rules.teams)
    model = LinearModel(
        space, (100.0, *(9.0 * (name == "bat_team_B") for name in space.names))
    )
    job = LiveForecaster(spark, str(tmp_path / "job"))
    feed_dir = tmp_path / "ball_events.parquet"

    def run_forecaster(batting_teams, new_match_id=None):
        if new_match_id:
            event = {
                "event_id": new_match_id,
                "mid": new_match_id,
                "seq": 1,
                "overs": 6.0,
            }
            make_df(spark, "ball_events", [event]).write.parquet(
                str(feed_dir), mode="append"
            )
        fixtures = [
            {"mid": mid, "bat_team": team, "bowl_team": "A"}
            for mid, team in batting_teams.items()
        ]
        events_df = Tables(spark, str(tmp_path)).stream("ball_events")
        job.start(
            events_df, lambda: make_df(spark, "fixtures", fixtures), model, rules
        ).awaitTermination()
        return {row.mid: row.score for row in job.forecasts().collect()}

    assert run_forecaster({}, new_match_id=1) == {}
    assert run_forecaster({1: "A"}) == {1: 100}
    assert run_forecaster({1: "B", 2: "A"}, new_match_id=2) == {1: 109, 2: 100}
    assert run_forecaster({2: "A"}) == {2: 100}


@pytest.mark.parametrize(
    "name", ["stream_score_requests", "stream_score_messages", "stream_backtest_daily"]
)
def test_uses_single_state_store_with_configured_partition_count(
    spark, awkward_dir, tmp_path, name
):
    with override_settings(spark, {PARTITIONS_SETTING: 3}):
        getattr(streams, name)(spark, awkward_dir, str(tmp_path))
    [state_store_dir] = (tmp_path / "checkpoint" / "state").iterdir()
    assert sorted(path.name for path in state_store_dir.glob("[0-9]*")) == [
        "0",
        "1",
        "2",
    ]


def test_refreshed_model_matches_batch_fit(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    job = ModelRefresher(spark, str(tmp_path))
    job.start(inputs.stream("deliveries"), inputs.rules).awaitTermination()
    expected = fit_linear(inputs.usable, inputs.space).coefficients
    assert job.model(inputs.rules).coefficients == pytest.approx(expected)


def test_live_commit_count_grows_logarithmically():
    assert list(map(live_commits, (-1, 0, 2, 7, 8))) == [
        [],
        [0],
        [2, 1, 0],
        [7],
        [8, 7],
    ]
    assert live_commits(64 + 2 * 8 + 1) == [81, 80, 79, 71, 63]
    assert len(live_commits(8**6 - 2)) == 6 * 7


def test_latest_commit_ignores_incomplete_writes(spark, tmp_path):
    store = CommitStore(spark, str(tmp_path / "table"))
    assert (store.latest(), store.next_number()) == (None, 0)
    for name in ("commit=0_ff", "commit=10_ff", "commit=11_ff", "commit=notes"):
        (tmp_path / "table" / name).mkdir(parents=True)
    assert (store.latest(), store.next_number()) == (None, 0)
    for commit_id in (0, 9, 10):
        assert store.write(
            commit_id, spark.range(commit_id, commit_id + 1, numPartitions=1)
        )
        assert (store.latest(), store.next_number()) == (commit_id, commit_id + 1)
    assert_same_rows(store.read_latest("id bigint"), [(10,)])


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(
        CommitStore(spark, str(tmp_path)), "key bigint, value int", ["key"]
    )
    expected = {}
    for batch_id in range(18):
        changes = {batch_id % 5: batch_id, 100 + batch_id: None}
        table.upsert(
            spark.createDataFrame(list(changes.items()), table.schema), batch_id
        )
        expected |= changes
    assert len(table.superseded()) == 18 - len([7, 15, 16, 17])
    for path in table.superseded():
        shutil.rmtree(path.removeprefix("file:"))
    assert_same_rows(table.read(), expected.items())


@pytest.mark.parametrize("step", [400_000, 7000])
def test_lookup_pushes_down_key_range_filters(spark, tmp_path, step):
    table = UpsertTable(CommitStore(spark, str(tmp_path)), "id bigint", ["id"])
    table.upsert(spark.range(0, 10**6, 1000), 0)
    matched_df = table.lookup(
        materialize_with_size(spark.range(5000, 900_000, step)), 0
    )
    assert_same_rows(matched_df, [(key,) for key in range(5000, 900_000, step)])
    assert "GreaterThanOrEqual(id," in executed_plan(matched_df)
