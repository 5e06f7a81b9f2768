"""Tests for loading, profiling and merging CSV exports. The malformed lines are synthetic."""

import gzip
import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from inningscast.functions.csv_text import split_fields, unescape
from inningscast.operators.cleaning import RETAINED_COLUMNS
from inningscast.operators.columns import MissingColumnsError
from inningscast.plans.ingestion import Archive, ingest_csv
from inningscast.queries import exports
from inningscast.schemas import CSV_HEADER, DELIVERY_COLUMNS
from inningscast.session import override_settings
from inningscast.sources.csv_files import (
    LINE_ENDING,
    add_line_numbers,
    read_text,
    restore_files,
    scan_csv,
)
from inningscast.sources.tables import Tables
from inningscast.streaming import upserts
from inningscast.streaming.exports import ExportLoader
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    plans_since,
    read_records,
    write_tables,
)

HEADER = ",".join(CSV_HEADER)


def make_csv_line(mid, runs=50):
    return f"{mid},2016-4-9,Oval,A,B,Batter,Bowler,{runs},1,6.2,40,1,20,10,160"


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(9)
        for chars in itertools.product('a,"', repeat=size)
    ]
    lines_df = spark.createDataFrame([(text,) for text in lines], "line string")
    parsed_df = lines_df.select(
        "line", F.transform(split_fields(F.col("line")), unescape)
    )
    assert dict(parsed_df.collect()) == {
        text: brute_force.parse_csv_fields(text) for text in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    text = '"' + 'a""' * 200_000 + '"' + ',""' * 50_000
    fields = split_fields(F.lit(text))
    assert tuple(
        spark.range(1).select(F.size(fields), F.length(unescape(fields[0]))).first()
    ) == (
        50_001,
        400_000,
    )


def test_ingest_accounts_for_every_line(spark, data_dir):
    expected = [
        tuple(record.values()) for record in brute_force.read_csv_records(data_dir)
    ]
    assert_same_rows(exports.csv_ingest(spark, data_dir), expected)


def test_line_numbers_are_preserved_across_part_files_and_splits(
    spark, awkward_dir, tmp_path
):
    lines_df = Tables(spark, awkward_dir).read("delivery_lines")
    restore_files(lines_df, str(tmp_path / "files"), lines_per_part=400)
    data_line_filter = "line_no != 1 AND line_text != ''"
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": 9001}):
        text_df = read_text(spark, str(tmp_path / "files"), LINE_ENDING)
        assert text_df.filter("split_start > 0").count() > 0
        numbered_df = (
            add_line_numbers(text_df).filter(data_line_filter).select(*lines_df.columns)
        )
        assert_same_rows(numbered_df, lines_df.filter(data_line_filter).collect())
    assert len(list(tmp_path.glob("files/file_id=1/*/part-*"))) > 2


def test_ingest_handles_mixed_line_endings_and_compression(spark, tmp_path):
    input_dir = tmp_path / "drop 9"
    input_dir.mkdir()
    (input_dir / "export-3.csv").write_text(
        f"\ufeff{HEADER}\r\n{make_csv_line(1)}\r\n\r\nbroken\r\n"
    )
    compressed = gzip.compress(f"{HEADER}\n{make_csv_line(2)}".encode())
    (input_dir / "export 2019-04-01.csv.gz").write_bytes(compressed)
    (input_dir / "all matches.csv").write_text(f"{HEADER}\n{make_csv_line(3)}\n")
    (input_dir / "empty-4.csv").write_text("")

    result = ingest_csv(spark, str(input_dir), str(tmp_path / "out"))

    file_id_by_mid = dict(result.accepted.select("mid", "file_id").collect())
    assert (file_id_by_mid[1], file_id_by_mid[2], file_id_by_mid[3] < 0) == (
        3,
        20190401,
        True,
    )
    [rejected_row] = result.quarantined.collect()
    assert rejected_row.file.endswith("export-3.csv")
    assert (rejected_row.line_no, rejected_row.line_text, rejected_row.status) == (
        4,
        "broken",
        "bad_shape",
    )


def test_scan_csv_reads_valid_files_with_inferred_or_explicit_schema(spark, tmp_path):
    path = tmp_path / "balls.csv"
    path.write_text('venue,non-striker,overs\n"The ""Pot"", East",NA,5.1\nOval,7,6\n')
    inferred_df = scan_csv(spark, str(path))
    assert inferred_df.dtypes == [
        ("venue", "string"),
        ("non-striker", "int"),
        ("overs", "double"),
    ]
    assert_same_rows(inferred_df, [('The "Pot", East', None, 5.1), ("Oval", 7, 6.0)])
    explicit_df = scan_csv(spark, str(path), "overs string, `non-striker` bigint")
    assert_same_rows(explicit_df, [("5.1", None), ("6", 7)])
    with pytest.raises(MissingColumnsError):
        scan_csv(spark, str(path), "total int")


def narrowest_type(values):
    for sql_type in ("bigint", "double", "string") if values else ():
        try:
            for value in values:
                brute_force.parse_csv_value(value, sql_type)
        except ValueError:
            continue
        return sql_type
    return None


def test_inferred_types(spark, data_dir):
    expected = []
    for file_id, lines in brute_force.read_csv_files(data_dir).items():
        column_names = brute_force.parse_csv_fields(lines.get(1, "")) or []
        rows = [
            brute_force.parse_csv_fields(text)
            for text in lines.values()
            if text != lines.get(1)
        ]
        rows = [row for row in rows if row and len(row) == len(column_names)]
        for ordinal, name in enumerate(column_names):
            values = [row[ordinal] for row in rows if row[ordinal] not in ("", "NA")]
            counts = len(values), len(rows) - len(values)
            expected.append(
                (file_id, ordinal, name, narrowest_type(set(values)), *counts)
            )
    assert_same_rows(exports.csv_type_inference(spark, data_dir), expected)


def test_streamed_exports_are_cleaned(spark, data_dir):
    teams = brute_force.allowed_teams(data_dir)
    expected = []
    for record in brute_force.read_csv_records(data_dir):
        match_date = brute_force.parse_date(record["match_date"])
        if match_date and brute_force.in_scope(record, teams):
            values = [record[name] for name in RETAINED_COLUMNS[1:]]
            expected.append(
                (
                    record["file_id"],
                    record["line_no"],
                    match_date.year,
                    match_date,
                    *values,
                )
            )
    assert_same_rows(exports.stream_csv_ingest(spark, data_dir), expected)


def test_merge_replaces_entire_innings(spark, data_dir):
    innings = defaultdict(lambda: defaultdict(list))
    for row in read_records(data_dir, "deliveries"):
        innings[row["mid"]][None].append(row)
    for record in brute_force.read_csv_records(data_dir):
        if record["mid"] is not None:
            innings[record["mid"]][record["file_id"]].append(record)
    expected = []
    for mid, rows_by_file in innings.items():
        latest_file_id = max(rows_by_file.keys() - {None}, default=None)
        action = (
            "kept"
            if latest_file_id is None
            else "replaced" if None in rows_by_file else "inserted"
        )
        runs, totals = (
            [row[name] for row in rows_by_file[latest_file_id] if row[name] is not None]
            for name in ("runs", "total")
        )
        aggregates = sum(runs) if runs else None, max(totals, default=None)
        expected.append(
            (
                mid,
                action,
                latest_file_id,
                len(rows_by_file[latest_file_id]),
                *aggregates,
            )
        )
    assert_same_rows(exports.merge_csv_into_archive(spark, data_dir), expected)


def make_small_archive(spark, base_dir):
    rows = [{"mid": 1, "runs": 1}, {"mid": 2, "runs": 2}, {"runs": 3}]
    return Archive(
        str(base_dir / "archive"), make_df(spark, "deliveries", rows), snapshot_every=3
    )


def write_archived_exports(data_dir, lines_by_file):
    """Write input tables with the given lines as archived exports and return the directory path."""
    records = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    teams = [{"team": name, "allowed": True} for name in "AB"]
    return write_tables(data_dir, delivery_lines=records, teams=teams, deliveries=[])


def write_export(path, *lines):
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


@pytest.mark.parametrize("unfinished", ["*", "snapshots"])
def test_interrupted_merge_is_atomic_and_safe_to_retry(spark, tmp_path, unfinished):
    archive = make_small_archive(spark, tmp_path)
    path = write_export(
        tmp_path / "1.csv",
        make_csv_line(2, 20),
        make_csv_line(2, 20),
        make_csv_line(4, 40),
        make_csv_line("NA"),
        "broken",
    )
    original_rows = [(1, 1), (2, 2), (None, 3)]
    merged_rows = [(1, 1), (2, 20), (2, 20), (4, 40), (None, 3)]

    archive.merge_folder(path)
    for marker in tmp_path.glob(f"archive/{unfinished}/*/_SUCCESS"):
        marker.unlink()
    expected_after_interruption = (
        merged_rows if unfinished == "snapshots" else original_rows
    )
    assert_same_rows(
        archive.deliveries().select("mid", "runs"), expected_after_interruption
    )

    for _ in range(2):
        archive.merge_folder(path)
        assert_same_rows(archive.deliveries().select("mid", "runs"), merged_rows)
    assert archive.deliveries().columns == list(DELIVERY_COLUMNS)
    rejected_lines = [(5, "no_mid"), (6, "bad_shape")]
    merge_count = 3 if unfinished == "snapshots" else 2
    assert_same_rows(
        archive.quarantine(merge_count - 1).select("line_no", "status"), rejected_lines
    )
    quarantine_df = archive.quarantine().select("merge_no", "line_no", "status")
    assert_same_rows(
        quarantine_df,
        [
            (merge_no, *line)
            for merge_no in range(merge_count)
            for line in rejected_lines
        ],
    )


def test_bom_in_archived_header_is_handled_consistently_across_queries(spark, tmp_path):
    lines_by_file = {
        1: ["\ufeff" + HEADER, make_csv_line(1)],
        2: [HEADER, make_csv_line(2)],
    }
    input_dir = write_archived_exports(
        tmp_path, lines_by_file | {3: ["\ufeffnote," + HEADER, "x," + make_csv_line(3)]}
    )
    statuses_df = exports.csv_ingest(spark, input_dir).select("file_id", "status")
    assert_same_rows(statuses_df, [(1, "bad_header"), (2, "ok"), (3, "ok")])
    for query in (exports.stream_csv_ingest, exports.merge_csv_into_archive):
        assert_same_rows(query(spark, input_dir).select("file_id"), [(2,), (3,)])


def test_export_stream_resumes_and_compacts_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MERGE_FACTOR", 2)
    for file_count in (0, 1, 2, 2, 3):
        input_dir = write_archived_exports(
            tmp_path,
            {n: [HEADER, make_csv_line(n), "broken"] for n in range(file_count)},
        )
        output_df = exports.stream_csv_ingest(spark, input_dir, str(tmp_path / "job"))
        assert_same_rows(
            output_df.select("file_id", "season"),
            [(n, 2016) for n in range(file_count)],
        )
    assert {re.search(r"commit=(\d+)", path)[1] for path in output_df.inputFiles()} == {
        "1",
        "2",
    }
    loader = ExportLoader(spark, str(tmp_path / "job"))
    assert (
        loader.deliveries().quarantined.count() == 3 and len(loader.superseded()) == 1
    )


def test_restore_files_scans_input_twice(spark, awkward_dir, tmp_path):
    lines_df = Tables(spark, awkward_dir).read("delivery_lines")
    start_id, _ = plans_since(spark)
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        restore_files(lines_df, str(tmp_path / "files"))
    assert "".join(plans_since(spark, start_id)[1]).count("ReadSchema") == 2


@pytest.mark.parametrize(
    ("older", "newer"),
    [("2017-5-10.csv", "2017-6-1.csv"), ("export.9.csv", "export.10.csv")],
)
def test_newer_export_takes_precedence(spark, tmp_path, older, newer):
    (tmp_path / "csv").mkdir()
    write_export(tmp_path / "csv" / older, make_csv_line(2, 10))
    write_export(tmp_path / "csv" / newer, make_csv_line(2, 20))
    report_df = make_small_archive(spark, tmp_path).merge_folder(str(tmp_path / "csv"))
    assert report_df.filter("mid = 2").first().runs_sum == 20


@pytest.mark.parametrize("name", ["export.csv", "export_7_v2.csv"])
def test_merge_rejects_filename_with_missing_or_ambiguous_version(
    spark, tmp_path, name
):
    with pytest.raises(SparkRuntimeException, match="one number or one date"):
        make_small_archive(spark, tmp_path).merge_folder(
            write_export(tmp_path / name, make_csv_line(2))
        )


def test_archive_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        make_small_archive(spark, tmp_path / "season[2017]")


def test_merges_write_incrementally_between_snapshots(spark, tmp_path):
    archive = make_small_archive(spark, tmp_path)
    for merge_no in range(4):
        file_id, new_mid = 9 - merge_no, 10 + merge_no
        path = write_export(
            tmp_path / f"{file_id}.csv",
            make_csv_line(2, merge_no),
            make_csv_line(new_mid),
        )
        report_df = archive.merge_folder(path).select(
            "mid", "action", "file_id", "runs_sum"
        )
        upserted = [
            (2, "replaced", file_id, merge_no),
            (new_mid, "inserted", file_id, 50),
        ]
        unchanged = [(1, 1), (None, 3), *((mid, 50) for mid in range(10, new_mid))]
        assert_same_rows(
            report_df, upserted + [(mid, "kept", None, runs) for mid, runs in unchanged]
        )
    assert len(list(tmp_path.glob("archive/snapshots/*"))) == 2


def test_csv_pipeline_end_to_end(spark, awkward_dir, tmp_path):
    teams = brute_force.allowed_teams(awkward_dir)
    records = brute_force.read_csv_records(awkward_dir)
    usable_pdf = brute_force.usable(records, teams)
    train = usable_pdf[usable_pdf.season <= 2016]
    test = usable_pdf[usable_pdf.season > 2016]
    coefficients = brute_force.least_squares(
        brute_force.build_design_matrix(train, teams), train.total
    )
    requests = read_records(awkward_dir, "forecast_requests")
    valid_requests = brute_force.valid_requests(requests, teams)
    scores = map(
        int,
        brute_force.predict(
            coefficients, brute_force.build_design_matrix(valid_requests, teams)
        ),
    )
    expected = dict.fromkeys(
        (row["request_id"] for row in requests), (None, None, None)
    )
    for request_id, score in zip(valid_requests.request_id, scores):
        expected[request_id] = score, score - 10, score + 5

    forecasts_df = exports.full_run_from_csv(spark, awkward_dir, str(tmp_path / "run"))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "run" / name))

    assert_same_rows(
        forecasts_df,
        [(request_id, *forecast) for request_id, forecast in expected.items()],
    )
    rejection_counts = Counter(
        record["status"] for record in records if record["status"] != "ok"
    )
    quarantine_df = read_output("deliveries/outcome=quarantined")
    assert_same_rows(quarantine_df.groupBy("status").count(), rejection_counts.items())
    stage_counts = dict(
        read_output("stage_audit").select("stage", "row_count").collect()
    )
    assert (stage_counts["train"], stage_counts["test"]) == (len(train), len(test))
    assert (
        read_output("unusable_dates").count()
        == stage_counts["warmup"] - stage_counts["dated"]
        > 0
    )
    assert read_output("correlations").count() == 6
    rmse_by_model = dict(read_output("comparison").select("model", "rmse").collect())
    assert rmse_by_model.keys() == {"linear", "tree", "forest", "adaboost"}
    predictions = brute_force.predict(
        coefficients, brute_force.build_design_matrix(test, teams)
    )
    assert rmse_by_model["linear"] == pytest.approx(
        brute_force.rmse(test.total, predictions)
    )
