"""Tests for CSV ingestion, from raw text to stored tables, using synthetic dirty data."""

from datetime import date
from pathlib import Path

from rollbook.jobs import exports, staging
from rollbook.session import temporary_settings
from rollbook.sources import csv_files
from rollbook.sources.raw import read_table
from rollbook.streaming import campaigns
from rollbook.workbench.storage import raw_cohort_records
from tests.odd_tables import FILE_NAMES
from tests.support import assert_rows, rows, table, utc, write_inputs

AD_REPORT = [
    "\ufeffAccount,Name,Status,Level,Reach,Clicks, ,Type,Results,Cost,Spend,CPC,Starts",
    'East,"Fair, ""live"" – day 1",done,campaign,900,30,20,Leads,6,2.5,15,0.5,2025-03-01',
    "East,,done,campaign,50,,,Reach,4000,0.25,1,,02/03/2025",
    "West, padded ,done,campaign,n/a,1,1,Leads,1,1,1,1,2025-03-01",
    "West, padded ,done,campaign,1,1,1,Leads,1,1,1,1,soon",
    ",,,,,,,,4007,,17,,",
    ",,,,,,,,,,,,",
]
CLEANED_REPORT = [
    "ad_account_name,campaign_name,delivery_status,delivery_level,reach,outbound,unnamed,"
    "result_type,result,cost_per_result,amount_spent_aed,cost_per_link_click,reporting_starts",
    'East,"Fair, ""live"" – day 1",done,campaign,900,30,20,Leads,6,'
    "2.500000,15.000000,0.500000,2025-03-01",
    "East,Unknown,done,campaign,50,0,0,Reach,4000,0.250000,1.000000,0.000000,2025-03-02",
    "West, padded ,done,campaign,1,1,1,Leads,1,1.000000,1.000000,1.000000,",
]
LONG_NAME = "отчёт" * 40


def write_export_file(directory: Path, file_name: str, lines: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes("\r\n".join(lines).encode())
    return str(directory)


def test_ad_report_is_cleaned_and_output_is_overwritten_on_rerun(warehouse, tmp_path):
    input_dir = write_export_file(tmp_path / "inbox", "ads 100%.csv", AD_REPORT)
    for _ in range(2):
        exports.clean_campaign_files(input_dir, warehouse)
    output_dir = Path(warehouse.snapshot().marks[exports.CLEANED_CAMPAIGN_FILES])
    lines = "".join(
        path.read_text("utf-8") for path in output_dir.glob("*.csv")
    ).splitlines()
    assert lines[0] == CLEANED_REPORT[0] and sorted(lines) == sorted(CLEANED_REPORT)
    assert rows(warehouse.read("campaign_files_quarantine")) == [
        ("ads 100%.csv", AD_REPORT[3])
    ]


def test_parse_records_validates_quotes_field_count_and_numeric_types(spark):
    long_text = 'x"' * 50_000
    expected = {
        '"a,""b""",1,0.25': ('a,"b"', 1),
        '"","2",': (None, 2),
        'say "hi" now,4,': ('say "hi" now', 4),
        "NULL,,1e1": ("NULL", None),
        '"' + long_text.replace('"', '""') + '",3,': (long_text, 3),
        **dict.fromkeys(
            ["a,1", "a,1,1,", '"a,1,1', 'a"b,1,1', "a,1.5,1", "a,2147483648,1"]
        ),
        **dict.fromkeys(
            ["a, 1,1", "a,1,0.125", "a,1,100", 'a,1,"1,0"', "a,1,1e-999999999"]
        ),
    }
    lines_df = table(
        spark, "file_name string, record string", [("f", line) for line in expected]
    )
    schema = table(spark, "text string, count int, price decimal(4,2)", []).schema
    parsed = rows(csv_files.parse_records(lines_df, schema))
    assert {row[1]: None if row[-1] else row[2:4] for row in parsed} == expected


def test_landing_files_preserve_file_names(spark):
    names = [*FILE_NAMES, "../up.csv", ".hidden", "a*[b].csv", LONG_NAME]
    files_df = table(
        spark, "file_name string, file_text string", [(n, f"h\r\n{n}") for n in names]
    )
    assert_rows(
        csv_files.read_lines(spark, exports.write_landing_files(files_df)),
        zip(names, names),
    )


def test_csv_export_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NULL",
        "#first",
        'q"uote',
        "a,b",
        "back\\",
        "cr\rlf\r\nend\n",
        "é😀",
    ]
    texts.append("\0")
    df = table(
        spark, "text string, day date", [(text, date(1, 1, 1)) for text in texts]
    )
    assert_rows(csv_files.csv_export(df, str(tmp_path / "out"), multi_line=True), df)


def test_jobs_accept_csv_input_tables(spark, tmp_path):
    lines = [
        "\ufeffId,Country,Degree,School,Major",
        'Learner#u,NULL,"","two\nLINES",',
        ",,,,",
    ]
    data_dir = write_export_file(tmp_path / "export", "learners.csv", lines)
    expected = [("Learner#u", "u", None, "", "Two\nLines", None), (None,) * 6]
    assert_rows(staging.clean_learners(spark, data_dir), expected)


def test_csv_without_multiline_fields_is_read_in_multiple_partitions(spark, tmp_path):
    lines = [
        "\ufeffId,Country,Degree,School,Major",
        *['Learner#u,"a ""b""","",,c'] * 200,
    ]
    data_dir = write_export_file(tmp_path / "export", "learners.csv", lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        learners_df = read_table(spark, data_dir, "learners")
        assert learners_df.rdd.getNumPartitions() > 1
        assert_rows(learners_df, [("Learner#u", 'a "b"', "", None, "c")] * 200)


def test_cohort_ingest_skips_already_loaded_files(warehouse, tmp_path):
    input_dir = write_export_file(
        tmp_path / "inbox", "1.csv", ["header", "Cohort#,B1,0,TBD,5", "broken"]
    )
    exports.ingest_cohort_files(input_dir, warehouse)
    write_export_file(tmp_path / "inbox", "2.csv", ["header", "Cohort#,B1,0,TBD,5"])
    loaded_df = exports.ingest_cohort_files(input_dir, warehouse)
    record = ("Cohort#", "B1", date(1970, 1, 1), None, 5)
    assert_rows(loaded_df, [("1.csv", *record), ("2.csv", *record)])
    assert_rows(warehouse.read("cohort_files"), [("1.csv", 1, 1), ("2.csv", 1, 0)])
    assert_rows(warehouse.read("cohort_files_quarantine"), [("1.csv", "broken")])


def test_late_arriving_cohort_file_does_not_overwrite_newer_data(
    spark, warehouse, tmp_path
):
    newer = ("a.csv", utc("2025-08-02"), "h\n,B1,,,2\n,B2,,,2\n,B2,,,3\n,,,,4\nbroken")
    older = ("z.csv", utc("2025-08-01"), "h\n,B1,,,1\n,B2,,,1")
    existing = [{"cohort_code": code, "size": 9} for code in ("B1", "B1", "B3", "B3")]
    for run_index, files in enumerate([[newer], [newer, older]]):
        data_dir = write_inputs(
            tmp_path / str(run_index), cohorts=existing, cohort_exports=files
        )
        merged_df = exports.cohort_export_upsert(spark, data_dir, warehouse.root)
    assert_rows(
        merged_df.select("cohort_code", "size", "file_name"),
        [("B1", 2, "a.csv"), ("B2", 1, "z.csv"), ("B3", 9, None), ("B3", 9, None)],
    )
    assert_rows(
        warehouse.read("cohorts_rejected").select("size", "reason"),
        [(2, "conflict_in_file"), (3, "conflict_in_file"), (4, "null_code")],
    )
    assert_rows(warehouse.read("cohorts_quarantine"), [("a.csv", "broken")])


def make_edge_case_files(record: str) -> list[tuple]:
    """Return three files, each with two valid records and two whitespace-only lines."""
    body = [record, "", "  ", "\t", record]
    return [
        (LONG_NAME, utc("2025-08-01"), "\n".join(["", *body])),
        ("blank.csv", utc("2025-08-02"), "\r\n".join(["\ufeff ", *body, ""])),
        ("echo.csv", utc("2025-08-03"), "\n".join([record, *body]) + "\r"),
    ]


def expected_whitespace_lines(files: list[tuple]) -> list[tuple]:
    return [(name, line) for name, _, _ in files for line in ("  ", "\t")]


def test_cohort_jobs_parse_records_consistently(spark, warehouse, tmp_path):
    files = make_edge_case_files("Cohort#,B1,0,0,5")
    names = [file[:1] for file in files]
    data_dir = write_inputs(tmp_path / "in", cohort_exports=files)
    assert_rows(raw_cohort_records(spark, data_dir).select("file_name"), names * 2)
    loaded_df = exports.cohort_export_ingest(spark, data_dir, warehouse.root)
    assert_rows(loaded_df.select("file_name"), names * 2)
    assert_rows(warehouse.read("cohort_files"), [(*name, 2, 2) for name in names])
    merged_df = exports.cohort_export_upsert(spark, data_dir, warehouse.root)
    assert_rows(merged_df.select("cohort_code", "file_name"), [("B1", "echo.csv")])
    for quarantine_table in ("cohort_files_quarantine", "cohorts_quarantine"):
        assert_rows(warehouse.read(quarantine_table), expected_whitespace_lines(files))


def test_campaign_jobs_parse_records_consistently(spark, warehouse, tmp_path):
    files = make_edge_case_files(AD_REPORT[1])
    data_dir = write_inputs(tmp_path / "in", campaign_exports=files)
    assert exports.campaign_export_cleanup(spark, data_dir, warehouse.root).count() == 6
    counts_df = exports.export_footer_reconciliation(spark, data_dir)
    assert_rows(counts_df.select("campaign_rows", "malformed_rows"), [(2, 2)] * 3)
    totals_df = campaigns.stream_campaign_exports(spark, data_dir, warehouse.root)
    assert_rows(totals_df.select("campaign_rows"), [(6,)])
    for quarantine_table in ("campaign_files_quarantine", campaigns.QUARANTINE_TABLE):
        assert_rows(warehouse.read(quarantine_table), expected_whitespace_lines(files))


def test_read_lines_drops_only_the_header_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(300)]
    input_dir = write_export_file(tmp_path / "inbox", "large.csv", lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows(
            csv_files.read_lines(spark, input_dir),
            [("large.csv", line) for line in lines[1:]],
        )
