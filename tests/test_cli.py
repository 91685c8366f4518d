import pyarrow.parquet as pq
import pytest

from alertworth.cli import main
from alertworth.jobs import JOBS
from tests.support import make_arrow_table, collect_sorted_rows, make_sheet_rows

SHEET_ROWS = make_sheet_rows(
    "payment_id alert_codes added_at reviewed",
    ("1", "A", "2025-03-01", "Yes"),
    ("2", "A", "2025-01-15", "Yes"),
)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(spark, make_tables, tmp_path):
    options = (
        "--as-of 2025-03-02T01:00+01:00 --scope-days 60 --windows 2m=60 day=1".split()
    )
    main(
        [
            "precision_report",
            "--input",
            make_tables(review_sheet=SHEET_ROWS),
            "--output",
            str(tmp_path),
            *options,
        ],
        spark,
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/precision_report")
    assert collect_sorted_rows(result_df, "time_window total_payments") == [
        ("2m", 2),
        ("day", 1),
    ]


def test_reads_table_from_csv_export(spark, make_tables, tmp_path):
    labels_path = tmp_path / "labels.csv"
    labels_path.write_bytes(
        b"is_fraud,payment_id,amount,is_bad,labeled_at\r\n1,1,5,,\r\nTrue,02,,0,2025-03-01\r\n"
    )
    options = [
        "--table",
        f"payment_labels={labels_path}",
        *"--as-of 2025-03-02 --scope-days 60 --windows 2m=60".split(),
    ]
    main(
        [
            "precision_report",
            "--input",
            make_tables(review_sheet=SHEET_ROWS),
            "--output",
            str(tmp_path),
            *options,
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/results/precision_report")
    ) == [("2m", "A", 2, 1, 50.0)]


def test_missing_inputs_exit_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="review_sheet cannot be read"):
        main(
            [
                "daily_run",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--as-of",
                "2025-03-02",
            ],
            spark,
        )


def test_follow_streams_from_landing_directory(spark, tmp_path, capsys):
    (tmp_path / "review_sheet").mkdir()
    pq.write_table(
        make_arrow_table("review_sheet", SHEET_ROWS),
        tmp_path / "review_sheet" / "monday.parquet",
    )
    path_options = [
        "--input",
        str(tmp_path),
        "--landing",
        str(tmp_path),
        "--output",
        f"{tmp_path}/stored",
    ]
    main(["follow", "review_intake", *path_options, "--as-of", "2025-03-02"], spark)
    assert capsys.readouterr().out.count("accepted") == 2
