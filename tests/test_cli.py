import json

import pytest

from tests.support import assert_matches_reference_sql
from touchledger import cli

OFFLINE_ARGS = [
    "backfill",
    "--mode",
    "offline62d",
    "--dataset-id",
    "789",
    "--as-of",
    "2024-01-29",
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_csv_backfill_parses_free_form_timestamps_and_overrides_sql(tmp_path, capsys):
    csv_path = tmp_path / "purchases.csv"
    csv_path.write_text(
        'ID,Amount,Created_At\n1,5,"Jan 25, 2024 10:00 AM"\n2,5,yesterday\n3,5,someday\n'
    )
    options = [
        "--csv",
        str(csv_path),
        "--sql",
        "no query",
        "--dry-run",
        "--folder",
        str(tmp_path / "run"),
    ]
    assert cli.main([*OFFLINE_ARGS, *options]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (summary["processed"], summary["sent"], summary["skipped"]) == (3, 2, 1)


def test_sql_backfill_does_not_require_ordering_column(tmp_path, capsys):
    query = (
        "SELECT id AS ID, 9.5 AS AMOUNT, DATE '2024-01-25' AS CREATED_AT FROM range(5)"
    )
    assert (
        cli.main(
            [*OFFLINE_ARGS, "--sql", query, "--dry-run", "--folder", str(tmp_path)]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["sent"] == 4


def test_failure_reasons_are_printed_to_stderr_with_token_redacted(
    tmp_path, capsys, monkeypatch
):
    def failing_transport(request):
        return 401, '{"error": {"code": 190, "message": "made-up\\/token has expired"}}'

    # Dummy token for this test, not a real credential.
    failing_transport.access_token = "made-up/token"
    monkeypatch.setattr(cli, "_transport", lambda args: failing_transport)
    query = "SELECT 'A' AS id, 1 AS amount, '1/25/2024' AS created_at FROM range(3)"
    assert (
        cli.main(
            [
                *OFFLINE_ARGS,
                "--sql",
                query,
                "--batch-size",
                "2",
                "--folder",
                str(tmp_path),
            ]
        )
        == 1
    )
    captured = capsys.readouterr()
    assert json.loads(captured.out)["failed"] == 3
    assert (
        captured.err
        == "3 events in 2 batches failed (http, status 401, error_code 190): [token] has expired\n"
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--dry-run"], "CSV path or a SQL query"),
        (["--csv", "x"], "--token-file"),
        (["--mode", "web7d"], "pixel id"),
    ],
)
def test_invalid_options_exit_before_writing_output(
    tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        cli.main([*OFFLINE_ARGS, "--folder", str(tmp_path), *options])
    assert complaint in capsys.readouterr().err and not any(tmp_path.iterdir())


def test_attribute_command_writes_attributed_purchases(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    cli.main(
        [
            "attribute",
            "--data-dir",
            awkward_dir,
            "--as-of",
            "2024-01-29",
            "--output",
            output_path,
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(output_path), awkward_dir, "attributed_purchases"
    )


def test_jobs_can_be_listed_and_run(awkward_dir, capsys):
    cli.main(["list"])
    assert "repeat_buyer_cohort " in capsys.readouterr().out
    cli.main(["run", "repeat_buyer_cohort", "--data-dir", awkward_dir])
    assert "root_session_id" in capsys.readouterr().out
