import pytest

from tallyloom.cli import main
from tallyloom.jobs import JOBS


def test_runs_job_with_cli_options(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "merged_chunk_text",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--segment-lines",
            "7",
        ]
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert result_df.groupBy().max("lines").first()[0] == 7


def test_help_shows_description_for_every_job(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit) as exit_info:
            main([name, "--help"])
        assert exit_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_live_job_requires_service_option(capsys):
    with pytest.raises(SystemExit):
        main(["live_docs_chat", "tables", "--output-dir", "output"])
    assert "--service" in capsys.readouterr().err
