"""Tests for the CLI and its configuration file."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadline import LoadRule
from leadline.cli import main
from leadline.configuration import Configuration, open_store
from tests.building import make_arrow_table, write_tracker
from tests.comparing import collect_rows
from tests.worked_example import TABLES


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tracker(tmp_path_factory.mktemp("example"), **TABLES)


def test_publish_reads_rules_and_lists_from_config_file(spark, source, tmp_path):
    config_path = tmp_path / "leadline.toml"
    config_path.write_text(f"""
        source = "{source}"
        fail_list = ["BC-4"]
        component_teams = {{ Platform = "tools" }}
        [settings]
        workload_team = "tools"
        workload_rules = [{{ issue_type = "Fail", load_type = "Firefighting" }}]
        """)
    main(
        [
            "publish",
            f"--config={config_path}",
            f"--target={tmp_path}",
            "--as-of=2024-02-26T12:00",
        ],
        spark,
    )

    workload = pq.read_table(tmp_path / "sales_efficiency.parquet")
    assert sorted(collect_rows(workload, "month_created", "load_type")) == [
        ("02", "Firefighting"),
        ("09", ""),
    ]
    medians = pq.read_table(tmp_path / "stats_median.parquet")
    assert ("tools", "Ошибка", 6.0) in collect_rows(
        medians, "team", "issue_type", "lt_days"
    )


def test_preview_shows_requested_sprint(spark, source, capsys):
    main(["preview", f"--source={source}", "--sprint=S2"], spark)
    output = capsys.readouterr().out
    assert "BC-4" in output and "BC-2" not in output


def test_run_saves_full_result(spark, source, tmp_path):
    main(
        [
            "run",
            "lead_time",
            f"--source={source}",
            "--project=OT",
            f"--save-to={tmp_path}",
        ],
        spark,
    )
    assert collect_rows(pq.read_table(tmp_path / "lead_time_result.parquet")) == [
        ("OT-14", 1.0)
    ]


def test_stream_processes_available_data_and_stops(spark, source, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table("changelog", TABLES["changelog"]), inbox / "first.parquet"
    )
    path_args = [
        f"--source={source}",
        f"--inbox={inbox}",
        f"--folder={tmp_path / 'job'}",
    ]
    main(["stream", "current_status", *path_args], spark)
    assert "Reporter Review" in capsys.readouterr().out


def test_list_prints_available_jobs(capsys):
    main(["list"])
    assert "sprint_burndown" in capsys.readouterr().out


def test_publish_requires_target(source):
    with pytest.raises(SystemExit):
        main(["publish", f"--source={source}"])


def test_rejects_unknown_setting():
    with pytest.raises(TypeError, match="lookback"):
        Configuration(settings={"lookback": 30}).to_settings()


def test_example_config_is_valid(monkeypatch):
    # Dummy password for the test.
    monkeypatch.setenv("TRACKER_PASSWORD", "not-a-secret")
    config = Configuration.load(Path(__file__).parents[1] / "leadline.example.toml")
    assert open_store(config.source).options["password"] == "not-a-secret"
    assert LoadRule("Bug", "Upkeep") in config.to_settings().workload_rules
