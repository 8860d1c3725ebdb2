"""End-to-end CLI tests covering ingestion, training, serving and monitoring."""

import json

import pytest

from hairline.cli import JOBS, main
from hairline.sources.files import Location
from tests.support import plain
from tests.support.odd_rows import make_request_body, make_surface_files
from tests.support.tables import read_output_lines, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run_job(*args):
        main(["--workspace", str(tmp_path / "workspace"), *map(str, args)])
        return json.loads(capsys.readouterr().out)

    yield run_job
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert f"hairline {job}" in capsys.readouterr().out.replace(
        "--workspace WORKSPACE ", ""
    )


def test_pipeline_runs_from_download_to_predictions(spark, run, tmp_path):
    write_files(
        tmp_path / "download",
        {
            path.capitalize(): content
            for path, content in make_surface_files(36).items()
        },
    )
    (tmp_path / "params.toml").write_text("[preprocess]\nimage_size = 32\n")

    assert (
        run("ingest", "--download", tmp_path / "download")["profile"]["class_ratio"]
        == 0.5
    )
    assert run("cap", "--keep", 20) == {"kept": {"false": 4, "true": 32}}
    assert run("build", "--params", tmp_path / "params.toml")["model_version"] == 1
    assert run("evaluate")[0]["accuracy"] == 1
    assert run("mine") == {"outcome": {"correct": 4}}
    assert run("score", tmp_path / "download" / "Positive") == {
        "prediction": {"Positive": 12}
    }
    assert (
        len(
            read_output_lines(
                Location(spark, tmp_path / "workspace" / "reports" / "predictions.txt")
            )
        )
        == 12
    )


def test_stages_run_individually_on_class_folders(run, tmp_path, caplog):
    write_files(
        tmp_path / "pictures", make_surface_files(30) | {"negative/empty.jpg": b""}
    )
    (tmp_path / "params.toml").write_text("[preprocess]\nimage_size = 32\n")
    (tmp_path / "other.toml").write_text(
        "[preprocess]\nimage_size = 32\n[split]\nseed = 1\n"
    )
    params = ("--params", tmp_path / "params.toml")

    assert run("adopt", tmp_path / "pictures") == {"adopted": ["negative", "positive"]}
    assert run("preprocess", *params) == {"fault": {"empty": 1, "none": 30}}
    build_result = run("build", *params)
    assert run("split", "--params", tmp_path / "other.toml")["manifests"]
    assert run("train", *params)["model_version"] == 2

    caplog.clear()
    assert run("build", *params) == build_result | {"model_version": 3}
    assert (
        "preprocess is up to date" in caplog.text
        and "split is up to date" not in caplog.text
    )


def test_jobs_run_on_service_tables(run, tiny_tables):
    assert "raw_images" in run("adopt", tiny_tables)["adopted"]
    with pytest.raises(ValueError, match="in use"):
        run("adopt", tiny_tables)
    assert (
        run("poll")["served_version"]
        == plain.get_production_model(tiny_tables)["model_version"]
    )
    assert run("intake", tiny_tables)["queued"] > 0
    assert run("drain", "--limit", 10)["outcome"]["promoted"] > 0
    assert run("version")["nfiles"] == run("compact", "raw")["rows"]
    assert not run("version")["changed"]
    assert run("answer", tiny_tables)["outcome"]["scored"] > 0
    assert run("scrape", tiny_tables)["samples"] > 0
    assert (
        len(
            run("dashboard", tiny_tables, "--start", "2000-01-01", "--step", 30)[
                "panel"
            ]
        )
        == 9
    )
    assert run("stream", "hourly", tiny_tables) == {"caught_up": "hourly"}
    assert run("query", "class_distribution", tiny_tables)["rows"] == 2


def test_panels_reads_finalized_points_from_sample_stream(run, tables):
    assert run("stream", "closed_dashboard", tables) == {
        "caught_up": "closed_dashboard"
    }
    assert len(run("panels", "--start", "2000-01-01", "--step", 300)["panel"]) == 9


def test_dataset_export_and_restore_round_trip(run, tmp_path):
    write_files(tmp_path / "pictures", make_surface_files(30))
    run("adopt", tmp_path / "pictures")
    assert run("export", tmp_path / "export") == {"collection": {"raw": 30}}
    assert run("folders", tmp_path / "folders") == {"files": 30, "written": 30}
    assert run("publish", tmp_path / "set") == {"files": 30, "valid": 30}
    assert run("verify", tmp_path / "set") == {"intact": str(tmp_path / "set")}
    assert (
        run("tensors", tmp_path / "tensors", "--manifests", tmp_path / "set")[
            "split_name"
        ]["train"]
        == 24
    )
    assert run("archive", tmp_path / "archive") == run(
        "restore", tmp_path / "archive", tmp_path / "restored"
    )
    model = run(
        "learn", tmp_path / "learnt", "--manifests", tmp_path / "set", "--features", 4
    )["model"]
    score_result = run(
        "score", tmp_path / "folders" / "raw_data" / "positive", "--model", model
    )
    assert sum(score_result["prediction"].values()) == 10


def test_jobs_run_on_raw_service_files(spark, run, tmp_path):
    feedback_request = {
        "request_id": 7,
        "received_at": "2026-03-08T05:00:00Z",
        "route": "/feedback/",
    }
    log_line = json.dumps(
        feedback_request | {"body": make_request_body(b"picture", correct_label=1)}
    )
    write_files(
        tmp_path,
        {
            "logs/a.jsonl": log_line.encode(),
            "pages/job-j/instance-i/0_1.prom": b"feedbacks_total 1\n",
        },
    )
    write_files(
        tmp_path / "download",
        {path.capitalize(): content for path, content in make_surface_files(3).items()},
    )
    load_result = run("logs", tmp_path / "logs")
    assert run("intake", load_result["tables"], "--table", "flags_by_command") == {
        "taken_over": 0,
        "queued": 1,
    }
    assert spark.sql("SELECT id, request_id FROM flags_by_command").collect() == [
        (1, 7)
    ]
    assert run("stream", "recent_intake", load_result["tables"]) == {
        "caught_up": "recent_intake"
    }
    assert (
        run("ingest", "--download", tmp_path / "download", "--recent", "--limit", 1)[
            "promoted"
        ]
        == 1
    )
    assert run("monitor", tmp_path / "pages") == {"panel": {"feedbacks_total": 5}}
