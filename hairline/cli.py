"""The command line: python -m hairline --workspace FOLDER JOB [options].

Every job can be run again after a stop. Results are printed as JSON, and a failure gives a non-zero exit code.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hairline.functions.labels import CLASS_FOLDERS
from hairline.models.pixel_features import N_FEATURES
from hairline.models.registry import load_model_for_run, load_production_model
from hairline.models.saved import save_model
from hairline.models.scoring import Scorer
from hairline.operators import panels
from hairline.operators.feedback import BATCH_LIMIT
from hairline.params import Params, load_params
from hairline.plans import (
    curation,
    exports,
    feedback,
    ingest,
    monitoring,
    publishing,
    rebuild,
    serving,
    training,
)
from hairline.plans.archive import Archive
from hairline.plans.preprocess import ProcessedSet, split
from hairline.plans.requests import RequestLog
from hairline.plans.workspace import Workspace
from hairline.queries.catalogue import all_queries
from hairline.runtime import build_session
from hairline.sources.files import Location
from hairline.sources.inputs import read_table, read_table_stream
from hairline.sources.named_queue import CatalogQueue
from hairline.sources.queues import DatabaseQueue, Queue
from hairline.sources.text_files import read_metric_pages, read_request_lines
from hairline.sources.writers import get_current_snapshot, store_parquet
from hairline.streaming import dataset as dataset_streams
from hairline.streaming import feedback as feedback_streams
from hairline.streaming import monitoring as monitoring_streams
from hairline.streaming import requests as request_streams
from hairline.streaming.dashboard import LiveDashboard
from hairline.streaming.event_time import (
    WatermarkedDashboard,
    WatermarkedRates,
    WatermarkedIntake,
)

Arguments = argparse.Namespace


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _make_stream_starter(stream_cls: type, *init_args: Any) -> Callable:
    return lambda workspace, df, interval: stream_cls(workspace, *init_args).start(
        df, interval
    )


# Maps each stream name to its source table and start function.
STREAMS = {
    "answers": ("api_requests", request_streams.stream_answers),
    "intake": ("api_requests", request_streams.stream_intake),
    "recent_intake": ("api_requests", _make_stream_starter(WatermarkedIntake)),
    "counters": ("api_requests", request_streams.stream_counters),
    "hourly": ("api_requests", request_streams.stream_hourly_counts),
    "promotions": ("feedback_images", feedback_streams.stream_promotions),
    "profile": ("raw_images", dataset_streams.stream_profile),
    "latest_samples": ("metric_scrapes", monitoring_streams.stream_latest_samples),
    "closed_disk_rates": ("metric_samples", _make_stream_starter(WatermarkedRates)),
    "closed_dashboard": ("metric_samples", _make_stream_starter(WatermarkedDashboard)),
    **{
        panel.name: (
            "metric_samples",
            _make_stream_starter(monitoring_streams.LivePanel, panel),
        )
        for panel in panels.DASHBOARD_PANELS
    },
}

OPTIONS = {
    "archive": {"help": "the folder of the archive"},
    "data": {
        "help": "a folder with the service's tables, or with the folders positive and negative"
    },
    "logs": {"help": "a folder of JSON-lines request logs"},
    "pages": {
        "help": "a folder of metric pages, each at job-JOB/instance-INSTANCE/MICROSECONDS_ID.prom"
    },
    "part": {"choices": ("raw", "holding", "queue")},
    "pictures": {"help": "a folder of pictures, or a Parquet table of files"},
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": STREAMS},
    "tables": {"help": "the folder that holds the service's tables as NAME.parquet"},
    "target": {"help": "the folder for the output"},
    "--classes": {"nargs": "+", "choices": CLASS_FOLDERS},
    "--database": {
        "metavar": "JDBC_URL",
        "help": "take feedback from the service's database, not from the workspace",
    },
    "--download": {
        "help": "a folder with the folders Positive and Negative, or a Parquet table of such files"
    },
    "--end": {
        "type": _parse_utc_time,
        "help": "an ISO time, in UTC unless it says otherwise",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, say every "5 minutes"; else stop once caught up',
    },
    "--features": {
        "type": int,
        "default": N_FEATURES,
        "help": "how many to learn (default: %(default)s)",
    },
    "--history": {
        "metavar": "TABLES",
        "help": "a folder with metric_samples.parquet, the samples before the pages",
    },
    "--keep": {
        "type": int,
        "default": curation.KEEP_COUNT,
        "help": "files to keep per class (default: %(default)s)",
    },
    "--limit": {
        "type": int,
        "default": BATCH_LIMIT,
        "help": "feedback rows per batch (default: %(default)s)",
    },
    "--manifests": {
        "help": "a folder with train.csv, val.csv and test.csv (default: the workspace's own)"
    },
    "--model": {
        "metavar": "FOLDER",
        "help": "a saved model of any kind (default: the served one)",
    },
    "--params": {
        "type": load_params,
        "default": Params(),
        "help": "a TOML, JSON or YAML file",
    },
    "--recent": {
        "action": "store_true",
        "help": "take the feedback from the stream recent_intake",
    },
    "--run-id": {},
    "--sets": {
        "nargs": "+",
        "choices": publishing.COLLECTIONS,
        "default": list(publishing.COLLECTIONS),
    },
    "--start": {
        "type": _parse_utc_time,
        "help": "an ISO time, in UTC unless it says otherwise",
    },
    "--step": {"type": int, "default": 60, "metavar": "SECONDS"},
    "--table": {
        "metavar": "NAME",
        "help": "keep the feedback queue as a table that SQL reads by this name",
    },
    "--version": {"type": int, "help": "default: the latest"},
}


def _get_named_queue(workspace: Workspace, args: Arguments) -> CatalogQueue:
    return CatalogQueue(workspace.root / "named_queues" / args.table, args.table)


def _get_queue(workspace: Workspace, args: Arguments) -> Queue:
    if args.table:
        return _get_named_queue(workspace, args)
    if args.recent:
        return WatermarkedIntake(workspace)
    return (
        DatabaseQueue(workspace.spark, args.database)
        if args.database
        else workspace.queue
    )


def _resolve_model(workspace: Workspace, args: Arguments) -> Scorer | str:
    return args.model or load_production_model(workspace.registry.read())


def _get_manifests_path(workspace: Workspace, args: Arguments) -> str:
    return args.manifests or workspace.manifests.path


def _get_target_location(workspace: Workspace, args: Arguments) -> Location:
    return Location(workspace.spark, args.target)


def _count_by_column(df: DataFrame, column: str) -> dict:
    return {column: dict(df.groupBy(column).count().orderBy(column).collect())}


def _adopt(workspace: Workspace, args: Arguments) -> Any:
    """start a new workspace from the service's tables or from class folders, without copying them"""
    return {"adopted": workspace.adopt(args.data)}


def _ingest(workspace: Workspace, args: Arguments) -> Any:
    """load the download if there is no raw set, promote one batch of feedback, and profile the set"""
    return asdict(
        ingest.ingest(workspace, args.download, _get_queue(workspace, args), args.limit)
    )


def _version(workspace: Workspace, args: Arguments) -> Any:
    """record a version of the raw set, if it changed"""
    version_check = ingest.record_version(workspace)
    return {"changed": version_check.changed, **version_check.current}


def _archive(workspace: Workspace, args: Arguments) -> Any:
    """push the raw set to an archive as its next version, if it changed"""
    archive = Archive(Location(workspace.spark, args.archive))
    return archive.summary(archive.push(workspace.raw.read()))


def _restore(workspace: Workspace, args: Arguments) -> Any:
    """write an archived version as TARGET/raw_images.parquet, for a new workspace to adopt"""
    archive = Archive(Location(workspace.spark, args.archive))
    version = args.version or archive.latest_version()
    archive.restore(
        version, _get_target_location(workspace, args) / "raw_images.parquet"
    )
    return archive.summary(version)


def _cap(workspace: Workspace, args: Arguments) -> Any:
    """move each class's random surplus to the holding set"""
    return _count_by_column(
        curation.cap_classes(workspace, args.keep, args.classes or CLASS_FOLDERS),
        "kept",
    )


def _mine(workspace: Workspace, args: Arguments) -> Any:
    """collect the held files, by default the negatives, that the model gets wrong"""
    return _count_by_column(
        curation.mine_mistakes(
            workspace, _resolve_model(workspace, args), args.classes or ["negative"]
        ),
        "outcome",
    )


def _export(workspace: Workspace, args: Arguments) -> Any:
    """publish the current sets of pictures as plain Parquet by class, for other tools"""
    return _count_by_column(
        publishing.export_collections(
            workspace, _get_target_location(workspace, args), args.sets
        ),
        "collection",
    )


def _folders(workspace: Workspace, args: Arguments) -> Any:
    """write the current sets of pictures as ordinary files in class folders"""
    return publishing.write_folders(
        workspace, _get_target_location(workspace, args), args.sets
    )


def _publish(workspace: Workspace, args: Arguments) -> Any:
    """replace the processed pictures and the three lists at fixed paths, for outside trainers"""
    return publishing.publish_training_set(
        workspace.raw.read(), _get_target_location(workspace, args), args.params
    )


def _verify(workspace: Workspace, args: Arguments) -> Any:
    """check the output of export or publish, or a copy of it, against its checksums"""
    publishing.verify_published(workspace, _get_target_location(workspace, args))
    return {"intact": args.target}


def _tensors(workspace: Workspace, args: Arguments) -> Any:
    """write the listed pictures as normalised tensors, by split"""
    manifests_path = _get_manifests_path(workspace, args)
    target = _get_target_location(workspace, args)
    return _count_by_column(
        exports.export_training_tensors(
            manifests_path, workspace.raw_by_path(), target
        ),
        "split_name",
    )


def _preprocess(workspace: Workspace, args: Arguments) -> Any:
    """bring the processed set up to date"""
    processed = ProcessedSet(workspace, args.params.image_size)
    processed.refresh()
    return _count_by_column(processed.table.read().fillna({"fault": "none"}), "fault")


def _split(workspace: Workspace, args: Arguments) -> Any:
    """write the train, val and test lists for the processed set"""
    valid_files_df = ProcessedSet(workspace, args.params.image_size).usable_files()
    return {
        "manifests": (
            workspace.manifests
            if split(valid_files_df, workspace.manifests, args.params)
            else None
        )
    }


def _train(workspace: Workspace, args: Arguments) -> Any:
    """train a model and put it in service; --run-id continues a stopped run"""
    training_result, _ = training.train(
        workspace, _get_manifests_path(workspace, args), args.params, args.run_id
    )
    model = workspace.registry.register(training_result.model)
    return {
        "run_id": model.run_id,
        "model_version": model.version,
        "results": training_result.final_results,
    }


def _learn(workspace: Workspace, args: Arguments) -> Any:
    """learn features from the pixels and a classifier on them, and save both as TARGET/model"""
    manifests_path = _get_manifests_path(workspace, args)
    target = _get_target_location(workspace, args)
    by_split = training.learn_pixel_features(
        workspace, manifests_path, target, args.features
    ).groupBy("split_name")
    return {
        "model": target / "model",
        "accuracy": dict(by_split.agg(expr("avg(int(prediction = label))")).collect()),
    }


def _save(workspace: Workspace, args: Arguments) -> Any:
    """save the served model, or that of --run-id, as a folder for --model"""
    versions_df = workspace.registry.read()
    model = (
        load_model_for_run(versions_df, args.run_id)
        if args.run_id
        else load_production_model(versions_df)
    )
    save_model(model, _get_target_location(workspace, args))
    return {"run_id": model.run_id, "model_version": model.version}


def _evaluate(workspace: Workspace, args: Arguments) -> Any:
    """evaluate the served model, or that of --run-id, on the test list"""
    manifests_path = _get_manifests_path(workspace, args)
    return training.evaluate(
        workspace,
        manifests_path,
        args.run_id,
        args.params.test_batch_size,
        args.params.drop_last,
    )


def _build(workspace: Workspace, args: Arguments) -> Any:
    """preprocess, split, train and evaluate, skipping what is up to date, and put the model in service"""
    build_result = rebuild.build_and_serve(workspace, args.params)
    return {
        "run_id": build_result.model.run_id,
        "model_version": build_result.model.version,
        "results": build_result.results,
    }


def _poll(workspace: Workspace, args: Arguments) -> Any:
    """for a scheduler: if a full batch of feedback is queued, ingest it and build a new model"""
    poll_result = rebuild.poll_feedback(
        workspace, args.limit, args.params, _get_queue(workspace, args)
    )
    return {
        "queued": poll_result.queued,
        "promoted": poll_result.promoted,
        "served_version": poll_result.served_version,
    }


def _score(workspace: Workspace, args: Arguments) -> Any:
    """score a folder of pictures, into reports/predictions.txt"""
    return _count_by_column(
        serving.score_folder(
            args.pictures, _resolve_model(workspace, args), workspace.reports
        ),
        "prediction",
    )


def _logs(workspace: Workspace, args: Arguments) -> Any:
    """load new request logs into tables/api_requests.parquet, and quarantine broken lines"""
    lines_df = read_request_lines(Location(workspace.spark, args.logs), streaming=True)
    request_streams.stream_request_log(
        workspace, lines_df, args.every
    ).awaitTermination()
    request_log = RequestLog(workspace)
    return {
        "tables": request_log.tables,
        "requests": request_log.requests().count(),
        "quarantined": request_log.quarantined().count(),
    }


def _answer(workspace: Workspace, args: Arguments) -> Any:
    """answer the logged prediction requests, into reports/answers"""
    requests_df = read_table(workspace.spark, args.tables, "api_requests")
    model = _resolve_model(workspace, args)
    return _count_by_column(
        serving.answer_requests(requests_df, model, workspace.reports / "answers"),
        "outcome",
    )


def _intake(workspace: Workspace, args: Arguments) -> Any:
    """queue the logged feedback requests"""
    requests_df = read_table(workspace.spark, args.tables, "api_requests")
    if not args.table:
        return {"queued": feedback.take_in(workspace, requests_df)}
    queue = _get_named_queue(workspace, args)
    return {
        "taken_over": queue.take_over(workspace.queue.read()),
        "queued": feedback.append_flags(queue, requests_df),
    }


def _drain(workspace: Workspace, args: Arguments) -> Any:
    """promote every full batch of feedback, and set bad rows aside"""
    return _count_by_column(feedback.drain(workspace, args.limit), "outcome")


def _scrape(workspace: Workspace, args: Arguments) -> Any:
    """parse the metric pages that aren't loaded yet"""
    return monitoring.ScrapedLines(workspace).load(
        read_table(workspace.spark, args.tables, "metric_scrapes")
    )


def _dashboard(workspace: Workspace, args: Arguments) -> Any:
    """compute the panels from the sample history and the parsed metric pages"""
    history_df = read_table(workspace.spark, args.tables, "metric_samples")
    samples_df = history_df.unionByName(
        monitoring.ScrapedLines(workspace).samples().select(*history_df.columns)
    )
    points_df = monitoring.refresh_dashboard(
        workspace, samples_df, args.start, args.end, timedelta(seconds=args.step)
    )
    return _count_by_column(points_df, "panel")


def _panels(workspace: Workspace, args: Arguments) -> Any:
    """store the final points of the stream closed_dashboard in reports/closed_dashboard"""
    points_df = WatermarkedDashboard(workspace).points(
        args.start, args.end, timedelta(seconds=args.step)
    )
    return _count_by_column(
        store_parquet(points_df, workspace.reports / "closed_dashboard"), "panel"
    )


def _monitor(workspace: Workspace, args: Arguments) -> Any:
    """pick up metric pages as they arrive, and keep all panels current"""
    history_df = (
        read_table(workspace.spark, args.history, "metric_samples")
        if args.history
        else None
    )
    dashboard = LiveDashboard(workspace, history_df)
    pages_df = read_metric_pages(Location(workspace.spark, args.pages), streaming=True)
    dashboard.start(pages_df, args.every).awaitTermination()
    return _count_by_column(dashboard.table.read(), "panel")


def _stream(workspace: Workspace, args: Arguments) -> Any:
    """run one of the streams"""
    table_name, start_stream = STREAMS[args.stream]
    query = start_stream(
        workspace,
        read_table_stream(workspace.spark, args.tables, table_name),
        interval=args.every,
    )
    query.awaitTermination()
    return {"caught_up": args.stream}


def _loop(workspace: Workspace, args: Arguments) -> Any:
    """answer arriving requests, queue their flags, and rebuild the model whenever a batch is full"""
    requests_df = read_table_stream(workspace.spark, args.tables, "api_requests")
    feedback_streams.stream_closed_loop(
        workspace, requests_df, args.limit, args.params, args.every
    ).awaitTermination()
    return _count_by_column(
        request_streams.answer_table(workspace).read(), "model_version"
    )


def _compact(workspace: Workspace, args: Arguments) -> Any:
    """fold the changes to the raw set, the holding set or the queue into one, so that it reads without a join"""
    return {"rows": getattr(workspace, args.part).compact()}


def _query(workspace: Workspace, args: Arguments) -> Any:
    """run a ready-made query on the service's tables, into reports/QUERY as Parquet"""
    output = workspace.reports / args.query
    result_df = store_parquet(
        all_queries()[args.query](workspace.spark, args.tables), output
    )
    return {"rows": result_df.count(), "folder": get_current_snapshot(output)}


JOBS = {
    "adopt": (_adopt, "data"),
    "ingest": (_ingest, "--download", "--database", "--table", "--recent", "--limit"),
    "version": (_version,),
    "archive": (_archive, "archive"),
    "restore": (_restore, "archive", "target", "--version"),
    "cap": (_cap, "--keep", "--classes"),
    "mine": (_mine, "--classes", "--model"),
    "export": (_export, "target", "--sets"),
    "folders": (_folders, "target", "--sets"),
    "publish": (_publish, "target", "--params"),
    "verify": (_verify, "target"),
    "tensors": (_tensors, "target", "--manifests"),
    "preprocess": (_preprocess, "--params"),
    "split": (_split, "--params"),
    "train": (_train, "--params", "--manifests", "--run-id"),
    "learn": (_learn, "target", "--manifests", "--features"),
    "save": (_save, "target", "--run-id"),
    "evaluate": (_evaluate, "--params", "--manifests", "--run-id"),
    "build": (_build, "--params"),
    "poll": (_poll, "--params", "--database", "--table", "--recent", "--limit"),
    "score": (_score, "pictures", "--model"),
    "logs": (_logs, "logs", "--every"),
    "answer": (_answer, "tables", "--model"),
    "intake": (_intake, "tables", "--table"),
    "drain": (_drain, "--limit"),
    "scrape": (_scrape, "tables"),
    "dashboard": (_dashboard, "tables", "--start", "--end", "--step"),
    "panels": (_panels, "--start", "--end", "--step"),
    "monitor": (_monitor, "pages", "--history", "--every"),
    "stream": (_stream, "stream", "tables", "--every"),
    "loop": (_loop, "tables", "--params", "--limit", "--every"),
    "compact": (_compact, "part"),
    "query": (_query, "query", "tables"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hairline", description=__doc__)
    parser.add_argument(
        "--workspace",
        required=True,
        help="the folder on shared storage in which the jobs work",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, *options) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in options:
            job_parser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hairline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    print(
        json.dumps(
            args.run(Workspace.open(build_session(), args.workspace), args),
            indent=2,
            default=str,
        )
    )
