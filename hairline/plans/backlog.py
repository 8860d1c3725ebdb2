"""Backfill a dataset version and a model for every batch in a large feedback backlog.

The batches are drained together. The raw dataset as of each batch is then a filter on a single history table,
so each image is preprocessed once for all the models, and rebuilds can run concurrently.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
)

from hairline.functions.labels import class_files, has_image_extension
from hairline.models.tracking import Run
from hairline.models.training import Trainer, load_trained, trainer_for
from hairline.operators.versioning import summarize_listing
from hairline.params import Params
from hairline.plans.attempts import Attempt
from hairline.plans.feedback import files_by_batch
from hairline.plans.preprocess import ProcessedSet
from hairline.plans.rebuild import Prepared, build_from, required, to_inputs
from hairline.plans.workspace import VERSIONS_SCHEMA, Workspace
from hairline.runtime import (
    create_local_df,
    materialise,
    materialise_join_side,
    session_settings,
    run_concurrently,
    repartition_small_input,
)

# A rebuild consists of many short Spark jobs, so several must run at once to keep a cluster busy.
MAX_CONCURRENT_REBUILDS = 8
# Concurrent rebuilds already saturate the cores, so a small shuffle doesn't need one partition per core.
_COALESCE_BY_SIZE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}


def backfill_intermediate_states(
    attempt: Attempt, workspace: Workspace, decisions: DataFrame, params: Params
) -> None:
    """Record a version and register a model, in order, for each intermediate state of the raw dataset in a drain.

    The final state is the current raw dataset, which record_version and build_and_serve handle.
    """
    files = files_by_batch(attempt, workspace, decisions)
    history = attempt.decide_rows("history", lambda: _history(files, decisions))
    if states := _get_intermediate_states(history):
        run_concurrently(
            workspace.spark,
            lambda: _record_versions(attempt, workspace, history, states),
            lambda: _register_models(
                attempt, workspace, files, history, states, trainer_for(params)
            ),
        )


def _history(files: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the files_by_batch listing with a validity range for each file.

    A file is in the raw dataset after each batch from `since` to `until`, inclusive.
    """
    first_batch, last_batch = decisions.agg(
        F.min("batch_no"), F.max("batch_no")
    ).first()
    later_batches_window = (
        Window.partitionBy("path")
        .orderBy("batch_no")
        .rangeBetween(1, Window.unboundedFollowing)
    )
    replaced_by = F.min("batch_no").over(later_batches_window)
    validity_cols = {
        "since": greatest("batch_no", lit(first_batch)),
        "until": coalesce(replaced_by - 1, lit(last_batch)),
        "replaced": isnotnull(replaced_by),
    }
    return files.drop("content").withColumns(validity_cols).filter("since <= until")


def _as_of_batch(df: DataFrame, batch_no: int) -> DataFrame:
    return df.filter(f"since <= {batch_no:d} AND until >= {batch_no:d}")


def _get_intermediate_states(history: DataFrame) -> list[Row]:
    """Return batch_no and the summarize_listing columns for every state except the last.

    A batch that changed no files adds no state.
    """
    listings = repartition_small_input(history).withColumn(
        "batch_no", explode(sequence("since", "until"))
    )
    summaries = sorted(summarize_listing(listings, "batch_no").collect())
    return [
        next(group) for _, group in groupby(summaries, lambda state: state.fingerprint)
    ][:-1]


def _record_versions(
    attempt: Attempt, workspace: Workspace, history: DataFrame, states: list[Row]
) -> None:
    """Record a dataset version for each state.

    As in record_version, listings are written last, and a state matching the last recorded one reuses its version.
    """

    def get_first_version() -> int:
        recorded_summary = summarize_listing(workspace.listing.read()).first()
        return workspace.listing.last_number() + (
            recorded_summary.fingerprint != states[0].fingerprint
        )

    last_recorded_version = workspace.listing.last_number()
    versioned_states = enumerate(
        states, attempt.decide("first_version", get_first_version)
    )
    pending = {
        version: state
        for version, state in versioned_states
        if version > last_recorded_version
    }
    rows = (
        {
            "version": version,
            "recorded_at": datetime.now(UTC),
            **pending[version].asDict(),
        }
        for version in pending
    )
    workspace.versions.upsert(create_local_df(workspace.spark, rows, VERSIONS_SCHEMA))
    for version, state in pending.items():
        workspace.listing.replace(
            _as_of_batch(history, state.batch_no), tag=f"version-{version}"
        )


def _build_training_inputs(
    workspace: Workspace, files: DataFrame, history: DataFrame, trainer: Trainer
) -> DataFrame:
    """Return path, label, input, since and until for each valid file in the history.

    Replaced files aren't in the processed dataset, so they are preprocessed separately.
    """
    processed = ProcessedSet(workspace, trainer.params.image_size)
    processed.refresh()
    replaced_keys = materialise_join_side(
        history.filter("replaced").select("path", "batch_no")
    )
    replaced = processed.process(
        class_files(files.join(replaced_keys, ["path", "batch_no"], "left_semi"))
    )

    def to_valid_inputs(df: DataFrame, *key_cols: str) -> DataFrame:
        valid = df.filter(isnull("fault") & has_image_extension())
        return to_inputs(trainer, valid.select(*key_cols, "label", "picture"))

    current = to_valid_inputs(processed.table.read(), "path").join(
        history.filter("NOT replaced"), "path"
    )
    superseded = to_valid_inputs(materialise(replaced), "path", "batch_no").join(
        history, ["path", "batch_no"]
    )
    return (
        current.unionByName(superseded)
        .select("path", "label", "input", "since", "until")
        .hint("rebalance")
    )


def _register_models(
    attempt: Attempt,
    workspace: Workspace,
    files: DataFrame,
    history: DataFrame,
    states: list[Row],
    trainer: Trainer,
) -> None:
    """Build the models concurrently, then load each from its run and register them in batch order."""
    inputs = attempt.decide_rows(
        "inputs", lambda: _build_training_inputs(workspace, files, history, trainer)
    )

    def build_model(state: Row) -> str:
        state_inputs = _as_of_batch(inputs, state.batch_no)
        folder = attempt.folder / "builds" / state.fingerprint
        with ExitStack() as cleanup:

            def with_inputs(manifest: DataFrame) -> DataFrame:
                examples = (
                    state_inputs.select("path", "input")
                    .join(materialise_join_side(manifest), "path")
                    .persist()
                )
                cleanup.callback(examples.unpersist)
                return examples

            prepared = Prepared(
                state.fingerprint,
                lambda: state_inputs,
                with_inputs,
                folder,
                folder / "manifests",
            )
            return required(
                build_from(prepared, trainer, workspace.tracker)
            ).model.run_id

    def register_model(run_id_future: Future[str]) -> int:
        trained = load_trained(trainer, Run(workspace.tracker, run_id_future.result()))
        return workspace.registry.register(trained.model).version

    pending = [
        state for state in states if not attempt.recall(f"version-{state.batch_no}")
    ]
    deduped = {state.fingerprint: state for state in pending}
    with session_settings(workspace.spark, _COALESCE_BY_SIZE_CONF), ThreadPoolExecutor(
        MAX_CONCURRENT_REBUILDS
    ) as pool:
        try:
            wrap_target = inheritable_thread_target(workspace.spark)
            futures = {
                fingerprint: pool.submit(wrap_target(build_model), state)
                for fingerprint, state in deduped.items()
            }
            for state in pending:
                attempt.decide(
                    f"version-{state.batch_no}",
                    partial(register_model, futures[state.fingerprint]),
                )
        finally:
            pool.shutdown(cancel_futures=True)
