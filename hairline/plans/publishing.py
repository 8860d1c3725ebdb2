"""Publish image datasets for downstream tools, at stable paths and in formats that need no special library."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, octet_length, substring_index

from hairline.functions.decoding import decode_picture
from hairline.functions.labels import (
    LABELS,
    class_files,
    class_path,
    file_name,
    has_image_extension,
)
from hairline.functions.pictures import resize_image
from hairline.params import Params
from hairline.plans.preprocess import draw_manifest
from hairline.plans.workspace import HOLDING_ROOT, MISCLASSIFIED_ROOT, Workspace
from hairline.runtime import materialise, repartition_small_input, with_expensive_column
from hairline.sources.files import Location
from hairline.sources.folders import read_folder, read_images
from hairline.sources.manifests import publish_manifests
from hairline.sources.publishing import (
    claim,
    publication,
    publication_faults,
    write_files,
    writing,
)
from hairline.sources.writers import (
    IMAGE_CONTENT_COLUMN,
    LargeColumn,
    report_rejected_rows,
)

log = logging.getLogger(__name__)

# Maps each of the workspace's image collections to the parent of its class folders.
COLLECTIONS = {"raw": "", "holding": HOLDING_ROOT, "mistakes": MISCLASSIFIED_ROOT}
# Each collection's folder in the service's on-disk layout.
COLLECTION_FOLDERS = COLLECTIONS | {"raw": "raw_data/"}
PROCESSED_FOLDER = "processed"

_MAX_FILENAME_BYTES = 255


def _current_files(
    workspace: Workspace, collections: Sequence[str]
) -> Mapping[str, DataFrame]:
    if not collections or set(collections) - COLLECTIONS.keys():
        raise ValueError(f"Choose the sets from {', '.join(COLLECTIONS)}.")
    return {
        name: class_files(getattr(workspace, name).read(), COLLECTIONS[name])
        for name in collections
    }


def export_collections(
    workspace: Workspace,
    target: Location,
    collections: Sequence[str] = tuple(COLLECTIONS),
) -> DataFrame:
    """Overwrite the target with the collections' current class files, partitioned by collection and label.

    Return the export read back as plain Parquet: `collection`, `label`, `file_name` and `content`.
    """
    columns = "label", file_name().alias("file_name"), "content"
    datasets = _current_files(workspace, collections)
    files = reduce(
        DataFrame.union,
        (
            datasets[name].select(lit(name).alias("collection"), *columns)
            for name in datasets
        ),
    )
    with publication(target, "export of picture sets") as staging:
        partitions = [
            {"collection": name, "label": label}
            for name in datasets
            for label in LABELS
        ]
        staging.parquet("", files, partitions, IMAGE_CONTENT_COLUMN)
    return target.spark.read.parquet(target.path).select(files.columns)


def write_folders(
    workspace: Workspace,
    target: Location,
    collections: Sequence[str] = tuple(COLLECTIONS),
) -> dict:
    """Write the collections as individual files in class folders under COLLECTION_FOLDERS, including invalid images.

    Return the total number of `files` and the number `written`: reruns only write missing, truncated or changed files.
    Nothing is deleted, so a target containing a file that is no longer in the collections is rejected. Invalid file
    names are reported and skipped; any other failure raises an error.
    """
    datasets = _current_files(workspace, collections)
    name = file_name()
    with_paths = (
        datasets[key].withColumn(
            "file_path", class_path(col("label"), name, COLLECTION_FOLDERS[key])
        )
        for key in datasets
    )
    files = reduce(DataFrame.unionByName, with_paths)
    has_invalid_name = (
        name.isin(".", "..")
        | name.contains("\0")
        | (octet_length(name) > _MAX_FILENAME_BYTES)
    )

    claim(target, "picture folders")
    existing_files = read_folder(target).select(col("path").alias("file_path"))
    in_collections = concat(substring_index("file_path", "/", 1), lit("/")).isin(
        [COLLECTION_FOLDERS[key] for key in datasets]
    )
    if (
        orphan_file := existing_files.filter(in_collections)
        .join(files.select("file_path"), "file_path", "left_anti")
        .first()
    ):
        raise FileExistsError(
            f"{target / orphan_file.file_path} is in none of the sets. Write into an empty folder."
        )
    skipped_files = files.filter(has_invalid_name).select("path")
    report_rejected_rows(
        skipped_files,
        workspace.reports / "unwritable_names",
        "files have a name that can't be written",
    )
    uri = concat(lit(f"{target.address()}/"), "file_path").alias("address")
    with writing(target):
        return write_files(
            repartition_small_input(
                files.filter(~has_invalid_name).select(
                    uri, "content", array().alias("sources")
                )
            )
        )


def publish_training_set(
    raw: DataFrame | str, target: Location, params: Params = Params()
) -> dict:
    """Preprocess and split a raw dataset and return file counts. Overwrite these outputs under the target:

    - processed/label=N: Parquet with path, file_name, width, height and rgb of every valid class file.
    - train.csv, val.csv and test.csv: single files with the header path,label.
    - invalid_images.txt: the class files that are not valid images.
    """
    files = class_files(read_images(target.spark, raw))
    images = with_expensive_column(
        repartition_small_input(files),
        "picture",
        resize_image(decode_picture(), params.image_size),
    )
    pixels = images.filter("picture IS NOT NULL").select(
        "path", "label", file_name().alias("file_name"), "picture.*"
    )
    with publication(target, "training set") as staging:
        partitions = [{"label": label} for label in LABELS]
        large_column = LargeColumn("rgb", 3 * params.image_size**2)
        valid_files = staging.parquet(
            PROCESSED_FOLDER, pixels, partitions, large_column
        ).select("path", "label")
        publish_manifests(
            draw_manifest(valid_files.filter(has_image_extension()), params), staging
        )
        staging.text(
            "invalid_images.txt",
            files.select("path").join(valid_files, "path", "left_anti"),
        )
        counts = {"files": files.count(), "valid": valid_files.count()}
    if invalid_count := counts["files"] - counts["valid"]:
        log.warning(
            "%d class files are no valid pictures, see %s",
            invalid_count,
            target / "invalid_images.txt",
        )
    return counts


def verify_published(workspace: Workspace, target: Location) -> None:
    """Raise unless an export or training set, or a copy of one, matches the published output byte for byte."""
    mismatches = materialise(publication_faults(target))
    report = workspace.reports / "publication_faults"
    report_rejected_rows(mismatches, report, "files aren't as they were published")
    if first := mismatches.orderBy("path").first():
        raise OSError(
            f"{target / first.path} is {first.fault}. All faults are listed in {report}."
        )
