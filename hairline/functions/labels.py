"""Class labels and the column expressions that derive them from file paths or scores."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

LABELS = (0, 1)
# Folder, class name and display text, indexed by label.
CLASS_FOLDERS = ("negative", "positive")
CLASS_NAMES = ("Negative", "Positive")
DISPLAY_TEXTS = ("No Crack Detected !!", "Crack Detected !")

SPLITS = ("train", "val", "test")
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")
THRESHOLD = 0.5


def map_label(label: Column, values: Sequence) -> Column:
    """Map label 0 to values[0], label 1 to values[1], and anything else to null."""
    return when(label == 0, lit(values[0])).when(label == 1, lit(values[1]))


def class_name(label: Column) -> Column:
    return map_label(label, CLASS_NAMES)


def predicted_label(score: Column) -> Column:
    """Return 1 if the score is strictly above the threshold; a score equal to it predicts no crack."""
    return (score > THRESHOLD).cast("int")


def label_from_flag(prediction: Column) -> Column:
    """Return the label implied when a user flags a prediction as wrong."""
    return 1 - prediction


def file_name(path: Column | str = "path") -> Column:
    return substring_index(path, "/", -1)


def extension(path: Column | str = "path") -> Column:
    """Return the lowercase file extension including the dot, or an empty string if there is none."""
    return lower(regexp_extract(path, r"\.[^./]*+\z", 0))


def has_image_extension(path: Column | str = "path") -> Column:
    return extension(path).isin(*IMAGE_EXTENSIONS)


def is_in_folder(folder: str) -> Column:
    """Check whether the file is directly in the folder ("" for the root). The prefix filter allows predicate pushdown."""
    prefix = f"{folder}/" if folder else ""
    return col("path").startswith(prefix) & col("path").rlike(
        rf"\A{re.escape(prefix)}[^/]++\z"
    )


def label_from_folder(root: str = "", folders: Sequence[str] = CLASS_FOLDERS) -> Column:
    """Return the label of a file directly in a class folder under root, or null for any other path."""
    return when(is_in_folder(root + folders[0]), 0).when(
        is_in_folder(root + folders[1]), 1
    )


def class_files(
    files_df: DataFrame, root: str = "", folders: Sequence[str] = CLASS_FOLDERS
) -> DataFrame:
    """Filter to files directly in the class folders under root and add a label column."""
    negative_folder, positive_folder = (root + folder for folder in folders)
    class_files_df = files_df.filter(
        is_in_folder(negative_folder) | is_in_folder(positive_folder)
    )
    return class_files_df.withColumn(
        "label", col("path").startswith(f"{positive_folder}/").cast("int")
    )


def class_path(label: Column, name: Column, root: str = "") -> Column:
    return concat(
        map_label(label, [f"{root}{folder}/" for folder in CLASS_FOLDERS]), name
    )
