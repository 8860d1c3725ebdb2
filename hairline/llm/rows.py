"""Helpers for passing a caller's columns through an operator without name collisions with its internal columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap_row(rows: DataFrame, **derived_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add the derived columns alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in derived_columns.items()),
    )


def unwrap_row(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append the new columns, dropping any existing columns of the same name."""
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: col("row")[name] for name in passthrough_names} | dict(new_columns)
    return rows.select([column.alias(name) for name, column in columns.items()])
