"""Parquet table registration in the Spark catalog. Works with the session catalog; no external metastore is needed."""

from __future__ import annotations

import json

from hairline.runtime import parse_schema
from hairline.sources.files import Location


def create_table_if_not_exists(
    name: str, location: Location, schema: str, clauses: str = ""
) -> None:
    """Register an external table over a directory, so a new session can query its files without modifying them.

    Raises ValueError if a table with this name exists with a different location or schema.
    """
    spark = location.spark
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet {clauses} LOCATION :place"
    spark.sql(statement, {"name": name, "place": location.address()})
    metadata = json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )
    schema_matches = (
        spark.table(name).schema.simpleString() == parse_schema(schema).simpleString()
    )
    location_matches = (
        "location" in metadata
        and Location(spark, metadata["location"]).address() == location.address()
    )
    if not (schema_matches and location_matches):
        raise ValueError(f"The name {name} is taken by another table.")
    location.make_folder()
    spark.catalog.refreshTable(name)
