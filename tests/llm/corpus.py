"""Small test corpora. All words, names and numbers in them are synthetic."""

import random
from collections import Counter

import duckdb

from hairline.runtime import create_local_df, parse_schema
from tests.support.tables import collect_dicts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two\tWORDS \n",
    "no break and\x1cseparators\x85aren't spaces",
    "ÉCOLE İstanbul ẞ 😀 漢字かな \x00 end",
    "x" * 200_000,
    "la " * 40_000,
]


def create_df(spark, rows, schema):
    column_names = parse_schema(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = (
        (doc_id, text, None, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    )
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA)


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def make_edge_case_documents(first_id=1000):
    """Return rows covering the edge-case texts, an exact duplicate, an ID shared by two texts, and null IDs."""
    duplicate_row = (first_id - 1, random_text("twice", 60))
    shared_id_rows = [
        (first_id - 2, random_text("this", 50)),
        (first_id - 2, random_text("that", 50)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
        (None, random_text("nameless", 40)),
        (None, None),
    ]


def with_clashing_columns(df, *output_cols):
    """Add columns whose names collide with the operators' intermediate columns and the given output columns."""
    column_names = (
        "row",
        "key",
        "id",
        "node",
        "label",
        "size",
        "group",
        "count",
        "spans",
        "best",
        "left",
        "a.b",
        *output_cols,
    )
    return df.selectExpr(
        "*",
        *(
            f"'theirs' AS `{name}`"
            for name in dict.fromkeys(column_names)
            if name not in df.columns
        ),
    )


def to_row_counter(result, *columns):
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(
        tuple(row[column] for column in columns or row) for row in collect_dicts(result)
    )


def reference_component_ids(ids, has_edge):
    """Return the minimum ID in each row's connected component, by brute force over `has_edge(i, j)`."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for node in component:
                component += [
                    neighbor
                    for neighbor in range(len(ids))
                    if has_edge(node, neighbor) and neighbor not in component
                ]
            component_ids |= dict.fromkeys(
                component,
                min(
                    (ids[node] for node in component if ids[node] is not None),
                    default=None,
                ),
            )
    return [component_ids[node] for node in range(len(ids))]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
