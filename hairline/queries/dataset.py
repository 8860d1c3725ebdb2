"""Queries that ingest, profile, version, cap and split the labelled dataset."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, posexplode

from hairline.functions.labels import class_files
from hairline.operators import batching, profiling, sampling, versioning
from hairline.plans import curation, feedback, ingest, preprocess, publishing
from hairline.plans.archive import Archive
from hairline.plans.workspace import Workspace
from hairline.queries.feedback import ORDERED_QUEUE_SQL
from hairline.runtime import create_local_df, materialise, run_concurrently
from hairline.sources.files import Location
from hairline.sources.inputs import read_table
from hairline.sources.manifests import read_manifests

LANDING_ROOT = "landing/"
# The default per-class cap, and one low enough to take effect on a small dataset.
KEEP_COUNTS = (curation.KEEP_COUNT, 200)

CLASS_FILES_SQL = """
SELECT *, starts_with(path, 'positive/')::INT AS label
FROM raw_images WHERE regexp_full_match(path, '(positive|negative)/[^/]+')
"""

# Offsets are in hex digits. JPEG segments are parsed up to the first scan; a PNG header must pass its CRC-32 check.
PICTURE_SIZES_SQL = """
WITH RECURSIVE files AS (SELECT path, hex(content) AS h FROM raw_images),
segments AS (
    SELECT path, h, 5 AS place, '' AS marker, NULL::INT AS width, NULL::INT AS height FROM files WHERE h LIKE 'FFD8FF%'
    UNION ALL
    SELECT path, h, place + 4 + 2 * ('0x' || h[place + 4:place + 7])::INT, h[place:place + 3],
        if(regexp_full_match(h[place:place + 3], 'FFC[^48C]'), ('0x0' || h[place + 14:place + 17])::INT, width),
        if(regexp_full_match(h[place:place + 3], 'FFC[^48C]'), ('0x0' || h[place + 10:place + 13])::INT, height)
    FROM segments WHERE marker != 'FFDA' AND place + 7 <= length(h) AND h[place:place + 1] = 'FF'
)
SELECT path, width, height FROM segments WHERE marker = 'FFDA' AND place <= length(h) + 1 AND width > 0 AND height > 0
UNION ALL
SELECT path, try_cast('0x' || h[33:40] AS INT), try_cast('0x' || h[41:48] AS INT) FROM files
WHERE CASE WHEN h LIKE '89504E470D0A1A0A0000000D49484452%' AND length(h) >= 66 THEN
    xor(4294967295, ('0x' || h[59:66])::BIGINT) = list_reduce(
        [(('0x' || h[25 + i // 8 * 2:26 + i // 8 * 2])::BIGINT >> (i % 8)) & 1 FOR i IN range(136)],
        lambda crc, digit: xor(crc >> 1, 3988292384 * (xor(crc, digit) & 1)), 4294967295) END
"""

SIZED_CLASS_FILES_SQL = (
    f"SELECT * FROM ({CLASS_FILES_SQL}) LEFT JOIN ({PICTURE_SIZES_SQL}) USING (path)"
)


def landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a raw dataset from the staged download and list the files written."""
    workspace = Workspace.scratch(spark, "landing")
    ingest.load_download(
        workspace, read_table(spark, folder, "staged_images"), LANDING_ROOT
    )
    return versioning.with_checksums(workspace.raw.read()).select(
        "path", "label", "size_bytes", "content_md5"
    )


LANDED_FILES_SQL = """
SELECT lower(split_part(path, '/', 2)) || '/' || split_part(path, '/', 3) AS path,
    starts_with(path, 'landing/Positive/')::INT AS label,
    octet_length(content) AS size_bytes, md5(content) AS content_md5
FROM staged_images WHERE regexp_full_match(path, 'landing/(Positive|Negative)/[^/]+')
"""


def dataset_version(spark: SparkSession, folder: str) -> DataFrame:
    """Record the raw dataset as a new version if it differs from the tracked one, and summarise both."""
    check = ingest.record_version(
        Workspace.scratch(spark, "version", folder, "raw", "listing")
    )
    rows = [
        {"snapshot": "tracked", "changed": False, **check.tracked},
        {"snapshot": "current", "changed": check.changed, **check.current},
    ]
    schema = "snapshot string, nfiles bigint, total_bytes bigint, fingerprint string, changed boolean"
    return create_local_df(spark, rows, schema)


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job on the existing raw dataset, and separately as a bootstrap from the download."""

    def run_scenario(scenario: str, *components: str) -> dict:
        workspace = Workspace.scratch(spark, "ingest", folder, *components)
        download = read_table(spark, folder, "staged_images")
        result = ingest.ingest(
            workspace, download, workspace.queue, download_root=LANDING_ROOT
        )
        counts = {
            "promoted": result.promoted,
            "queue_left": result.queue_left,
            "versioned": result.version is not None,
        }
        return {"scenario": scenario, **counts, **result.profile}

    rows = run_concurrently(
        spark,
        partial(run_scenario, "existing", "queue", "raw"),
        partial(run_scenario, "bootstrap", "queue"),
    )
    schema = (
        "scenario string, promoted bigint, queue_left bigint, versioned boolean, positive_samples bigint, "
        "negative_samples bigint, total_bytes bigint, avg_width int, avg_height int"
    )
    return create_local_df(spark, rows, schema)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files added, deleted or modified since the tracked version."""
    current = versioning.with_checksums(read_table(spark, folder, "raw_images"))
    return versioning.diff_listings(read_table(spark, folder, "tracked_files"), current)


LISTING_CHANGES_SQL = """
SELECT path,
    CASE WHEN content_md5 IS NULL THEN 'added' WHEN content IS NULL THEN 'deleted' ELSE 'modified' END AS change_type,
    content_md5 AS old_md5, tracked_files.size_bytes AS old_size,
    md5(content) AS new_md5, octet_length(content) AS new_size
FROM tracked_files FULL JOIN raw_images USING (path) WHERE content_md5 IS DISTINCT FROM md5(content)
"""


def image_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the raw dataset with its label, extension, format and image dimensions."""
    return profiling.build_inventory(read_table(spark, folder, "raw_images"))


INVENTORY_SQL = rf"""
SELECT path, string_split(path, '/')[-1] AS file_name, label, ['Negative', 'Positive'][label + 1] AS class_name,
    lower(regexp_extract(file_name, '\.[^.]*$')) AS extension, extension IN ('.jpg', '.jpeg', '.png') AS listed,
    octet_length(content) AS size_bytes,
    CASE WHEN hex(content) LIKE 'FFD8FF%' THEN 'jpeg' WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'png'
        ELSE 'other' END AS image_format,
    width, height
FROM raw_images
LEFT JOIN (SELECT path, label FROM ({CLASS_FILES_SQL})) USING (path) LEFT JOIN ({PICTURE_SIZES_SQL}) USING (path)
"""


def invalid_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class files that can't be used for training, each with its rejection reason."""
    return profiling.validate_class_files(
        read_table(spark, folder, "raw_images")
    ).filter("reason IS NOT NULL")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files per class, largest class first."""
    return profiling.class_distribution(read_table(spark, folder, "raw_images"))


CLASS_DISTRIBUTION_SQL = f"""
SELECT label, ['Negative', 'Positive'][label + 1] AS class_name, count(*) AS n_files,
    (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS bar_position
FROM ({CLASS_FILES_SQL}) GROUP BY label
"""


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered lines of the profile report: class counts, class ratio and image dimensions."""
    profile = profiling.profile_dataset(read_table(spark, folder, "raw_images"))
    lines = profile.select(
        posexplode(profiling.format_report_lines()).alias("place", "line")
    )
    return lines.selectExpr("place + 1 AS line_no", "line")


PROFILE_LINES_SQL = f"""
WITH report AS (
    SELECT [
        'Total Samples: ' || count(*),
        'Positive Samples: ' || count(*) FILTER (label = 1),
        'Negative Samples: ' || count(*) FILTER (label = 0),
        'Positive/Negative Ratio: '
            || round(count(*) FILTER (label = 1) / (greatest(count(*) FILTER (label = 0), 1) + 1e-5), 2),
        'Avg Width: ' || sum(width) // count(width), 'Avg Height: ' || sum(height) // count(height),
        'Min Width: ' || min(width), 'Max Width: ' || max(width),
        'Min Height: ' || min(height), 'Max Height: ' || max(height)
    ] AS lines
    FROM ({SIZED_CLASS_FILES_SQL})
)
SELECT * FROM (SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM report)
WHERE line IS NOT NULL
"""


def dimension_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-bin histograms of image width and height."""
    return profiling.dimension_histogram(read_table(spark, folder, "raw_images"))


DIMENSION_HISTOGRAM_SQL = f"""
WITH sides AS (
    SELECT unnest(['width', 'height']) AS dimension, unnest([width, height])::DOUBLE AS pixels
    FROM ({SIZED_CLASS_FILES_SQL}) WHERE width IS NOT NULL
), ranges AS (
    SELECT dimension, if(min(pixels) = max(pixels), 0.5, 0) AS margin, min(pixels) - margin AS lo,
        max(pixels) + margin AS hi, unnest(range(20))::INT AS bin_no
    FROM sides GROUP BY dimension
), bins AS (
    SELECT dimension, bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
        lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge
    FROM ranges
)
SELECT dimension, bin_no, lower_edge, upper_edge,
    count(*) FILTER (pixels >= lower_edge AND (pixels < upper_edge OR bin_no = 19)) AS n_files
FROM bins JOIN sides USING (dimension) GROUP BY ALL
"""


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of file size, width and height per class."""
    return profiling.size_quantiles(read_table(spark, folder, "raw_images"))


def class_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample up to nine files per class."""
    return sampling.sample_per_class(
        class_files(read_table(spark, folder, "raw_images"))
    )


def cap_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cap both classes at each of the KEEP_COUNTS independently, and return every file's destination."""

    def apply_cap(keep_count: int) -> DataFrame:
        workspace = Workspace.scratch(spark, "cap", folder, "raw")
        return curation.cap_classes(workspace, keep_count).select(
            lit(keep_count).alias("keep_count"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(apply_cap, count) for count in KEEP_COUNTS)),
    )


def export_curated_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the feedback backlog, cap the classes at each of the KEEP_COUNTS in turn, and list each export."""
    workspace = Workspace.scratch(spark, "curate", folder, "raw", "queue")
    feedback.drain(workspace)

    def cap_and_export(keep_count: int) -> DataFrame:
        curation.cap_classes(workspace, keep_count)
        files = publishing.export_collections(
            workspace, workspace.root / "export", ["raw", "holding"]
        )
        class_counts = files.groupBy("label").agg(
            expr("count_if(collection = 'raw') AS class_kept")
        )
        return files.join(broadcast(class_counts), "label").selectExpr(
            *(
                f"{keep_count:d} AS keep_count",
                "label",
                "file_name",
                "collection",
                "class_kept",
            ),
            "bigint(octet_length(content)) AS size_bytes",
            "md5(content) AS content_md5",
        )

    return reduce(
        DataFrame.union,
        (materialise(cap_and_export(keep_count)) for keep_count in KEEP_COUNTS),
    )


def dataset_archive_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw dataset before and after one promotion, then restore each version and list its files."""
    workspace = Workspace.scratch(spark, "archive", folder, "raw", "queue")
    archive = Archive(workspace.root / "archive")
    archive.push(workspace.raw.read())
    feedback.promote(workspace)
    latest_version = archive.push(workspace.raw.read())

    def restore_version(version: int) -> DataFrame:
        files = versioning.with_checksums(
            archive.restore(version, workspace.root / f"restored-{version}")
        )
        joined = files.join(
            archive.listing(version).select("path", "stored_by"), "path"
        )
        return joined.selectExpr(
            f"{version:d} AS version_no",
            "path",
            "size_bytes",
            "content_md5",
            "stored_by",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(restore_version, n + 1) for n in range(latest_version))
        ),
    )


PROMOTED_FILES_SQL = f"""
SELECT target AS path, arg_max(image_data, place) AS content FROM ({ORDERED_QUEUE_SQL})
WHERE queued >= 100 AND place <= 100 AND target IS NOT NULL GROUP BY target
"""

ARCHIVED_FILES_SQL = f"""
WITH promoted AS ({PROMOTED_FILES_SQL}), versions AS (
    SELECT 1 AS version_no, path, content FROM raw_images
    UNION ALL
    SELECT 2, * FROM (SELECT path, content FROM raw_images ANTI JOIN promoted USING (path) UNION ALL FROM promoted)
    WHERE EXISTS (FROM promoted EXCEPT SELECT path, content FROM raw_images)
)
SELECT version_no, path, octet_length(content) AS size_bytes, md5(content) AS content_md5,
    min(version_no) OVER (PARTITION BY md5(content)) AS stored_by
FROM versions
"""


def refresh_picture_store(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the raw dataset, promote one batch and update the store. List each image as read back from the store.

    `stored_by` is 2 for images copied by the update, and `split_name` is null for images not yet in any manifest.
    """
    workspace = Workspace.scratch(spark, "picture-store", folder, "raw", "queue")
    workspace.raw_by_path()
    feedback.promote(workspace)
    store = workspace.raw_by_path()
    splits = read_table(spark, folder, "split_manifest").select("path", "split_name")
    files = store.listed(
        store.listing().select("path", "stored_by").join(splits, "path", "left")
    )
    return versioning.with_checksums(files).select(
        "path", "split_name", "size_bytes", "content_md5", "stored_by"
    )


STORED_PICTURES_SQL = f"""
WITH copied AS (({PROMOTED_FILES_SQL}) EXCEPT SELECT path, content FROM raw_images), churn AS (
    SELECT count(*) + count(raw_images.path) > (SELECT count(*) FROM raw_images) AS filled_anew
    FROM copied LEFT JOIN raw_images USING (path)
), stored AS (
    SELECT path, content, 1 AS stored_by FROM raw_images ANTI JOIN copied USING (path)
    UNION ALL
    SELECT path, content, if((FROM churn), 1, 2) FROM copied
)
SELECT path, split_name, octet_length(content) AS size_bytes, md5(content) AS content_md5, stored_by
FROM stored LEFT JOIN split_manifest USING (path)
"""


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the valid files 80/10/10, stratified by class, then read back and return the manifests."""
    valid_files = profiling.validate_class_files(
        read_table(spark, folder, "raw_images")
    ).filter("reason IS NULL")
    target = Location.scratch(spark, "split")
    if not preprocess.split(valid_files, target):
        return create_local_df(spark, [], "path string, label int, split_name string")
    return read_manifests(spark, target.path).drop("line_no")


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest rows that would make a training run fail."""
    manifest, files = (
        read_table(spark, folder, name) for name in ("split_manifest", "raw_images")
    )
    return profiling.find_invalid_manifest_rows(manifest, files)


def ordered_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the val and test manifest rows to consecutive full batches."""
    held_out = read_table(spark, folder, "split_manifest").filter(
        "split_name IN ('val', 'test')"
    )
    batches = batching.assign_ordered_batches(held_out, ["split_name"], max_groups=2)
    return batches.select("path", "split_name", "label", "row_no", "batch_no")


ORDERED_BATCHES_SQL = """
SELECT path, split_name, label, row_number() OVER (PARTITION BY split_name ORDER BY line_no, path) AS row_no,
    if(row_no <= count(*) OVER (PARTITION BY split_name) // 32 * 32, (row_no - 1) // 32, NULL) AS batch_no
FROM split_manifest WHERE split_name IN ('val', 'test')
"""


def epoch_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Reshuffle the train split for each of three epochs and assign its rows to full batches."""
    train = (
        read_table(spark, folder, "split_manifest")
        .filter("split_name = 'train'")
        .select("path", "label")
    )
    return batching.assign_shuffled_batches(train, range(3)).select(
        "epoch", "path", "label", "row_no", "batch_no"
    )
