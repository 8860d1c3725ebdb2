"""Monitoring queries: metric scrapes, counters and dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hairline.operators import panels
from hairline.operators.exposition import label_set, label_text
from hairline.plans import monitoring
from hairline.plans.workspace import Workspace
from hairline.sources.files import Location
from hairline.sources.inputs import read_table

SERIES_SAMPLES_SQL = """
WITH samples AS (
    SELECT metric, job, instance,
        array_to_string([e.key || '=' || e.value FOR e IN coalesce(list_sort(map_entries(labels)), [])], ',')
            AS label_text,
        ts, epoch_us(ts) AS us, max(reading) AS reading
    FROM metric_samples WHERE isfinite(reading) GROUP BY ALL
)
SELECT *, lag(us) OVER series AS prior_us, lag(reading) OVER series AS prior_reading,
    coalesce(if(reading < prior_reading, reading, reading - prior_reading), 0) AS growth
FROM samples WINDOW series AS (PARTITION BY metric, job, instance, label_text ORDER BY us)
"""

# Explode each sample matching the condition into one row per whole minute t whose window contains it.
WINDOWED_SAMPLES_SQL = f"""
SELECT *, to_timestamp(t // 1000000) AS eval_at FROM (
    SELECT *, unnest(range((us + 59999999) // 60000000 * 60000000, us + {{seconds}} * 1000000::BIGINT, 60000000)) AS t
    FROM ({SERIES_SAMPLES_SQL}) WHERE {{condition}}
)
"""

INCREASES_SQL = f"""
WITH windows AS (
    SELECT job, instance, label_text, eval_at, arg_min(reading, us) AS opening, count(*) - 1 AS pairs,
        arg_max(reading, us) - opening
            + sum(if(reading < prior_reading AND t - prior_us < {{seconds}} * 1e6, prior_reading, 0)) AS rise,
        max(us) - min(us) AS span, {{seconds}} * 1000000::BIGINT - max(t - us) AS start_gap, min(t - us) AS end_gap
    FROM ({WINDOWED_SAMPLES_SQL}) GROUP BY job, instance, label_text, eval_at HAVING count(*) > 1
)
SELECT *, if(10 * start_gap * pairs >= 11 * span, span / pairs / 2, start_gap) AS early,
    if(10 * end_gap * pairs >= 11 * span, span / pairs / 2, end_gap) AS late,
    rise * (span + late + if(rise > 0 AND opening >= 0, least(early, span * opening / rise), early)) / span AS increase
FROM windows
"""


def scrape_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw metric scrapes into a table and read the samples back."""
    lines = monitoring.ScrapedLines(Workspace.scratch(spark, "scrapes"))
    lines.load(read_table(spark, folder, "metric_scrapes"))
    labels = label_text(label_set()).alias("label_text")
    return lines.samples().select(
        "scrape_id", "line_no", "job", "instance", "metric", labels, "ts", "reading"
    )


SCRAPED_SAMPLES_SQL = r"""
WITH pages AS (SELECT DISTINCT *, string_split(body, chr(10)) AS lines FROM metric_scrapes),
lines AS (SELECT *, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM pages),
matches AS (
    SELECT *, regexp_extract(trim(line, ' ' || chr(9)),
            '^([a-zA-Z_:][\w:]*)(?:\{(.*)\})?[ \t]+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|NaN|[-+]Inf)'
                || '(?:[ \t]+(-?\d+))?$', ['name', 'pairs', 'number', 'millis']) AS part
    FROM lines
), pairs AS (
    SELECT *, regexp_extract_all(part.pairs, '([a-zA-Z_]\w*)="((?:[^"\\]|\\.)*)"', 1) AS keys,
        regexp_extract_all(part.pairs, '([a-zA-Z_]\w*)="((?:[^"\\]|\\.)*)"', 2) AS quoted
    FROM matches
)
SELECT scrape_id, line_no, job, instance, part.name AS metric,
    array_to_string([
        key || '=' || array_to_string([
            replace(replace(piece, '\n', chr(10)), '\"', '"')
            FOR piece IN string_split(quoted[list_position(keys, key)], '\\')
        ], '\') FOR key IN list_sort(keys)
    ], ',') AS label_text,
    coalesce(make_timestamptz(try_cast(part.millis AS BIGINT) * 1000), ts) AS ts, part.number::DOUBLE AS reading
FROM pairs
WHERE part.name != '' AND len(keys) = len(list_distinct(keys))
    AND (part.millis = '' OR try_cast(part.millis || '000' AS BIGINT) IS NOT NULL)
    AND regexp_full_match(part.pairs, '([a-zA-Z_]\w*="([^"\\]|\\[\\"n])*"(,|$))*')
"""


def request_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each replica's four counters from the request log and publish them in exposition format."""
    return monitoring.publish_counters(
        read_table(spark, folder, "api_requests"), Location.scratch(spark, "counters")
    )


REQUEST_COUNTERS_SQL = """
SELECT instance, count(*) FILTER (route = '/predict/') AS inference_requests_total,
    count(*) FILTER (route = '/predict/' AND model_status = 200) AS successful_predictions_total,
    inference_requests_total - successful_predictions_total AS failed_predictions_total,
    count(*) FILTER (route = '/feedback/') AS feedbacks_total
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY instance
"""


def disk_io_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each disk's I/O time per second over a five-minute sliding window."""
    return panels.DISK_IO_RATE.points(read_table(spark, folder, "metric_samples"))


DISK_IO_RATE_SQL = f"""
SELECT job, instance, label_text, eval_at, increase / 300 AS rate
FROM ({INCREASES_SQL.format(seconds=300, condition="metric = 'node_disk_io_time_seconds_total'")})
"""


def cpu_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CPU usage per host and minute from the last two samples of each idle counter."""
    return panels.CPU_USAGE.points(read_table(spark, folder, "metric_samples"))


IDLE_COUNTERS_SQL = (
    "metric = 'node_cpu_seconds_total' AND 'mode=idle' IN string_split(label_text, ',')"
)

CPU_USAGE_SQL = f"""
SELECT instance, eval_at, count(*) AS n_series, 100 - 100 * avg(idle) AS cpu_pct
FROM (
    SELECT job, instance, label_text, eval_at, arg_max(growth / ((us - prior_us) / 1e6), us) AS idle
    FROM ({WINDOWED_SAMPLES_SQL.format(seconds=300, condition=IDLE_COUNTERS_SQL)})
    GROUP BY ALL HAVING count(*) > 1
)
GROUP BY ALL
"""


def requests_last_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute requests per job over a one-hour sliding window."""
    return panels.REQUESTS_LAST_HOUR.points(read_table(spark, folder, "metric_samples"))


REQUESTS_LAST_HOUR_SQL = f"""
SELECT job, eval_at, count(*) AS n_series, sum(increase) AS requests
FROM ({INCREASES_SQL.format(seconds=3600, condition="metric = 'promhttp_metric_handler_requests_total'")})
GROUP BY ALL
"""


def http_request_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute requests per second for each job at one-minute intervals."""
    return panels.HTTP_REQUEST_RATE.points(read_table(spark, folder, "metric_samples"))


HTTP_REQUEST_RATE_SQL = f"""
SELECT job, eval_at, count(*) AS n_series, sum(increase) / 60 AS rate
FROM ({INCREASES_SQL.format(seconds=60, condition="metric = 'promhttp_metric_handler_requests_total'")})
GROUP BY ALL
"""


def memory_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of memory in use per host and minute."""
    return panels.MEMORY_USAGE.points(read_table(spark, folder, "metric_samples"))


MEMORY_USAGE_SQL = f"""
WITH gauges AS (
    SELECT metric, job, instance, label_text, eval_at, arg_max(reading, us) AS bytes
    FROM ({WINDOWED_SAMPLES_SQL.format(seconds=300, condition="starts_with(metric, 'node_memory')")}) GROUP BY ALL
)
SELECT job, instance, label_text, eval_at, 100 * (1 - available.bytes / nullif(total.bytes, 0)) AS memory_pct
FROM gauges available JOIN gauges total USING (job, instance, label_text, eval_at)
WHERE available.metric = 'node_memory_MemAvailable_bytes' AND total.metric = 'node_memory_MemTotal_bytes'
"""


def service_counter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service counter's latest value at one-minute intervals, with a five-minute lookback."""
    return panels.SERVICE_COUNTERS.points(read_table(spark, folder, "metric_samples"))


SERVICE_COUNTERS_SQL = """
metric IN ('inference_requests_total', 'successful_predictions_total', 'failed_predictions_total', 'feedbacks_total')
"""

COUNTER_SERIES_SQL = f"""
SELECT metric, job, instance, label_text, eval_at, max(ts) AS sampled_at, arg_max(reading, us) AS reading
FROM ({WINDOWED_SAMPLES_SQL.format(seconds=300, condition=SERVICE_COUNTERS_SQL)}) GROUP BY ALL
"""


def panel_last_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value and threshold colour of the memory gauge and the four service counters."""
    return panels.last_values(read_table(spark, folder, "metric_samples"))


LAST_VALUES_SQL = f"""
SELECT metric AS panel, job, instance, label_text, arg_max(reading, us) AS latest_value,
    if(latest_value >= 80, 'red', 'green') AS band
FROM ({SERIES_SAMPLES_SQL}) WHERE {SERVICE_COUNTERS_SQL} GROUP BY metric, job, instance, label_text
UNION ALL
SELECT 'memory_usage', job, instance, label_text, arg_max(memory_pct, eval_at) AS used,
    CASE WHEN used >= 100 THEN 'red' WHEN used >= 75 THEN 'orange' WHEN used >= 50 THEN 'yellow' ELSE 'green' END
FROM ({MEMORY_USAGE_SQL}) WHERE memory_pct IS NOT NULL GROUP BY job, instance, label_text
"""


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each counter's resets and compute its total increase across them."""
    return panels.counter_resets(read_table(spark, folder, "metric_samples"))


COUNTER_RESETS_SQL = f"""
SELECT metric, job, instance, label_text, count(*) AS n_samples,
    count(*) FILTER (reading < prior_reading) AS n_resets, max(ts) FILTER (reading < prior_reading) AS last_reset_at,
    sum(growth) AS total_growth
FROM ({SERIES_SAMPLES_SQL}) WHERE ends_with(metric, '_total') GROUP BY ALL
"""


def hourly_inference_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed and flagged predictions per replica and hour."""
    return panels.hourly_failures(read_table(spark, folder, "metric_samples"))


HOURLY_FAILURES_SQL = f"""
SELECT instance, to_timestamp(us // 3600000000 * 3600) AS hour_start,
    sum(if(metric = 'inference_requests_total', growth, 0)) AS requests,
    sum(if(metric = 'successful_predictions_total', growth, 0)) AS successes,
    sum(if(metric = 'feedbacks_total', growth, 0)) AS feedbacks,
    requests - successes AS failures, failures / nullif(requests, 0) AS failure_share
FROM ({SERIES_SAMPLES_SQL}) WHERE {SERVICE_COUNTERS_SQL} AND metric != 'failed_predictions_total'
GROUP BY instance, hour_start
"""


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write all nine panels over the full history, then summarise each stored series."""
    workspace = Workspace.scratch(spark, "dashboard")
    return panels.summarize_lines(
        monitoring.refresh_dashboard(
            workspace, read_table(spark, folder, "metric_samples")
        )
    )


DASHBOARD_PANELS_SQL = f"""
WITH points (panel, job, instance, label_text, eval_at, height) AS (
    SELECT 'disk_io_rate', * FROM ({DISK_IO_RATE_SQL})
    UNION ALL SELECT 'memory_usage', * FROM ({MEMORY_USAGE_SQL})
    UNION ALL SELECT 'cpu_usage', '', instance, '', eval_at, cpu_pct FROM ({CPU_USAGE_SQL})
    UNION ALL SELECT 'requests_last_hour', job, '', '', eval_at, requests FROM ({REQUESTS_LAST_HOUR_SQL})
    UNION ALL SELECT 'http_request_rate', job, '', '', eval_at, rate FROM ({HTTP_REQUEST_RATE_SQL})
    UNION ALL SELECT * EXCLUDE (sampled_at) FROM ({COUNTER_SERIES_SQL})
)
FROM points WHERE height IS NOT NULL
"""

DASHBOARD_SERIES_SUMMARY_SQL = f"""
SELECT panel, job, instance, label_text, count(*) AS points, avg(height) AS mean_value, max(height) AS max_value,
    max(eval_at) AS last_at, arg_max(height, eval_at) AS latest_value
FROM ({DASHBOARD_PANELS_SQL}) GROUP BY ALL
"""
