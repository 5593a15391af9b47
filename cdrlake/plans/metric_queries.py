"""Named monitoring queries over the metric samples of a folder.

Default grids: pod series are scraped every 30 s, so they are aligned hourly
with a 5-minute lookback; operator series are sparse counters, aligned every
6 hours with a one-day lookback and rated over two-day windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import metrics as m
from cdrlake.session import scratch_folder
from cdrlake.sources.sinks import write_parquet
from cdrlake.sources.tables import read_table

POD_GRID = m.Grid(dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.timedelta(hours=1))
POD_LOOKBACK = dt.timedelta(minutes=5)
OPERATOR_GRID = m.Grid(dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.timedelta(hours=6))
OPERATOR_LOOKBACK = dt.timedelta(days=1)
RATE_WINDOW = dt.timedelta(days=2)
STALE_AS_OF = dt.datetime(2025, 3, 20)
STALENESS = dt.timedelta(minutes=5)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def metric_select(spark: SparkSession, folder: str) -> DataFrame:
    return m.select_series(_samples(spark, folder), "pod_running",
                           equals={"role": "driver"}, matches={"namespace": "cdr-.*"})


def metric_resample(spark: SparkSession, folder: str) -> DataFrame:
    s = m.select_series(_samples(spark, folder), "jvm_heap_used_bytes")
    return m.resample(s, POD_GRID, POD_LOOKBACK)


def metric_sum(spark: SparkSession, folder: str) -> DataFrame:
    s = m.select_series(_samples(spark, folder), "pod_cpu_request_cores")
    return m.sum_by(m.resample(s, POD_GRID, POD_LOOKBACK), ["namespace", "role"])


def metric_difference(spark: SparkSession, folder: str) -> DataFrame:
    s = _samples(spark, folder)
    left = m.resample(m.select_series(s, "apps_submitted_total"), OPERATOR_GRID, OPERATOR_LOOKBACK)
    right = m.resample(m.select_series(s, "apps_succeeded_total"), OPERATOR_GRID, OPERATOR_LOOKBACK)
    return m.difference(left, right)


def metric_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = m.select_series(_samples(spark, folder), "apps_submitted_total")
    return m.rate(s, OPERATOR_GRID, RATE_WINDOW)


def metric_increase(spark: SparkSession, folder: str) -> DataFrame:
    s = m.select_series(_samples(spark, folder), "workqueue_adds_total")
    return m.increase(s, OPERATOR_GRID, RATE_WINDOW)


def metric_rate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return m.rate_ratio(_samples(spark, folder), "app_run_seconds_sum", "app_run_seconds_count",
                        OPERATOR_GRID, RATE_WINDOW)


def metric_histogram_quantile(spark: SparkSession, folder: str,
                              metric: str = "workqueue_queue_duration_seconds_bucket",
                              quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    sums = m.bucket_rate_sums(_samples(spark, folder), metric, OPERATOR_GRID, RATE_WINDOW,
                              ["controller"])
    return m.histogram_quantile(sums, quantiles, ["controller"])


def metric_last_value(spark: SparkSession, folder: str) -> DataFrame:
    return m.last_value(_samples(spark, folder), skip_nulls=False)


def metric_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return m.threshold(m.select_series(_samples(spark, folder), "workqueue_depth"))


def metric_label_values(spark: SparkSession, folder: str) -> DataFrame:
    return m.label_values(m.select_series(_samples(spark, folder), "pod_running"), "namespace")


def metric_series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return m.series_cardinality(_samples(spark, folder))


def metric_stale_series(spark: SparkSession, folder: str) -> DataFrame:
    return m.stale_series(_samples(spark, folder), STALE_AS_OF, STALENESS)


def metric_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated samples table and return it as written."""
    target = out or scratch_folder(spark, "metric_dedup") + "/metric_samples"
    write_parquet(m.dedup_samples(_samples(spark, folder)), target)
    return spark.read.parquet(target).select("metric", "labels", "ts", "value")


def metric_downsample(spark: SparkSession, folder: str) -> DataFrame:
    return m.downsample(_samples(spark, folder), dt.timedelta(hours=1))


def workload_report(spark: SparkSession, folder: str, namespaces: str = ".*") -> DataFrame:
    from cdrlake.plans.monitoring import workload_report as build
    return build(_samples(spark, folder), namespaces, POD_GRID, POD_LOOKBACK)


def controller_report(spark: SparkSession, folder: str) -> DataFrame:
    from cdrlake.plans.monitoring import controller_report as build
    return build(_samples(spark, folder), OPERATOR_GRID, OPERATOR_LOOKBACK, RATE_WINDOW)


# Expected-result SQL (DuckDB dialect), brute force over every grid time.
def _grid_sql(grid: m.Grid) -> str:
    return (f"SELECT UNNEST(generate_series(TIMESTAMP '{grid.start}', TIMESTAMP '{grid.end}', "
            f"INTERVAL {grid.step_us} MICROSECOND)) AS t")


def _resample_sql(metric: str, grid: m.Grid, lookback: dt.timedelta,
                  where: str | None = None) -> str:
    lb = m._micros(lookback)
    cond = where or f"metric = '{metric}'"
    return f"""
SELECT s.metric, s.labels, g.t AS ts, arg_max(s.value, s.ts) AS value
FROM (SELECT * FROM metric_samples WHERE {cond} AND value IS NOT NULL) s
JOIN ({_grid_sql(grid)}) g ON s.ts > g.t - INTERVAL {lb} MICROSECOND AND s.ts <= g.t
GROUP BY s.metric, s.labels, g.t
"""


def _label(name: str, col: str = "labels") -> str:
    return f"COALESCE(regexp_extract({col}, '(?:^|,){name}=([^,]*)', 1), '')"


def _rate_sql(metric_filter: str, grid: m.Grid, window: dt.timedelta) -> str:
    w = m._micros(window)
    ws = w / 1e6
    return f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples
           WHERE {metric_filter} AND value IS NOT NULL),
     o AS (SELECT s.*, g.t,
                  LAG(s.value) OVER (PARTITION BY s.metric, s.labels, g.t ORDER BY s.ts) AS pv
           FROM s JOIN ({_grid_sql(grid)}) g
             ON s.ts > g.t - INTERVAL {w} MICROSECOND AND s.ts <= g.t),
     a AS (SELECT metric, labels, t, COUNT(*) AS n, epoch(MIN(ts)) AS ft, epoch(MAX(ts)) AS lt,
                  arg_min(value, ts) AS fv,
                  SUM(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv
                           ELSE value END) AS inc,
                  epoch(t) AS te
           FROM o GROUP BY metric, labels, t HAVING COUNT(*) >= 2),
     b AS (SELECT *, lt - ft AS span, (lt - ft) / (n - 1) AS gap,
                  ft - (te - {ws}) AS head0, te - lt AS tail0 FROM a),
     c AS (SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
                  CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM b),
     d AS (SELECT *, CASE WHEN inc > 0 AND fv >= 0 THEN LEAST(head1, span * fv / inc)
                          ELSE head1 END AS head FROM c)
SELECT metric, labels, t AS ts, inc * (span + head + tail) / span / {ws} AS value FROM d
"""


METRIC_SELECT_SQL = f"""
SELECT * FROM metric_samples
WHERE metric = 'pod_running' AND {_label('role')} = 'driver'
  AND regexp_full_match({_label('namespace')}, 'cdr-.*')
"""

METRIC_RESAMPLE_SQL = _resample_sql("jvm_heap_used_bytes", POD_GRID, POD_LOOKBACK)

METRIC_SUM_SQL = f"""
WITH r AS ({_resample_sql('pod_cpu_request_cores', POD_GRID, POD_LOOKBACK)})
SELECT ts, concat_ws(',', CASE WHEN ns <> '' THEN 'namespace=' || ns END,
                          CASE WHEN ro <> '' THEN 'role=' || ro END) AS labels, SUM(value) AS value
FROM (SELECT ts, value, {_label('namespace')} AS ns, {_label('role')} AS ro FROM r)
GROUP BY ts, ns, ro
"""

METRIC_DIFFERENCE_SQL = f"""
SELECT l.labels, l.ts, l.value - r.value AS value
FROM ({_resample_sql('apps_submitted_total', OPERATOR_GRID, OPERATOR_LOOKBACK)}) l
JOIN ({_resample_sql('apps_succeeded_total', OPERATOR_GRID, OPERATOR_LOOKBACK)}) r
  ON l.labels = r.labels AND l.ts = r.ts
"""

METRIC_RATE_SQL = _rate_sql("metric = 'apps_submitted_total'", OPERATOR_GRID, RATE_WINDOW)

METRIC_INCREASE_SQL = f"""
SELECT metric, labels, ts, value * {m._micros(RATE_WINDOW) / 1e6} AS value
FROM ({_rate_sql("metric = 'workqueue_adds_total'", OPERATOR_GRID, RATE_WINDOW)})
"""

METRIC_RATE_RATIO_SQL = f"""
WITH r AS ({_rate_sql("metric IN ('app_run_seconds_sum', 'app_run_seconds_count')",
                      OPERATOR_GRID, RATE_WINDOW)}),
     s AS (SELECT ts, SUM(value) FILTER (WHERE metric = 'app_run_seconds_sum') AS num,
                  SUM(value) FILTER (WHERE metric = 'app_run_seconds_count') AS den
           FROM r GROUP BY ts)
SELECT ts, CASE WHEN den <> 0 THEN num / den END AS value
FROM s WHERE num IS NOT NULL AND den IS NOT NULL
"""

METRIC_HISTOGRAM_QUANTILE_SQL = f"""
WITH r AS ({_rate_sql("metric = 'workqueue_queue_duration_seconds_bucket'",
                      OPERATOR_GRID, RATE_WINDOW)}),
     b AS (SELECT {_label('controller')} AS controller, {_label('le')} AS le, ts,
                  SUM(value) AS value FROM r GROUP BY 1, 2, 3),
     n AS (SELECT *, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END
                     AS le_num FROM b),
     c AS (SELECT *, MAX(value) OVER (PARTITION BY controller, ts ORDER BY le_num
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
           FROM n WHERE le_num IS NOT NULL),
     d AS (SELECT *, COALESCE(LAG(le_num) OVER w, 0) AS lo, COALESCE(LAG(cum) OVER w, 0) AS clo,
                  MAX(CASE WHEN le_num = 'inf'::DOUBLE THEN cum END)
                      OVER (PARTITION BY controller, ts) AS total,
                  MAX(CASE WHEN le_num <> 'inf'::DOUBLE THEN le_num END)
                      OVER (PARTITION BY controller, ts) AS top
           FROM c WINDOW w AS (PARTITION BY controller, ts ORDER BY le_num)),
     q AS (SELECT d.*, qq.q AS quantile, qq.q * total AS rnk
           FROM d, (VALUES (0.5), (0.9), (0.99)) qq(q)),
     pick AS (SELECT controller, quantile, ts, ANY_VALUE(total) AS total, ANY_VALUE(top) AS top,
                     ANY_VALUE(rnk) AS rnk,
                     MIN(CASE WHEN cum >= rnk THEN le_num END) AS hi_le
              FROM q GROUP BY 1, 2, 3)
SELECT p.controller, p.quantile, p.ts,
       CASE WHEN p.total IS NULL OR p.total <= 0 OR p.top IS NULL OR p.hi_le IS NULL THEN NULL
            WHEN p.hi_le = 'inf'::DOUBLE THEN p.top
            ELSE q.lo + (q.le_num - q.lo) * (p.rnk - q.clo) / (q.cum - q.clo) END AS value
FROM pick p LEFT JOIN q ON q.controller = p.controller AND q.ts = p.ts
     AND q.quantile = p.quantile AND q.le_num = p.hi_le
"""

METRIC_LAST_VALUE_SQL = """
SELECT metric, labels, ts, value FROM metric_samples
QUALIFY ROW_NUMBER() OVER (PARTITION BY metric, labels ORDER BY ts DESC) = 1
"""

METRIC_THRESHOLD_SQL = """
SELECT *, CASE WHEN value >= 80 THEN 'red' WHEN value IS NOT NULL THEN 'green' END AS level
FROM metric_samples WHERE metric = 'workqueue_depth'
"""

METRIC_LABEL_VALUES_SQL = f"""
SELECT DISTINCT {_label('namespace')} AS label_value FROM metric_samples
WHERE metric = 'pod_running' AND regexp_matches(labels, '(?:^|,)namespace=')
"""

METRIC_SERIES_CARDINALITY_SQL = """
SELECT metric, COUNT(DISTINCT labels)::BIGINT AS series, COUNT(*)::BIGINT AS samples,
       (COUNT(*) - COUNT(DISTINCT (labels, ts)))::BIGINT AS repeated_samples,
       (COUNT(*) - COUNT(value))::BIGINT AS null_values, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM metric_samples GROUP BY metric
"""

METRIC_STALE_SERIES_SQL = f"""
SELECT metric, labels, MAX(ts) AS last_ts,
       FLOOR(epoch(TIMESTAMP '{STALE_AS_OF}' - MAX(ts)))::BIGINT AS silent_seconds
FROM metric_samples WHERE ts <= TIMESTAMP '{STALE_AS_OF}'
GROUP BY metric, labels
HAVING MAX(ts) < TIMESTAMP '{STALE_AS_OF - STALENESS}'
"""

METRIC_DEDUP_SQL = "SELECT DISTINCT metric, labels, ts, value FROM metric_samples"

METRIC_DOWNSAMPLE_SQL = """
SELECT metric, labels, date_trunc('hour', ts) AS bucket_start, MIN(value) AS min_value,
       MAX(value) AS max_value, AVG(value) AS avg_value, COUNT(value)::BIGINT AS samples,
       arg_max(value, ts) AS last_value
FROM (SELECT DISTINCT * FROM metric_samples) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def _workload_sql() -> str:
    from cdrlake.plans.monitoring import POD_SUMS, POD_VALUES
    metrics = sorted({x[1] for x in POD_SUMS} | {x[1] for x in POD_VALUES})
    names = ", ".join(f"'{x}'" for x in metrics)
    resampled = _resample_sql("", POD_GRID, POD_LOOKBACK,
                              where=f"metric IN ({names}) AND regexp_full_match("
                                    f"{_label('namespace')}, '.*')")
    parts = []
    for measure, metric, role in POD_SUMS:
        cond = f"metric = '{metric}'" + (f" AND role = '{role}'" if role else "")
        parts.append(f"SELECT '{measure}' AS measure, 'all' AS series, ts, SUM(value) AS value "
                     f"FROM l WHERE {cond} GROUP BY ts")
    for measure, metric in POD_VALUES:
        parts.append(f"SELECT '{measure}', pod, ts, value FROM l WHERE metric = '{metric}'")
    return (f"WITH r AS ({resampled}),\n"
            f"l AS (SELECT metric, ts, value, {_label('role')} AS role, {_label('pod')} AS pod "
            f"FROM r)\n" + "\nUNION ALL\n".join(parts))


WORKLOAD_REPORT_SQL = _workload_sql()
