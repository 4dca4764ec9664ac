"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement runs over the tables ``export_files``, ``export_lines`` and
``cluster_config`` registered as views, independently of Spark, and is used
by the tests to check the Spark plans row for row. They are written for
clarity, not speed.
"""

from __future__ import annotations

# Rows of each cluster's newest delimited export, fields bound by header name.
SCAN_ACCOUNTING_CTE = r"""
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY generated_at DESC, file_name DESC) AS rn
    FROM export_files WHERE format IN ('delim', 'raw')) WHERE rn = 1
),
texts AS (
  SELECT n.cluster, l.file_name, l.line_no, l.line, n.generated_at,
    replace(CASE WHEN n.format = 'raw'
      THEN '''' || regexp_replace(replace(replace(l.line, ',', '|'), '∆', ','), '[^\x00-\x7F]', '', 'g') || ''''
      ELSE l.line END, '''', '') AS txt,
    replace(CASE WHEN n.format = 'raw'
      THEN '''' || regexp_replace(replace(replace(n.header, ',', '|'), '∆', ','), '[^\x00-\x7F]', '', 'g') || ''''
      ELSE n.header END, '''', '') AS htxt
  FROM export_lines l JOIN newest n USING (file_name)
),
pieces AS (
  SELECT *,
    CASE WHEN string_split(txt, ',')[-1] = '' THEN string_split(txt, ',')[1:len(string_split(txt, ',')) - 1]
         ELSE string_split(txt, ',') END AS p,
    CASE WHEN string_split(htxt, ',')[-1] = '' THEN string_split(htxt, ',')[1:len(string_split(htxt, ',')) - 1]
         ELSE string_split(htxt, ',') END AS hp
  FROM texts
),
scan AS (
  SELECT cluster, file_name, line_no, line, generated_at,
    nullif(nullif(p[list_position(hp, 'JobIDRaw')], ''), 'None') AS job_id_raw,
    nullif(nullif(p[list_position(hp, 'JobID')], ''), 'None') AS job_id,
    nullif(nullif(p[list_position(hp, 'Partition')], ''), 'None') AS partition,
    nullif(nullif(p[list_position(hp, 'NNodes')], ''), 'None') AS nnodes,
    nullif(nullif(p[list_position(hp, 'Submit')], ''), 'None') AS submit,
    nullif(nullif(p[list_position(hp, 'Eligible')], ''), 'None') AS eligible,
    nullif(nullif(p[list_position(hp, 'Start')], ''), 'None') AS start,
    nullif(nullif(p[list_position(hp, 'End')], ''), 'None') AS end_time,
    nullif(nullif(p[list_position(hp, 'Timelimit')], ''), 'None') AS timelimit,
    nullif(nullif(p[list_position(hp, 'State')], ''), 'None') AS state,
    nullif(nullif(p[list_position(hp, 'Reservation')], ''), 'None') AS reservation,
    nullif(nullif(p[list_position(hp, 'NodeList')], ''), 'None') AS node_list,
    nullif(nullif(p[list_position(hp, 'Flags')], ''), 'None') AS flags,
    nullif(nullif(p[list_position(hp, 'SubmitLine')], ''), 'None') AS submit_line,
    nullif(nullif(p[list_position(hp, 'Account')], ''), 'None') AS account,
    nullif(nullif(p[list_position(hp, 'User')], ''), 'None') AS user_name,
    nullif(nullif(p[list_position(hp, 'ConsumedEnergyRaw')], ''), 'None') AS consumed_energy_raw,
    nullif(nullif(p[list_position(hp, 'FailedNode')], ''), 'None') AS failed_node
  FROM pieces
  WHERE len(p) = len(hp) AND txt <> htxt
)
"""

SCAN_ACCOUNTING_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, file_name, line_no, job_id_raw, job_id, partition, nnodes, submit, start, end_time, state,
       user_name, node_list, flags, submit_line, account
FROM scan
"""


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END"
    )


# The job table's row-level columns (before codes, scores and chains).
JOBS_CTE = SCAN_ACCOUNTING_CTE + rf""",
usable AS (
  SELECT * FROM scan
  WHERE try_cast(job_id_raw AS BIGINT) IS NOT NULL
    AND NOT (submit IS NOT NULL AND submit <> 'Unknown' AND ({_ts('submit')}) IS NULL)
    AND NOT (start IS NOT NULL AND start <> 'Unknown' AND ({_ts('start')}) IS NULL)
    AND NOT (end_time IS NOT NULL AND end_time <> 'Unknown' AND ({_ts('end_time')}) IS NULL)
),
closed AS (
  SELECT * REPLACE (
    CASE WHEN end_time = 'Unknown' THEN strftime(generated_at, '%Y-%m-%dT%H:%M:%S') ELSE end_time END AS end_time,
    regexp_replace(state, '^CANCELLED by [0-9]+', 'CANCELLED') AS state)
  FROM usable
),
kept AS (
  SELECT *, {_ts('submit')} AS submit_ts, {_ts('start')} AS start_ts, {_ts('end_time')} AS finish_ts,
    {_ts('eligible')} AS eligible_ts
  FROM closed
  WHERE try_cast(trim(nnodes) AS INTEGER) IS DISTINCT FROM 0
),
jobs AS (
  SELECT cluster, line_no, cast(job_id_raw AS BIGINT) AS job_id, job_id AS job_label,
    submit_ts, eligible_ts, start_ts, finish_ts,
    try_cast(trim(nnodes) AS INTEGER) AS n_nodes,
    date_diff('second', start_ts, finish_ts) AS run_s,
    date_diff('second', submit_ts, start_ts) AS wait_s,
    date_diff('second', eligible_ts, start_ts) AS eligible_wait_s,
    date_diff('second', submit_ts, finish_ts) AS turnaround_s,
    CASE WHEN timelimit IS NULL THEN 0
         WHEN regexp_full_match(timelimit, '(\d+-)?\d+:\d+:\d+') THEN
           coalesce(try_cast(nullif(regexp_extract(timelimit, '^(\d+)-', 1), '') AS BIGINT), 0) * 86400
           + cast(regexp_extract(timelimit, '(\d+):(\d+):(\d+)$', 1) AS BIGINT) * 3600
           + cast(regexp_extract(timelimit, '(\d+):(\d+):(\d+)$', 2) AS BIGINT) * 60
           + cast(regexp_extract(timelimit, '(\d+):(\d+):(\d+)$', 3) AS BIGINT)
    END AS limit_s,
    state, account, user_name AS username, partition AS partition_name,
    CASE WHEN reservation IS NULL OR reservation = '' THEN 'job'
         WHEN replace(reservation, 'debug', 'job') IN ('job', 'reservation', 'PreventMaint', 'fixnodes', 'GPUMaint', 'wlmtest')
           THEN replace(reservation, 'debug', 'job')
         ELSE 'DAT' END AS purpose,
    try_cast(consumed_energy_raw AS BIGINT) AS energy_j,
    nullif(regexp_extract(submit_line, '^\s*(\S+)', 1), '') AS launcher,
    try_cast(nullif(regexp_extract(submit_line, '(?:afterany|afterok):(\d+)', 1), '') AS BIGINT) AS parent_id,
    failed_node, flags
  FROM kept
  WHERE submit_ts IS NOT NULL AND start_ts IS NOT NULL AND finish_ts IS NOT NULL
    AND user_name IS NOT NULL AND finish_ts > start_ts
)
"""

JOB_COLUMNS_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, job_id, job_label, n_nodes, run_s, wait_s, eligible_wait_s, turnaround_s, limit_s,
  CASE WHEN limit_s IS NULL THEN NULL ELSE greatest(limit_s - run_s, 0) END AS wasted_s,
  state, purpose, account, username, partition_name, energy_j,
  CASE WHEN n_nodes * run_s <> 0 THEN energy_j / (n_nodes * run_s)::DOUBLE END AS watts_per_node,
  launcher, parent_id
FROM jobs
"""

CATEGORY_CODES_SQL = "WITH " + JOBS_CTE + r""",
firsts AS (
  SELECT cluster, 'account' AS attr, account AS v, min(line_no) AS f FROM jobs WHERE account IS NOT NULL GROUP BY ALL
  UNION ALL SELECT cluster, 'username', username, min(line_no) FROM jobs WHERE username IS NOT NULL GROUP BY ALL
  UNION ALL SELECT cluster, 'partition', partition_name, min(line_no) FROM jobs WHERE partition_name IS NOT NULL GROUP BY ALL
  UNION ALL SELECT cluster, 'state', state, min(line_no) FROM jobs WHERE state IS NOT NULL GROUP BY ALL
  UNION ALL SELECT cluster, 'launcher', launcher, min(line_no) FROM jobs WHERE launcher IS NOT NULL GROUP BY ALL
),
codes AS (
  SELECT cluster, attr, v, (row_number() OVER (PARTITION BY cluster, attr ORDER BY f) - 1)::INTEGER AS code FROM firsts
)
SELECT j.cluster, j.line_no,
  coalesce(a.code, -1) AS account_code, coalesce(u.code, -1) AS user_code, coalesce(p.code, -1) AS partition_code,
  coalesce(s.code, -1) AS state_code, coalesce(l.code, -1) AS launcher_code
FROM jobs j
LEFT JOIN codes a ON a.cluster = j.cluster AND a.attr = 'account' AND a.v = j.account
LEFT JOIN codes u ON u.cluster = j.cluster AND u.attr = 'username' AND u.v = j.username
LEFT JOIN codes p ON p.cluster = j.cluster AND p.attr = 'partition' AND p.v = j.partition_name
LEFT JOIN codes s ON s.cluster = j.cluster AND s.attr = 'state' AND s.v = j.state
LEFT JOIN codes l ON l.cluster = j.cluster AND l.attr = 'launcher' AND l.v = j.launcher
"""

SCORES_SQL = "WITH " + JOBS_CTE + r""",
w AS (
  SELECT *, CASE WHEN limit_s IS NULL THEN NULL ELSE greatest(limit_s - run_s, 0) END AS wasted_s,
    CASE WHEN n_nodes * run_s <> 0 THEN energy_j / (n_nodes * run_s)::DOUBLE END AS watts
  FROM jobs
),
m AS (
  SELECT cluster, max(eligible_wait_s) AS mw, max(wasted_s) AS mx, max(watts) AS pw,
    count(DISTINCT watts) + max(CASE WHEN watts IS NULL THEN 1 ELSE 0 END) AS d
  FROM w GROUP BY cluster
)
SELECT w.cluster, w.line_no,
  CASE WHEN m.mw <> 0 THEN trunc((1 - eligible_wait_s::DOUBLE / m.mw) * 100)::INTEGER END AS wait_score,
  CASE WHEN m.mx <> 0 THEN trunc(wasted_s::DOUBLE / m.mx * 100)::INTEGER END AS waste_score,
  CASE WHEN m.d > 2 THEN coalesce(trunc(watts / m.pw * 100), 0) ELSE watts END AS power_score
FROM w JOIN m USING (cluster)
"""

REPORT_WINDOW_SQL = "WITH " + SCAN_ACCOUNTING_CTE + rf""",
t AS (
  SELECT cluster, line_no, coalesce({_ts('end_time')}, {_ts('start')}) AS t FROM scan
),
a AS (
  SELECT cluster, arg_max(line_no, line_no) AS anchor_line_no, arg_max(t, line_no) AS window_end
  FROM t WHERE t IS NOT NULL GROUP BY cluster
)
SELECT a.cluster, a.anchor_line_no, a.window_end - to_hours(c.hours) AS window_start, a.window_end
FROM a JOIN cluster_config c USING (cluster)
"""

USER_USAGE_SUMMARY_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, username, count(*) AS n_jobs,
  sum(coalesce(n_nodes, 0)::BIGINT * run_s)::BIGINT AS node_s,
  coalesce(sum(n_nodes::BIGINT * CASE WHEN limit_s IS NULL THEN NULL ELSE greatest(limit_s - run_s, 0) END), 0)::BIGINT
    AS wasted_node_s,
  sum(wait_s)::BIGINT AS total_wait_s, max(wait_s)::BIGINT AS max_wait_s,
  count(*) FILTER (WHERE state LIKE '%TIMEOUT%' AND state NOT LIKE '%COMPLETED%') AS timeouts
FROM jobs GROUP BY cluster, username
"""

ACCOUNT_ENERGY_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, account, count(*) AS n_jobs, coalesce(sum(energy_j), 0)::BIGINT AS energy_j,
  count(energy_j) AS metered_jobs,
  coalesce(sum(CASE WHEN energy_j IS NOT NULL THEN coalesce(n_nodes, 0)::BIGINT * run_s END), 0)::BIGINT
    AS metered_node_s,
  CASE WHEN coalesce(sum(CASE WHEN energy_j IS NOT NULL THEN coalesce(n_nodes, 0)::BIGINT * run_s END), 0) <> 0
    THEN coalesce(sum(energy_j), 0)::DOUBLE
         / sum(CASE WHEN energy_j IS NOT NULL THEN coalesce(n_nodes, 0)::BIGINT * run_s END) END AS avg_watts_per_node
FROM jobs GROUP BY cluster, account
"""

PARTITION_WAIT_SUMMARY_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, partition_name, count(*) AS n_jobs, avg(wait_s::DOUBLE) AS mean_wait_s,
  max(wait_s)::BIGINT AS max_wait_s, count(*) FILTER (WHERE wait_s > 3600) AS long_waits,
  (count(*) FILTER (WHERE wait_s > 3600))::DOUBLE / count(*) AS long_share
FROM jobs GROUP BY cluster, partition_name
"""

LONGEST_JOB_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, max(run_s) AS max_run_s, arg_min(line_no, (-run_s, line_no)) AS line_no
FROM jobs GROUP BY cluster
"""

UTILIZATION_SUMMARY_SQL = "WITH " + JOBS_CTE + rf""",
t AS (
  SELECT cluster, coalesce({_ts('end_time')}, {_ts('start')}) AS t, line_no FROM scan
),
win AS (
  SELECT t.cluster, arg_max(t.t, t.line_no) - to_hours(any_value(c.hours)) AS ws, arg_max(t.t, t.line_no) AS we
  FROM t JOIN cluster_config c USING (cluster) WHERE t.t IS NOT NULL GROUP BY t.cluster
),
busy AS (
  SELECT j.cluster,
    sum(j.n_nodes::BIGINT * greatest(date_diff('second', greatest(j.start_ts, w.ws), least(j.finish_ts, w.we)), 0))
      AS busy_node_s
  FROM jobs j JOIN win w USING (cluster)
  WHERE j.purpose <> 'reservation' AND j.n_nodes IS NOT NULL
  GROUP BY j.cluster
)
SELECT w.cluster, w.ws AS bucket_start, w.we AS bucket_end, coalesce(b.busy_node_s, 0)::BIGINT AS busy_node_s,
  (c.node_count + coalesce(c.count2, 0))::INTEGER AS capacity,
  coalesce(b.busy_node_s, 0)::DOUBLE / ((c.node_count + coalesce(c.count2, 0)) * date_diff('second', w.ws, w.we))
    AS utilization
FROM win w JOIN cluster_config c USING (cluster) LEFT JOIN busy b USING (cluster)
"""

JOB_DURATIONS_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, run_s, wait_s, eligible_wait_s, turnaround_s, run_s AS requested_s FROM jobs
"""

STRETCH_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, CASE WHEN run_s <> 0 THEN turnaround_s::DOUBLE / run_s END AS stretch FROM jobs
"""

WATTS_PER_NODE_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, energy_j,
  CASE WHEN n_nodes::BIGINT * run_s <> 0 THEN energy_j / (n_nodes::BIGINT * run_s)::DOUBLE END AS watts_per_node
FROM jobs
"""

WASTED_TIME_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, limit_s, CASE WHEN limit_s IS NULL THEN NULL ELSE greatest(limit_s - run_s, 0) END AS wasted_s
FROM jobs
"""

EXCLUDE_RESERVATIONS_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, job_id, purpose FROM jobs WHERE purpose <> 'reservation'
"""

CLASSIFY_PURPOSE_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no, reservation,
  CASE WHEN reservation IS NULL OR reservation = '' THEN 'job'
       WHEN replace(reservation, 'debug', 'job') IN ('job', 'reservation', 'PreventMaint', 'fixnodes', 'GPUMaint', 'wlmtest')
         THEN replace(reservation, 'debug', 'job')
       ELSE 'DAT' END AS purpose
FROM scan
"""

DROP_MISSING_USER_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no, user_name FROM scan WHERE user_name IS NOT NULL
"""

CANONICAL_STATE_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no, regexp_replace(state, '^CANCELLED by [0-9]+', 'CANCELLED') AS state FROM scan
"""

DROP_ZERO_NODES_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no, nnodes FROM scan WHERE try_cast(trim(nnodes) AS INTEGER) IS DISTINCT FROM 0
"""

WINDOW_CTE = JOBS_CTE + rf""",
anchor_t AS (
  SELECT cluster, line_no, coalesce({_ts('end_time')}, {_ts('start')}) AS t FROM scan
),
win AS (
  SELECT a.cluster, arg_max(a.t, a.line_no) - to_hours(any_value(c.hours)) AS ws, arg_max(a.t, a.line_no) AS we
  FROM anchor_t a JOIN cluster_config c USING (cluster) WHERE a.t IS NOT NULL GROUP BY a.cluster
),
bounds AS (
  SELECT w.cluster, w.ws, w.we, w.ws - to_seconds(m.mr) AS lo, w.we + to_seconds(m.mr) AS hi
  FROM win w JOIN (SELECT cluster, max(run_s) AS mr FROM jobs GROUP BY cluster) m USING (cluster)
),
phased AS (
  SELECT j.*, CASE
      WHEN j.submit_ts >= b.lo AND j.submit_ts < b.hi THEN 'workload'
      WHEN j.submit_ts < b.lo AND j.start_ts >= b.lo THEN 'queue'
      WHEN j.submit_ts < b.lo AND j.start_ts < b.lo AND j.finish_ts > b.lo THEN 'running' END AS phase
  FROM jobs j JOIN bounds b USING (cluster)
),
window_rows AS (SELECT * FROM phased WHERE phase IS NOT NULL),
top AS (
  SELECT * FROM (
    SELECT cluster, username, count(*) AS n_jobs,
      row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, username)::INTEGER AS user_rank
    FROM window_rows GROUP BY cluster, username) WHERE user_rank <= 20
)
"""

WINDOW_JOBS_SQL = "WITH " + WINDOW_CTE + r"""
SELECT cluster, line_no, job_id, phase, username, submit_ts, start_ts, finish_ts FROM window_rows
"""

TOP_USERS_SQL = "WITH " + WINDOW_CTE + r"""
SELECT cluster, username, n_jobs, user_rank FROM top
"""

TAG_TOP_USERS_SQL = "WITH " + WINDOW_CTE + r"""
SELECT w.cluster, w.line_no, w.username, coalesce(t.user_rank, 0) AS user_rank
FROM window_rows w LEFT JOIN top t ON t.cluster = w.cluster AND t.username = w.username
"""

EXIT_CLASS_EXPR = r"""CASE
  WHEN state LIKE '%COMPLETED%' THEN 'COMPLETED' WHEN state LIKE '%TIMEOUT%' THEN 'TIMEOUT'
  WHEN state LIKE '%CANCELLED%' THEN 'CANCELLED' WHEN state LIKE '%FAILED%' THEN 'FAILED'
  WHEN state LIKE '%NODE_FAIL%' THEN 'NODE_FAIL' WHEN state LIKE '%RUNNING%' THEN 'RUNNING'
  WHEN state LIKE '%OUT_OF_MEMORY%' THEN 'OUT_OF_MEMORY' END"""

EXIT_STATE_BREAKDOWN_SQL = "WITH " + JOBS_CTE + rf""",
c AS (SELECT *, {EXIT_CLASS_EXPR} AS exit_class FROM jobs)
SELECT cluster, partition_name, exit_class, count(*) AS n_jobs,
  sum(coalesce(n_nodes, 0)::BIGINT * run_s)::BIGINT AS node_s,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY cluster, partition_name) AS share
FROM c GROUP BY cluster, partition_name, exit_class
"""

MONTHLY_CLUSTER_SUMMARY_SQL = "WITH " + JOBS_CTE + rf""",
c AS (SELECT *, {EXIT_CLASS_EXPR} AS exit_class FROM jobs)
SELECT cluster, date_trunc('month', start_ts)::DATE AS month, count(*) AS n_jobs,
  count(DISTINCT username) AS n_users, sum(coalesce(n_nodes, 0)::BIGINT * run_s)::BIGINT AS node_s,
  avg(wait_s::DOUBLE) AS mean_wait_s, max(wait_s)::BIGINT AS max_wait_s,
  count(*) FILTER (WHERE exit_class IN ('FAILED', 'NODE_FAIL', 'OUT_OF_MEMORY')) AS failed,
  count(*) FILTER (WHERE exit_class = 'TIMEOUT') AS timeouts
FROM c GROUP BY ALL
"""

BACKFILL_SHARE_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, start_ts::DATE AS day, count(*) AS n_jobs,
  count(*) FILTER (WHERE list_contains(string_split(flags, '|'), 'SchedBackfill')) AS backfilled,
  (count(*) FILTER (WHERE list_contains(string_split(flags, '|'), 'SchedBackfill')))::DOUBLE / count(*) AS share
FROM jobs GROUP BY ALL
"""

LIMIT_OVERREQUEST_SQL = "WITH " + JOBS_CTE + rf""",
c AS (SELECT *, {EXIT_CLASS_EXPR} AS exit_class FROM jobs WHERE limit_s > 0)
SELECT cluster, username, count(*) AS n_jobs, sum(run_s)::BIGINT AS used_s, sum(limit_s)::BIGINT AS limit_total_s,
  sum(run_s)::DOUBLE / sum(limit_s) AS use_ratio, count(*) FILTER (WHERE exit_class = 'TIMEOUT') AS timeouts
FROM c GROUP BY ALL
"""

TOP_USERS_BY_NODE_TIME_SQL = "WITH " + JOBS_CTE + r""",
u AS (SELECT cluster, username, sum(coalesce(n_nodes, 0)::BIGINT * run_s)::BIGINT AS node_s FROM jobs GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY node_s DESC, username)::INTEGER AS rank,
    sum(node_s) OVER (PARTITION BY cluster) AS total
  FROM u)
SELECT cluster, username, node_s, rank, CASE WHEN total <> 0 THEN node_s::DOUBLE / total END AS share
FROM r WHERE rank <= 10
"""

NODE_FAILURES_SQL = "WITH " + JOBS_CTE + r"""
SELECT cluster, line_no, job_id, start_ts AS event_ts, failed_node,
  CASE WHEN regexp_full_match(failed_node, '[A-Za-z]+\d+')
    THEN try_cast(regexp_extract(failed_node, '(\d+)$', 1) AS INTEGER) END AS node_id
FROM jobs WHERE failed_node IS NOT NULL
"""

CLOSE_RUNNING_JOBS_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no,
  CASE WHEN end_time = 'Unknown' THEN strftime(generated_at, '%Y-%m-%dT%H:%M:%S') ELSE end_time END AS end_time
FROM scan
"""

DROP_UNKNOWN_TIMES_SQL = "WITH " + SCAN_ACCOUNTING_CTE + rf""",
c AS (
  SELECT cluster, line_no, submit, start,
    CASE WHEN end_time = 'Unknown' THEN strftime(generated_at, '%Y-%m-%dT%H:%M:%S') ELSE end_time END AS end_time
  FROM scan)
SELECT cluster, line_no, {_ts('submit')} AS submit_ts, {_ts('start')} AS start_ts, {_ts('end_time')} AS finish_ts
FROM c WHERE {_ts('submit')} IS NOT NULL AND {_ts('start')} IS NOT NULL AND {_ts('end_time')} IS NOT NULL
"""

PARSE_TIME_LIMIT_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no, timelimit,
  CASE WHEN timelimit IS NULL THEN 0
       WHEN regexp_full_match(timelimit, '(\d+-)?\d+:\d+:\d+') THEN
         coalesce(try_cast(nullif(regexp_extract(timelimit, '^(\d+)-', 1), '') AS BIGINT), 0) * 86400
         + cast(regexp_extract(timelimit, '(\d+):(\d+):(\d+)$', 1) AS BIGINT) * 3600
         + cast(regexp_extract(timelimit, '(\d+):(\d+):(\d+)$', 2) AS BIGINT) * 60
         + cast(regexp_extract(timelimit, '(\d+):(\d+):(\d+)$', 3) AS BIGINT)
  END AS limit_s
FROM scan
"""

LAUNCHER_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no, nullif(regexp_extract(submit_line, '^\s*(\S+)', 1), '') AS launcher FROM scan
"""

DEPENDENCY_PARENT_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no,
  try_cast(nullif(regexp_extract(submit_line, '(?:afterany|afterok):(\d+)', 1), '') AS BIGINT) AS parent_id
FROM scan
"""

JOB_ID_PARTS_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, line_no,
  CASE WHEN regexp_full_match(job_id, '\d+([_+]\d+)?') THEN try_cast(regexp_extract(job_id, '^(\d+)', 1) AS BIGINT) END
    AS base_id,
  CASE WHEN regexp_full_match(job_id, '\d+_\d+') THEN try_cast(regexp_extract(job_id, '_(\d+)$', 1) AS BIGINT) END
    AS array_index,
  CASE WHEN regexp_full_match(job_id, '\d+\+\d+') THEN try_cast(regexp_extract(job_id, '\+(\d+)$', 1) AS BIGINT) END
    AS het_offset
FROM scan
"""

DEDUPE_JOBS_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r"""
SELECT cluster, arg_max(file_name, line_no) AS file_name, max(line_no) AS line_no, job_id,
  arg_max(job_id_raw, line_no) AS job_id_raw
FROM scan GROUP BY cluster, job_id
"""

CLUSTER_FROM_FILENAME_SQL = r"""
SELECT file_name,
  CASE WHEN len(string_split(regexp_extract(file_name, '([^/]*)$', 1), '.')) >= 3
    THEN string_split(regexp_extract(file_name, '([^/]*)$', 1), '.')[3] END AS derived_cluster,
  coalesce(CASE WHEN len(string_split(regexp_extract(file_name, '([^/]*)$', 1), '.')) >= 3
    THEN string_split(regexp_extract(file_name, '([^/]*)$', 1), '.')[3] END = cluster, false) AS matches
FROM export_files
"""

SCAN_FIXED_WIDTH_IDS_SQL = r"""
SELECT l.file_name, l.line_no,
  CASE WHEN regexp_full_match(regexp_extract(l.line, '^\s*(\S+)', 1), '\d+')
    THEN try_cast(regexp_extract(l.line, '^\s*(\S+)', 1) AS BIGINT) END AS job_id
FROM export_lines l JOIN export_files f USING (file_name) WHERE f.format = 'text'
"""

SCAN_JSON_IDS_SQL = r"""
WITH ids AS (
  SELECT l.file_name, l.line_no, try_cast(unnest(regexp_extract_all(l.line, '"job_id":\s*(\d+)', 1)) AS BIGINT) AS job_id
  FROM export_lines l JOIN export_files f USING (file_name) WHERE f.format = 'json'
)
SELECT file_name, job_id, max(line_no) AS last_line_no FROM ids
WHERE job_id IS NOT NULL AND job_id <> 0 GROUP BY file_name, job_id
"""

UTILIZATION_TIMELINE_SQL = "WITH " + WINDOW_CTE + r""",
runs AS (
  SELECT j.cluster, j.n_nodes::BIGINT AS n, greatest(j.start_ts, w.ws) AS s, least(j.finish_ts, w.we) AS e
  FROM jobs j JOIN win w USING (cluster)
  WHERE j.purpose <> 'reservation' AND j.n_nodes IS NOT NULL AND greatest(j.start_ts, w.ws) < least(j.finish_ts, w.we)
),
ev AS (
  SELECT cluster, s AS t, n AS d FROM runs UNION ALL SELECT cluster, e, -n FROM runs
  UNION ALL SELECT cluster, ws, 0 FROM win
),
net AS (
  SELECT ev.cluster, ev.t, sum(ev.d) AS d FROM ev JOIN win w USING (cluster)
  WHERE ev.t >= w.ws AND ev.t < w.we GROUP BY ev.cluster, ev.t
  HAVING sum(ev.d) <> 0 OR ev.t = any_value(w.ws)
)
SELECT n.cluster, n.t, coalesce(lead(n.t) OVER (PARTITION BY n.cluster ORDER BY n.t), w.we) AS next_t,
  (sum(n.d) OVER (PARTITION BY n.cluster ORDER BY n.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
    AS busy_nodes
FROM net n JOIN win w USING (cluster)
"""

DEPENDENCY_CHAIN_HEAD_SQL = "WITH RECURSIVE " + JOBS_CTE + r""",
labels AS (SELECT cluster, job_label, max(line_no) AS line_no FROM jobs GROUP BY cluster, job_label),
links AS (
  SELECT j.cluster, j.line_no AS node, p.line_no AS parent
  FROM jobs j JOIN labels p ON p.cluster = j.cluster AND p.job_label = CAST(j.parent_id AS VARCHAR)
),
walk(cluster, start, cur, depth, path, cyc) AS (
  SELECT cluster, line_no, line_no, 0, [line_no], false FROM jobs
  UNION ALL
  SELECT w.cluster, w.start, l.parent, w.depth + 1, list_append(w.path, l.parent), list_contains(w.path, l.parent)
  FROM walk w JOIN links l ON l.cluster = w.cluster AND l.node = w.cur
  WHERE NOT w.cyc
),
ends AS (
  SELECT cluster, start, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(cyc) AS cyc
  FROM walk GROUP BY cluster, start
)
SELECT j.cluster, j.line_no, j.job_id,
  CASE WHEN e.cyc THEN NULL ELSE h.job_id END AS chain_head,
  CASE WHEN e.cyc THEN NULL ELSE e.depth END::INTEGER AS depth
FROM ends e
JOIN jobs j ON j.cluster = e.cluster AND j.line_no = e.start
JOIN jobs h ON h.cluster = e.cluster AND h.line_no = e.cur
"""

WAIT_SCORE_SQL = "WITH " + JOBS_CTE + r""",
m AS (SELECT cluster, max(eligible_wait_s) AS mw FROM jobs GROUP BY cluster)
SELECT cluster, line_no, eligible_wait_s,
  CASE WHEN m.mw <> 0 THEN trunc((1 - eligible_wait_s::DOUBLE / m.mw) * 100)::INTEGER END AS wait_score
FROM jobs JOIN m USING (cluster)
"""

WASTE_SCORE_SQL = "WITH " + JOBS_CTE + r""",
w AS (SELECT *, CASE WHEN limit_s IS NULL THEN NULL ELSE greatest(limit_s - run_s, 0) END AS wasted_s FROM jobs),
m AS (SELECT cluster, max(wasted_s) AS mx FROM w GROUP BY cluster)
SELECT cluster, line_no, wasted_s,
  CASE WHEN m.mx <> 0 THEN trunc(wasted_s::DOUBLE / m.mx * 100)::INTEGER END AS waste_score
FROM w JOIN m USING (cluster)
"""

POWER_SCORE_SQL = "WITH " + JOBS_CTE + r""",
w AS (SELECT *, CASE WHEN n_nodes * run_s <> 0 THEN energy_j / (n_nodes * run_s)::DOUBLE END AS watts_per_node FROM jobs),
m AS (
  SELECT cluster, max(watts_per_node) AS pw,
    count(DISTINCT watts_per_node) + max(CASE WHEN watts_per_node IS NULL THEN 1 ELSE 0 END) AS d
  FROM w GROUP BY cluster
)
SELECT cluster, line_no, watts_per_node,
  CASE WHEN m.d > 2 THEN coalesce(trunc(watts_per_node / m.pw * 100), 0) ELSE watts_per_node END AS power_score
FROM w JOIN m USING (cluster)
"""

NODE_DOMAIN_SQL = r"""
SELECT cluster, 1 AS panel, first_node AS lo, first_node + node_count - 1 AS hi, node_count AS size
FROM cluster_config
UNION ALL
SELECT cluster, 2, start2, start2 + count2 - 1, count2 FROM cluster_config
WHERE start2 IS NOT NULL AND count2 IS NOT NULL AND count2 > 0
"""

WINDOW_CUT_SQL = "WITH " + WINDOW_CTE + r"""
SELECT cluster, line_no, job_id, phase FROM window_rows
"""

ROUND_ROBIN_INDEX_SQL = "WITH " + WINDOW_CTE + r"""
SELECT cluster, line_no, ((row_number() OVER (PARTITION BY cluster ORDER BY line_no) - 1) % 8)::INTEGER AS color_index
FROM window_rows
"""

RECONCILE_EXPORTS_SQL = r"""
WITH latest AS (
  SELECT f.* FROM export_files f
  JOIN (SELECT cluster, max(generated_at) AS g FROM export_files GROUP BY cluster) m
    ON m.cluster = f.cluster AND m.g = f.generated_at
),
text_ids AS (
  SELECT f.cluster, l.line_no,
    CASE WHEN regexp_full_match(regexp_extract(l.line, '^\s*(\S+)', 1), '\d+')
      THEN try_cast(regexp_extract(l.line, '^\s*(\S+)', 1) AS BIGINT) END AS job_id
  FROM export_lines l JOIN latest f USING (file_name) WHERE f.format = 'text'
),
json_ids AS (
  SELECT cluster, job_id, max(line_no) AS last_line_no FROM (
    SELECT f.cluster, l.line_no,
      try_cast(unnest(regexp_extract_all(l.line, '"job_id":\s*(\d+)', 1)) AS BIGINT) AS job_id
    FROM export_lines l JOIN latest f USING (file_name) WHERE f.format = 'json')
  WHERE job_id IS NOT NULL AND job_id <> 0 GROUP BY cluster, job_id
),
""" + SCAN_ACCOUNTING_CTE.replace(
    "newest AS (\n  SELECT * FROM (\n    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY generated_at DESC, file_name DESC) AS rn\n    FROM export_files WHERE format IN ('delim', 'raw')) WHERE rn = 1\n)",
    "newest AS (SELECT * FROM latest WHERE format IN ('delim', 'raw'))",
) + r""",
delim_ids AS (SELECT cluster, line_no, try_cast(job_id_raw AS BIGINT) AS job_id FROM scan),
lt AS (SELECT cluster, arg_max(job_id, line_no) AS last_text FROM text_ids WHERE job_id IS NOT NULL GROUP BY cluster),
ld AS (SELECT cluster, arg_max(job_id, line_no) AS last_delim FROM delim_ids WHERE job_id IS NOT NULL GROUP BY cluster),
lj AS (SELECT cluster, arg_max(job_id, (last_line_no, job_id)) AS last_json FROM json_ids GROUP BY cluster),
miss AS (
  SELECT d.cluster, count(DISTINCT d.job_id) AS n FROM delim_ids d
  WHERE d.job_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM text_ids t WHERE t.cluster = d.cluster AND t.job_id = d.job_id)
  GROUP BY d.cluster
),
c AS (SELECT DISTINCT cluster FROM latest)
SELECT c.cluster, lt.last_text, ld.last_delim, lj.last_json,
  (CASE WHEN lt.last_text IS NULL OR lt.last_text IS DISTINCT FROM ld.last_delim THEN 2
        WHEN lj.last_json IS NOT NULL AND lj.last_json IS DISTINCT FROM ld.last_delim THEN 3
        WHEN lj.last_json IS NOT NULL AND lj.last_json IS DISTINCT FROM lt.last_text THEN 1
        ELSE 0 END)::INTEGER AS status,
  coalesce(miss.n, 0) AS missing_in_text
FROM c LEFT JOIN lt USING (cluster) LEFT JOIN ld USING (cluster) LEFT JOIN lj USING (cluster)
LEFT JOIN miss USING (cluster)
"""

ACCOUNT_ALPHA_SQL = "WITH " + JOBS_CTE + r""",
firsts AS (SELECT cluster, account, min(line_no) AS f FROM jobs WHERE account IS NOT NULL GROUP BY ALL),
codes AS (SELECT cluster, account, (row_number() OVER (PARTITION BY cluster ORDER BY f) - 1)::INTEGER AS code FROM firsts),
j AS (
  SELECT j.cluster, j.line_no, coalesce(c.code, -1) AS account_code
  FROM jobs j LEFT JOIN codes c ON c.cluster = j.cluster AND c.account = j.account
),
m AS (SELECT cluster, max(account_code) AS mx FROM j GROUP BY cluster)
SELECT cluster, line_no, account_code,
  CASE WHEN m.mx <> 0 THEN 1 - account_code::DOUBLE / m.mx END AS account_alpha
FROM j JOIN m USING (cluster)
"""

NODE_FAILURE_COUNTS_SQL = "WITH " + JOBS_CTE + r""",
ev AS (
  SELECT cluster, job_id, start_ts AS event_ts, failed_node,
    CASE WHEN regexp_full_match(failed_node, '[A-Za-z]+\d+')
      THEN try_cast(regexp_extract(failed_node, '(\d+)$', 1) AS INTEGER) END AS node_id
  FROM jobs WHERE failed_node IS NOT NULL
)
SELECT cluster, failed_node, any_value(node_id) AS node_id, count(*) AS n_failures, count(DISTINCT job_id) AS n_jobs,
  min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ev GROUP BY cluster, failed_node
"""

HEAVY_SUBMITTERS_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r""",
u AS (SELECT cluster, user_name, count(*) AS n FROM scan WHERE user_name IS NOT NULL GROUP BY ALL),
t AS (SELECT cluster, sum(n) AS total FROM u GROUP BY cluster)
SELECT cluster, user_name, n::DOUBLE / total AS est_share FROM u JOIN t USING (cluster)
WHERE n::DOUBLE / total >= 0.05
"""

DISTINCT_USERS_SQL = "WITH " + SCAN_ACCOUNTING_CTE + rf"""
SELECT cluster, ({_ts('submit')})::DATE AS day, count(*) AS n_rows, count(DISTINCT user_name) AS n_users
FROM scan WHERE ({_ts('submit')}) IS NOT NULL AND user_name IS NOT NULL GROUP BY ALL
"""

HISTORY_UTILIZATION_SQL = "WITH " + JOBS_CTE + r""",
l AS (SELECT * FROM jobs WHERE purpose <> 'reservation' AND n_nodes IS NOT NULL),
span AS (SELECT cluster, min(start_ts)::DATE AS d0, max(finish_ts)::DATE AS d1 FROM l GROUP BY cluster),
days AS (SELECT cluster, unnest(generate_series(d0, greatest(d0, d1), INTERVAL 1 DAY))::DATE AS day FROM span),
agg AS (
  SELECT d.cluster, d.day,
    sum(l.n_nodes::BIGINT * greatest(date_diff('second', greatest(l.start_ts, d.day::TIMESTAMP),
        least(l.finish_ts, d.day::TIMESTAMP + INTERVAL 1 DAY)), 0)) AS busy,
    count(l.line_no) FILTER (WHERE l.start_ts < d.day::TIMESTAMP + INTERVAL 1 DAY AND l.finish_ts > d.day::TIMESTAMP)
      AS jobs
  FROM days d LEFT JOIN l ON l.cluster = d.cluster
    AND l.start_ts < d.day::TIMESTAMP + INTERVAL 1 DAY AND l.finish_ts > d.day::TIMESTAMP
  GROUP BY d.cluster, d.day
)
SELECT a.cluster, a.day, coalesce(a.busy, 0)::BIGINT AS busy_node_s, a.jobs,
  coalesce(a.busy, 0)::DOUBLE / ((c.node_count + coalesce(c.count2, 0)) * 86400) AS utilization
FROM agg a JOIN cluster_config c USING (cluster)
"""

EARLIEST_RECORD_DATE_SQL = "WITH " + SCAN_ACCOUNTING_CTE.replace(
    "newest AS (\n  SELECT * FROM (\n    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY generated_at DESC, file_name DESC) AS rn\n    FROM export_files WHERE format IN ('delim', 'raw')) WHERE rn = 1\n)",
    "newest AS (SELECT * FROM export_files WHERE format IN ('delim', 'raw'))",
) + r""",
firsts AS (
  SELECT * FROM (
    SELECT file_name, start, end_time, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS r
    FROM scan WHERE start IS NOT NULL AND end_time IS NOT NULL) WHERE r <= 3
),
vals AS (
  SELECT file_name, r * 2 - 1 AS pos, start AS v FROM firsts
  UNION ALL SELECT file_name, r * 2, end_time FROM firsts
),
pick AS (SELECT file_name, arg_min(v, pos) AS v FROM vals WHERE v LIKE '%:%' GROUP BY file_name)
SELECT f.file_name, coalesce(split_part(p.v, 'T', 1), '2023-03-15') AS earliest_date, p.v IS NULL AS defaulted,
  coalesce(split_part(p.v, 'T', 1), '2023-03-15') = regexp_extract(f.file_name, 'start=([^T]*)T', 1) AS start_matches
FROM export_files f LEFT JOIN pick p USING (file_name) WHERE f.format IN ('delim', 'raw')
"""

WINDOW_CARDINALITIES_SQL = "WITH " + WINDOW_CTE + r""",
firsts AS (
  SELECT cluster, 'account' AS attr, account AS v, min(line_no) AS f FROM jobs WHERE account IS NOT NULL GROUP BY ALL
  UNION ALL SELECT cluster, 'username', username, min(line_no) FROM jobs WHERE username IS NOT NULL GROUP BY ALL
  UNION ALL SELECT cluster, 'partition', partition_name, min(line_no) FROM jobs WHERE partition_name IS NOT NULL GROUP BY ALL
),
codes AS (
  SELECT cluster, attr, v, (row_number() OVER (PARTITION BY cluster, attr ORDER BY f) - 1)::INTEGER AS code FROM firsts
),
tagged AS (
  SELECT w.cluster, coalesce(a.code, -1) AS account_code, coalesce(p.code, -1) AS partition_code,
    coalesce(u.code, -1) AS user_code, coalesce(t.user_rank, 0) AS user_rank
  FROM window_rows w
  LEFT JOIN codes a ON a.cluster = w.cluster AND a.attr = 'account' AND a.v = w.account
  LEFT JOIN codes p ON p.cluster = w.cluster AND p.attr = 'partition' AND p.v = w.partition_name
  LEFT JOIN codes u ON u.cluster = w.cluster AND u.attr = 'username' AND u.v = w.username
  LEFT JOIN top t ON t.cluster = w.cluster AND t.username = w.username
),
counts AS (
  SELECT cluster, count(DISTINCT account_code) AS n_accounts, count(DISTINCT partition_code) AS n_partitions,
    count(DISTINCT user_code) AS n_users, count(DISTINCT user_rank) AS n_user_ranks,
    max(user_code)::INTEGER AS max_user_code
  FROM tagged GROUP BY cluster
)
SELECT c.cluster, n_accounts, n_partitions, n_users, n_user_ranks, max_user_code,
  NOT coalesce((list_contains(cc.views, 'project') AND n_accounts = 0)
    OR (list_contains(cc.views, 'user') AND n_users = 0)
    OR (list_contains(cc.views, 'user_top_20') AND n_user_ranks = 0), false) AS views_ok
FROM counts c LEFT JOIN cluster_config cc USING (cluster)
"""

DEPENDENCY_CHAIN_STATS_SQL = DEPENDENCY_CHAIN_HEAD_SQL.replace(
    """SELECT j.cluster, j.line_no, j.job_id,
  CASE WHEN e.cyc THEN NULL ELSE h.job_id END AS chain_head,
  CASE WHEN e.cyc THEN NULL ELSE e.depth END::INTEGER AS depth
FROM ends e
JOIN jobs j ON j.cluster = e.cluster AND j.line_no = e.start
JOIN jobs h ON h.cluster = e.cluster AND h.line_no = e.cur
""",
    """, heads AS (
  SELECT j.cluster, j.line_no, coalesce(j.n_nodes, 0)::BIGINT * j.run_s AS node_s, j.submit_ts, j.finish_ts,
    CASE WHEN e.cyc THEN NULL ELSE h.job_id END AS chain_head,
    CASE WHEN e.cyc THEN NULL ELSE e.depth END::INTEGER AS depth
  FROM ends e
  JOIN jobs j ON j.cluster = e.cluster AND j.line_no = e.start
  JOIN jobs h ON h.cluster = e.cluster AND h.line_no = e.cur
)
SELECT cluster, chain_head, count(*) AS n_jobs, max(depth) AS max_depth, sum(node_s)::BIGINT AS node_s,
  min(submit_ts) AS first_submit, max(finish_ts) AS last_finish,
  date_diff('second', min(submit_ts), max(finish_ts)) AS span_s
FROM heads WHERE chain_head IS NOT NULL GROUP BY cluster, chain_head HAVING count(*) >= 2
""",
)

REQUEUE_HISTORY_SQL = "WITH " + SCAN_ACCOUNTING_CTE + r""",
r AS (SELECT cluster, try_cast(job_id_raw AS BIGINT) AS job_id, line_no, state, line FROM scan),
k AS (SELECT * FROM r WHERE job_id IS NOT NULL),
dup AS (SELECT cluster, job_id FROM k GROUP BY ALL HAVING count(*) >= 2),
same AS (
  SELECT cluster, job_id, sum(n - 1)::INTEGER AS identical_lines
  FROM (SELECT cluster, job_id, line, count(*) AS n FROM k GROUP BY ALL) GROUP BY ALL
)
SELECT k.cluster, k.job_id, count(*)::INTEGER AS n_lines, list(k.state ORDER BY k.line_no) AS states,
  arg_max(k.state, k.line_no) AS last_state, any_value(s.identical_lines) AS identical_lines
FROM k JOIN dup USING (cluster, job_id) JOIN same s USING (cluster, job_id)
GROUP BY k.cluster, k.job_id
"""

SNAPSHOT_UPSERT_SQL = "WITH " + SCAN_ACCOUNTING_CTE.replace(
    "newest AS (\n  SELECT * FROM (\n    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY generated_at DESC, file_name DESC) AS rn\n    FROM export_files WHERE format IN ('delim', 'raw')) WHERE rn = 1\n)",
    "newest AS (SELECT * FROM export_files WHERE format IN ('delim', 'raw'))",
) + rf""",
rec AS (
  SELECT cluster, try_cast(job_id_raw AS BIGINT) AS job_id,
    regexp_replace(state, '^CANCELLED by [0-9]+', 'CANCELLED') AS state,
    {_ts('start')} AS start_ts, {_ts('end_time')} AS finish_ts, file_name, line_no, generated_at
  FROM scan WHERE try_cast(job_id_raw AS BIGINT) IS NOT NULL
)
SELECT cluster, job_id,
  arg_max(state, (generated_at, line_no, file_name)) AS state,
  arg_max(start_ts, (generated_at, line_no, file_name)) AS start_ts,
  arg_max(finish_ts, (generated_at, line_no, file_name)) AS finish_ts,
  arg_max(file_name, (generated_at, line_no, file_name)) AS file_name,
  arg_max(line_no, (generated_at, line_no, file_name)) AS line_no,
  min(generated_at) AS first_seen_at, count(DISTINCT file_name)::INTEGER AS n_snapshots
FROM rec GROUP BY cluster, job_id
"""

QUEUE_DEPTH_TIMELINE_SQL = "WITH " + WINDOW_CTE + rf""",
q AS (
  SELECT s.cluster, coalesce(try_cast(trim(s.nnodes) AS BIGINT), 0) AS n,
    greatest({_ts('s.submit')}, w.ws) AS qs,
    least(CASE WHEN {_ts('s.submit')} IS NOT NULL AND {_ts('s.start')} IS NOT NULL THEN {_ts('s.start')}
               WHEN {_ts('s.submit')} IS NOT NULL AND s.start = 'Unknown' THEN s.generated_at END, w.we) AS qe
  FROM scan s JOIN win w USING (cluster)
  WHERE {_ts('s.submit')} IS NOT NULL AND ({_ts('s.start')} IS NOT NULL OR s.start = 'Unknown')
),
ev AS (
  SELECT cluster, qs AS t, 1 AS dj, n AS dn FROM q WHERE qs < qe
  UNION ALL SELECT cluster, qe, -1, -n FROM q WHERE qs < qe
  UNION ALL SELECT cluster, ws, 0, 0 FROM win
),
net AS (
  SELECT ev.cluster, ev.t, sum(ev.dj) AS dj, sum(ev.dn) AS dn FROM ev JOIN win w USING (cluster)
  WHERE ev.t >= w.ws AND ev.t < w.we GROUP BY ev.cluster, ev.t
  HAVING sum(ev.dj) <> 0 OR sum(ev.dn) <> 0 OR ev.t = any_value(w.ws)
)
SELECT n.cluster, n.t, coalesce(lead(n.t) OVER (PARTITION BY n.cluster ORDER BY n.t), w.we) AS next_t,
  (sum(n.dj) OVER (PARTITION BY n.cluster ORDER BY n.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
    AS queued_jobs,
  (sum(n.dn) OVER (PARTITION BY n.cluster ORDER BY n.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
    AS queued_nodes
FROM net n JOIN win w USING (cluster)
"""

# Queries whose reference statement is above, by registered name.
ARRAY_JOB_SUMMARY_SQL = "WITH " + JOBS_CTE + rf""",
tasks AS (
  SELECT cluster, line_no, state, ({_ts('submit')}) AS submit_ts,
    try_cast(regexp_extract(job_id, '^([0-9]+)_([0-9]+)$', 1) AS BIGINT) AS base_id,
    try_cast(regexp_extract(job_id, '^([0-9]+)_([0-9]+)$', 2) AS BIGINT) AS task
  FROM scan WHERE regexp_full_match(job_id, '[0-9]+_[0-9]+')),
last AS (SELECT cluster, base_id, task, arg_max(coalesce(state, ''), line_no) AS state, min(submit_ts) AS submit_ts FROM tasks GROUP BY ALL),
runs AS (
  SELECT t.cluster, t.base_id, max(finish_ts) AS last_finish, sum(coalesce(n_nodes, 0)::BIGINT * date_diff('second', start_ts, finish_ts)) AS node_s
  FROM tasks t JOIN jobs j ON j.cluster = t.cluster AND j.line_no = t.line_no GROUP BY ALL)
SELECT l.cluster, l.base_id, count(*) AS n_tasks,
  count(*) FILTER (WHERE regexp_matches(l.state, 'FAILED|NODE_FAIL|OUT_OF_MEMORY') AND NOT regexp_matches(l.state, 'COMPLETED|TIMEOUT|CANCELLED')) AS failed_tasks,
  min(l.submit_ts) AS first_submit, any_value(r.last_finish) AS last_finish, coalesce(any_value(r.node_s), 0)::BIGINT AS node_s
FROM last l LEFT JOIN runs r ON r.cluster = l.cluster AND r.base_id = l.base_id GROUP BY l.cluster, l.base_id
"""

REFERENCE_SQL = {
    "array_job_summary": ARRAY_JOB_SUMMARY_SQL,
    "snapshot_upsert": SNAPSHOT_UPSERT_SQL,
    "queue_depth_timeline": QUEUE_DEPTH_TIMELINE_SQL,
    "window_cardinalities": WINDOW_CARDINALITIES_SQL,
    "dependency_chain_stats": DEPENDENCY_CHAIN_STATS_SQL,
    "requeue_history": REQUEUE_HISTORY_SQL,
    "account_alpha": ACCOUNT_ALPHA_SQL,
    "node_failure_counts": NODE_FAILURE_COUNTS_SQL,
    "heavy_submitters_approx": HEAVY_SUBMITTERS_SQL,
    "distinct_users_approx": DISTINCT_USERS_SQL,
    "history_utilization": HISTORY_UTILIZATION_SQL,
    "earliest_record_date": EARLIEST_RECORD_DATE_SQL,
    "wait_score": WAIT_SCORE_SQL,
    "waste_score": WASTE_SCORE_SQL,
    "power_score": POWER_SCORE_SQL,
    "node_domain": NODE_DOMAIN_SQL,
    "window_cut": WINDOW_CUT_SQL,
    "round_robin_index": ROUND_ROBIN_INDEX_SQL,
    "reconcile_exports": RECONCILE_EXPORTS_SQL,
    "dependency_chain_head": DEPENDENCY_CHAIN_HEAD_SQL,
    "window_jobs": WINDOW_JOBS_SQL,
    "top_users": TOP_USERS_SQL,
    "tag_top_users": TAG_TOP_USERS_SQL,
    "exit_state_breakdown": EXIT_STATE_BREAKDOWN_SQL,
    "monthly_cluster_summary": MONTHLY_CLUSTER_SUMMARY_SQL,
    "backfill_share": BACKFILL_SHARE_SQL,
    "limit_overrequest": LIMIT_OVERREQUEST_SQL,
    "top_users_by_node_time": TOP_USERS_BY_NODE_TIME_SQL,
    "node_failures": NODE_FAILURES_SQL,
    "close_running_jobs": CLOSE_RUNNING_JOBS_SQL,
    "drop_unknown_times": DROP_UNKNOWN_TIMES_SQL,
    "parse_time_limit": PARSE_TIME_LIMIT_SQL,
    "launcher": LAUNCHER_SQL,
    "dependency_parent": DEPENDENCY_PARENT_SQL,
    "job_id_parts": JOB_ID_PARTS_SQL,
    "dedupe_jobs": DEDUPE_JOBS_SQL,
    "cluster_from_filename": CLUSTER_FROM_FILENAME_SQL,
    "scan_fixed_width_ids": SCAN_FIXED_WIDTH_IDS_SQL,
    "scan_json_ids": SCAN_JSON_IDS_SQL,
    "utilization_timeline": UTILIZATION_TIMELINE_SQL,
    "job_durations": JOB_DURATIONS_SQL,
    "stretch": STRETCH_SQL,
    "watts_per_node": WATTS_PER_NODE_SQL,
    "wasted_time": WASTED_TIME_SQL,
    "exclude_reservations": EXCLUDE_RESERVATIONS_SQL,
    "classify_purpose": CLASSIFY_PURPOSE_SQL,
    "drop_missing_user": DROP_MISSING_USER_SQL,
    "canonical_state": CANONICAL_STATE_SQL,
    "drop_zero_nodes": DROP_ZERO_NODES_SQL,
    "longest_job": LONGEST_JOB_SQL,
    "report_window": REPORT_WINDOW_SQL,
    "category_codes": CATEGORY_CODES_SQL,
    "user_usage_summary": USER_USAGE_SUMMARY_SQL,
    "account_energy": ACCOUNT_ENERGY_SQL,
    "partition_wait_summary": PARTITION_WAIT_SUMMARY_SQL,
    "utilization_summary": UTILIZATION_SUMMARY_SQL,
}
