"""Every query with a DuckDB reference statement returns the same rows."""

import math

import duckdb
import pytest

from jobtrace.plans import duckdb_sql, ingest, jobs, report, summaries

QUERIES = {
    "array_job_summary": summaries.array_job_summary,
    "snapshot_upsert": ingest.snapshot_upsert,
    "queue_depth_timeline": report.queue_depth_timeline,
    "window_cardinalities": report.window_cardinalities,
    "dependency_chain_stats": summaries.dependency_chain_stats,
    "requeue_history": ingest.requeue_history,
    "account_alpha": jobs.account_alpha,
    "node_failure_counts": summaries.node_failure_counts,
    "heavy_submitters_approx": summaries.heavy_submitters_approx,
    "distinct_users_approx": summaries.distinct_users_approx,
    "history_utilization": report.history_utilization,
    "earliest_record_date": ingest.earliest_record_date,
    "wait_score": jobs.wait_score,
    "waste_score": jobs.waste_score,
    "power_score": jobs.power_score,
    "node_domain": report.node_domain,
    "window_cut": report.window_cut,
    "round_robin_index": report.round_robin_index,
    "reconcile_exports": ingest.reconcile_exports,
    "dependency_chain_head": jobs.dependency_chain_head,
    "window_jobs": report.window_jobs,
    "top_users": report.top_users,
    "tag_top_users": report.tag_top_users,
    "exit_state_breakdown": summaries.exit_state_breakdown,
    "monthly_cluster_summary": summaries.monthly_cluster_summary,
    "backfill_share": summaries.backfill_share,
    "limit_overrequest": summaries.limit_overrequest,
    "top_users_by_node_time": summaries.top_users_by_node_time,
    "node_failures": jobs.node_failures,
    "close_running_jobs": ingest.close_running_jobs,
    "drop_unknown_times": ingest.drop_unknown_times,
    "parse_time_limit": ingest.parse_time_limit,
    "launcher": ingest.launcher,
    "dependency_parent": ingest.dependency_parent,
    "job_id_parts": ingest.job_id_parts,
    "dedupe_jobs": ingest.dedupe_jobs,
    "cluster_from_filename": ingest.cluster_from_filename,
    "scan_fixed_width_ids": ingest.scan_fixed_width_ids,
    "scan_json_ids": ingest.scan_json_ids,
    "utilization_timeline": report.utilization_timeline,
    "job_durations": jobs.job_durations,
    "stretch": jobs.stretch,
    "watts_per_node": jobs.watts_per_node,
    "wasted_time": jobs.wasted_time,
    "exclude_reservations": jobs.exclude_reservations,
    "classify_purpose": ingest.classify_purpose,
    "drop_missing_user": ingest.drop_missing_user,
    "canonical_state": ingest.canonical_state,
    "drop_zero_nodes": ingest.drop_zero_nodes,
    "longest_job": jobs.longest_job,
    "report_window": report.report_window,
    "category_codes": jobs.category_codes,
    "user_usage_summary": summaries.user_usage_summary,
    "account_energy": summaries.account_energy,
    "partition_wait_summary": summaries.partition_wait_summary,
    "utilization_summary": report.utilization_summary,
}

EXTRA = {
    "job_table_columns": (duckdb_sql.JOB_COLUMNS_SQL, jobs.job_table),
    "job_table_scores": (duckdb_sql.SCORES_SQL, jobs.job_table),
    "scan_accounting": (duckdb_sql.SCAN_ACCOUNTING_SQL, ingest.scan_accounting),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in ("export_files", "export_lines", "cluster_config"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


CASES = [(name, duckdb_sql.REFERENCE_SQL[name], fn) for name, fn in QUERIES.items()] + [
    (name, sql, fn) for name, (sql, fn) in EXTRA.items()
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, fn):
    path = f"{data_root}/{folder}"
    res = _duck(path).execute(sql)
    cols = [c[0] for c in res.description]
    expected = [dict(zip(cols, r)) for r in res.fetchall()]
    actual = [r.asDict() for r in fn(spark, path).select(*cols).collect()]
    assert _rows(actual, cols) == _rows(expected, cols)
