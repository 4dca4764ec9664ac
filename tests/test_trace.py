"""Workload traces against plain Python over the job table."""

from collections import defaultdict
from pathlib import Path

from jobtrace.plans import jobs


def test_trace_equals_a_plain_numbering(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    found = {(r.cluster, r.line_no): r for r in jobs.workload_trace(spark, data_dir, f"{scratch}/traces").collect()}
    clusters = defaultdict(list)
    for row in jobs.job_table(spark, data_dir).collect():
        clusters[row.cluster].append(row)
    assert len(found) == sum(map(len, clusters.values()))
    for cluster, rows in clusters.items():
        rows.sort(key=lambda r: (r.submit_ts, r.line_no))
        number = {r.line_no: k for k, r in enumerate(rows, 1)}
        labelled = {r.job_label: number[r.line_no] for r in sorted(rows, key=lambda r: r.line_no)}
        for row in rows:
            got = found[cluster, row.line_no]
            assert got.job_number == number[row.line_no]
            assert got.submit_s == (row.submit_ts - rows[0].submit_ts).total_seconds()
            assert got.preceding_job == (labelled.get(str(row.parent_id), -1) if row.parent_id is not None else -1)
            assert (got.user_id, got.requested_s) == (row.user_code + 1 if row.user_code >= 0 else -1, row.limit_s or -1)
        parts = sorted(Path(scratch, "traces", f"cluster={cluster}").glob("part-*"), key=lambda f: f.name)
        lines = [line.split() for f in parts for line in f.read_text().splitlines()]
        assert [int(x[0]) for x in lines] == list(range(1, len(rows) + 1)) and {len(x) for x in lines} == {18}
