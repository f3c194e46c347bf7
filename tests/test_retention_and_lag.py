"""Weekly retention and lag causes against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from lakekit.plans.landing import curated_events
from lakekit.plans.telemetry import consumer_lag_breaches, lag_breach_pod_failures
from lakekit.plans.warehouse import contributor_retention_weekly
from lakekit.sources.tables import read_table


def test_retention_matches_a_plain_count(spark, sf0001):
    weeks = defaultdict(set)
    for r in curated_events(spark, sf0001).select("user_id", "event_date").distinct().collect():
        weeks[r.user_id].add(r.event_date - dt.timedelta(days=r.event_date.weekday()))
    active, sizes = defaultdict(int), defaultdict(int)
    for own in weeks.values():
        sizes[min(own)] += 1
        for week in own:
            active[min(own), (week - min(own)).days // 7] += 1
    found = {(r.cohort_week, r.week_number): (r.contributors, r.active, r.retention) for r in contributor_retention_weekly(spark, sf0001).collect()}
    assert found == {k: (sizes[k[0]], n, n / sizes[k[0]]) for k, n in active.items()}


def test_failures_near_lag_match_a_plain_search(spark, sf001):
    failed = [r for r in read_table(spark, sf001, "pod_events").collect() if r.phase == "Failed"]
    expected = []
    for e in consumer_lag_breaches(spark, sf001).collect():
        near = [f for f in failed if f.namespace == e.namespace and e.start_ts - dt.timedelta(minutes=15) <= f.ts <= e.end_ts]
        expected.append((e.namespace, e.pod, e.consumer_group, e.start_ts, e.end_ts, len(near), len({f.pod_uid for f in near}),
                         sum(f.pod == e.pod for f in near), min((f.ts for f in near), default=None)))
    found = [tuple(r) for r in lag_breach_pod_failures(spark, sf001).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected)) and any(r[5] for r in found)
