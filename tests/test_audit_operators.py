"""Address parsing, range labels, firewall verdicts, access and claim audits on small rows."""

from __future__ import annotations

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from lakekit.functions.ipv4 import ipv4_to_long, is_valid_ipv4, parse_cidr
from lakekit.operators.audit import audit_access, audit_claims, classify_flows, flow_rule_matches, label_ip


def test_validity_cases(spark):
    cases = {
        "10.0.0.1": True, "0.0.0.0": True, "255.255.255.255": True, "1.2.3.04": False,
        "256.1.1.1": False, " 10.0.0.1": False, "10.0.0.1 ": False, "10.0.0": False,
        "10.0.0.0.1": False, "::1": False, "": False, "+1.2.3.4": False, "1.2.3.-4": False,
        "01.2.3.4": False, "1..2.3": False, None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: r.ok for r in df.select("ip", is_valid_ipv4(F.col("ip")).alias("ok")).collect()}
    assert got == cases


def test_to_long_agrees_with_ipaddress(spark):
    rng = random.Random(7)
    ips = [str(ipaddress.IPv4Address(rng.randrange(2**32))) for _ in range(500)] + ["0.0.0.0", "255.255.255.255"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    for r in df.select("ip", ipv4_to_long(F.col("ip")).alias("n")).collect():
        assert r.n == int(ipaddress.IPv4Address(r.ip))


def test_cidr_ignores_host_bits(spark):
    df = spark.createDataFrame([("10.1.2.3/8",), ("0.0.0.0/0",), ("1.2.3.4/32",), ("1.2.3.4/33",), ("x/8",)], "c string")
    got = [r.p for r in df.select(parse_cidr(F.col("c")).alias("p")).collect()]
    assert (got[0].net, got[0].prefix, got[0].hi) == (10 << 24, 8, (11 << 24) - 1)
    assert (got[1].lo, got[1].hi) == (0, 2**32 - 1)
    assert got[2].lo == got[2].hi == int(ipaddress.IPv4Address("1.2.3.4"))
    assert got[3] is None and got[4] is None


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(
        [("any", "0.0.0.0/0"), ("internal", "10.0.0.0/8"), ("nodes", "10.32.0.0/20"),
         ("b-twin", "10.32.0.0/20"), ("host-bits", "192.168.1.77/24"), ("broken", "10.0.0/8")],
        "range_name string, cidr string")


def test_label_ip_most_specific(spark, ranges):
    flows = spark.createDataFrame(
        [(1, "10.32.0.5"), (2, "10.200.0.1"), (3, "8.8.8.8"), (4, "192.168.1.200"), (5, "10.32.16.0"),
         (6, "bad"), (7, None), (8, "10.32.15.255")],
        "flow_id long, src_ip string")
    got = {r.flow_id: (r.valid, r.range_name, r.prefix_len) for r in label_ip(flows, "src_ip", ranges).collect()}
    assert got == {
        1: (True, "b-twin", 20), 2: (True, "internal", 8), 3: (True, "any", 0), 4: (True, "host-bits", 24),
        5: (True, "internal", 8), 6: (False, None, None), 7: (False, None, None), 8: (True, "b-twin", 20),
    }



def test_label_ip_large_range_tables_give_the_same_labels(spark, ranges):
    flows = spark.createDataFrame(
        [(1, "10.32.0.5"), (2, "10.200.0.1"), (3, "8.8.8.8"), (4, "192.168.1.200"), (5, "10.32.16.0"),
         (6, "bad"), (7, None), (8, "10.32.15.255")],
        "flow_id long, src_ip string")
    small = label_ip(flows, "src_ip", ranges)
    large = label_ip(flows, "src_ip", ranges, range_limit=1)
    assert sorted(small.collect()) == sorted(large.collect())
    hinted = label_ip(flows, "src_ip", ranges, range_limit=1)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in hinted
    assert "NestedLoop" not in large._jdf.queryExecution().executedPlan().toString()

def test_label_ip_keeps_rows_with_repeated_addresses(spark, ranges):
    flows = spark.createDataFrame([(i, "10.32.0.5") for i in range(50)], "flow_id long, src_ip string")
    assert label_ip(flows, "src_ip", ranges).count() == 50


RULES = [
    ("allow-internal", 1000, "allow", ["10.0.0.0/8"], ["tcp", "udp"], [], [], False),
    ("allow-web", 1000, "allow", ["0.0.0.0/0"], ["tcp"], ["80", "8080-8090"], ["web"], False),
    ("deny-legacy", 1000, "deny", ["0.0.0.0/0"], ["tcp"], ["23"], [], False),
    ("allow-legacy", 1000, "allow", ["0.0.0.0/0"], ["tcp"], ["23"], [], False),
    ("early", 500, "allow", ["172.16.0.0/12"], ["tcp"], ["23"], [], False),
    ("off", 1, "deny", ["0.0.0.0/0"], ["tcp", "udp", "icmp"], [], [], True),
]
RULE_SCHEMA = ("rule_name string, priority int, action string, source_ranges array<string>, protocols array<string>, "
               "ports array<string>, target_tags array<string>, disabled boolean")
FLOW_SCHEMA = "flow_id long, src_ip string, protocol string, dst_port int, target_tags array<string>"


def test_classify_flows(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    flows = spark.createDataFrame([
        (1, "10.1.1.1", "TCP ", 443, []),          # internal, any port
        (2, "8.8.8.8", "tcp", 8090, ["web"]),      # inclusive upper bound of a range
        (3, "8.8.8.8", "tcp", 8091, ["web"]),      # just outside
        (4, "8.8.8.8", "tcp", 80, None),           # tags required, flow has none
        (5, "8.8.8.8", "tcp", 23, []),             # deny beats allow at equal priority
        (6, "172.16.5.5", "tcp", 23, []),          # lower priority number wins
        (7, "10.1.1.1", "icmp", None, []),         # protocol not listed
        (8, "10.1.1.1", "udp", None, []),          # null port matches an empty port list
        (9, "10.1.1.01", "tcp", 80, ["web"]),      # malformed address
        (10, "8.8.8.8", "6", 23, []),              # protocol number is not a name
    ], FLOW_SCHEMA)
    got = {r.flow_id: (r.verdict, r.rule_name, r.matches) for r in classify_flows(flows, rules).collect()}
    assert got == {
        1: ("allowed", "allow-internal", 1), 2: ("allowed", "allow-web", 1), 3: ("unmatched", None, 0),
        4: ("unmatched", None, 0), 5: ("denied", "deny-legacy", 2), 6: ("allowed", "early", 3),
        7: ("unmatched", None, 0), 8: ("allowed", "allow-internal", 1), 9: ("invalid", None, 0),
        10: ("unmatched", None, 0),
    }


def test_classify_flows_plan_has_no_shuffle_of_flows(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    flows = spark.createDataFrame([(1, "10.1.1.1", "tcp", 22, [])], FLOW_SCHEMA)
    plan = classify_flows(flows, rules)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_audit_access(spark):
    accounts = spark.createDataFrame([
        ("sa-a", "ns1", "ksa-a", ["roles/x", "roles/y"]),
        ("sa-unbound", None, None, ["roles/z"]),
    ], "account string, namespace string, k8s_sa string, roles array<string>")
    log = spark.createDataFrame([
        (1, "ns1", "ksa-a", "roles/x"), (2, "ns1", "ksa-a", "x"), (3, "ns1", "KSA-A", "roles/x"),
        (4, None, "ksa-a", "roles/x"), (5, "ns1", "ksa-a", "roles/z"), (6, None, None, "roles/z"),
    ], "audit_id long, namespace string, k8s_sa string, role string")
    got = {r.audit_id: (r.account, r.verdict) for r in audit_access(log, accounts).collect()}
    assert got == {1: ("sa-a", "granted"), 2: ("sa-a", "not_granted"), 3: (None, "unbound"),
                   4: (None, "unbound"), 5: ("sa-a", "not_granted"), 6: (None, "unbound")}


def test_audit_claims(spark):
    # Made-up token claims for the test; no real identities.
    good = '{"sub": "s", "actor": "a", "repository": "own/repo", "repository_owner": "own"}'
    rows = [
        (1, good),
        (2, good.replace('"own"', '"Own"')),
        (3, good.replace('"own"', '" own"')),
        (4, good.replace("own/repo", "own/other")),
        (5, good[:40]),
        (6, '{"sub": "s", "actor": 7, "repository": "own/repo", "repository_owner": "own"}'),
        (7, '{"sub": "s", "repository": "own/repo", "repository_owner": "own"}'),
        (8, "[1, 2]"),
        (9, ""),
        (10, good + " junk"),
        (11, good + good),
        (12, f" {good}\n"),
    ]
    tokens = spark.createDataFrame(rows, "token_id long, claims string")
    got = {r.token_id: r.verdict for r in audit_claims(tokens, "own", "own/repo").collect()}
    assert got == {1: "accepted", 2: "wrong_owner", 3: "wrong_owner", 4: "wrong_repository", 5: "invalid",
                   6: "invalid", 7: "invalid", 8: "invalid", 9: "invalid", 10: "invalid", 11: "invalid", 12: "accepted"}


def plain_label(flow, rules):
    """Matching rules and winner of one flow, rule by rule."""
    _, ip, proto, port, tags = flow
    try:
        address = ipaddress.IPv4Address(ip)
    except ValueError:
        return "invalid", None, 0
    hits = []
    for name, priority, action, ranges, protocols, ports, targets, disabled in rules:
        spans = [tuple(map(int, (p.split("-") * 2)[:2])) for p in ports]
        if (not disabled and any(address in ipaddress.ip_network(r) for r in ranges) and proto.strip().lower() in protocols
                and (not ports or port is not None and any(a <= port <= b for a, b in spans))
                and (not targets or set(targets) & set(tags or []))):
            hits.append((priority, action != "deny", name, action))
    if not hits:
        return "unmatched", None, 0
    return {"deny": "denied", "allow": "allowed"}[min(hits)[3]], min(hits)[2], len(hits)


@pytest.mark.parametrize("extra", [0, 3000])
def test_labels_match_a_plain_check_of_every_rule(spark, extra):
    rng = random.Random(5)
    rules = [
        ("host", 100, "deny", ["10.1.1.1/32"], ["tcp"], [], [], False),
        ("subnet", 200, "allow", ["10.1.1.0/24", "172.16.9.0/24", "10.1.0.0/16"], ["tcp", "udp"], ["22", "80-90"], [], False),
        ("site", 300, "allow", ["10.1.0.0/16"], ["tcp"], [], ["web"], False),
        ("off", 1, "deny", ["0.0.0.0/0"], ["tcp"], [], [], True),
        ("everyone", 400, "deny", ["0.0.0.0/0"], ["udp"], [], [], False),
    ] + [(f"r{i}", 500 + i % 7, rng.choice(["allow", "deny"]), [f"10.{i % 5}.{i % 250}.0/24"], ["tcp"], [], [], False) for i in range(extra)]
    flows = [
        (i, rng.choice(["10.1.1.1", "10.1.1.2", "10.1.2.3", "172.16.9.9", "8.8.8.8", "bad", "10.1.1.1\n", None]),
         rng.choice(["tcp", " UDP "]), rng.choice([None, 22, 85, 443]), rng.choice([None, [], ["web"]])) for i in range(200)]
    found = classify_flows(spark.createDataFrame(flows, FLOW_SCHEMA), spark.createDataFrame(rules, RULE_SCHEMA)).collect()
    assert {r.flow_id: (r.verdict, r.rule_name, r.matches) for r in found} == {f[0]: plain_label(f, rules) for f in flows}


def test_rule_matches_agree_with_the_verdicts(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    rng = random.Random(11)
    flows = spark.createDataFrame([
        (i, rng.choice(["10.1.1.1", "8.8.8.8", "172.16.5.5", "bad", None, "172.31.255.255"]),
         rng.choice(["tcp", "udp", " TCP ", "icmp"]), rng.choice([None, 22, 23, 80, 8085, 9000]),
         rng.choice([None, [], ["web"], ["x", "web"]]))
        for i in range(300)], FLOW_SCHEMA)
    small = sorted(flow_rule_matches(flows, rules).select("flow_id", "rule_name", "won").collect())
    assert small
    verdicts = {r.flow_id: (r.rule_name, r.matches) for r in classify_flows(flows, rules).collect()}
    for flow_id, (winner, matches) in verdicts.items():
        mine = [r for r in small if r.flow_id == flow_id]
        assert len(mine) == matches
        assert [r.rule_name for r in mine if r.won] == ([winner] if winner else [])


def test_calls_by_caller_range_cover_outside_and_malformed_callers(spark, tmp_path):
    import datetime as dt

    from oracle import differences, reference_sql

    from lakekit.plans.access import access_calls_by_caller_range
    from lakekit.sources.tables import SCHEMAS

    day = dt.datetime(2026, 11, 2, 9, tzinfo=dt.timezone.utc)
    nxt = day + dt.timedelta(days=1)
    # Made-up audit rows: pod, node, outside and malformed callers, and a call without namespace.
    calls = [
        (1, day, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "OK", "10.36.0.5"),
        (2, day, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "PERMISSION_DENIED", "10.36.0.5"),
        (3, day, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "OK", "10.32.0.9"),
        (4, day, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "OK", "8.8.8.8"),
        (5, day, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "OK", "999.1.1.1"),
        (6, day, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "OK", "10.36.0.5 "),
        (7, day, None, "ksa-x", "jobs.insert", "t", "roles/x", "OK", "10.36.0.6"),
        (8, nxt, "spark", "ksa-spark", "jobs.insert", "t", "roles/x", "OK", "10.36.0.7"),
    ]
    spark.createDataFrame(calls, SCHEMAS["access_audit"]).write.parquet(f"{tmp_path}/access_audit.parquet")
    spark.createDataFrame([("pods", "10.36.0.0/14"), ("nodes", "10.32.0.0/20"), ("internal", "10.0.0.0/8"),
                           ("any", "0.0.0.0/0")], SCHEMAS["ip_ranges"]).write.parquet(f"{tmp_path}/ip_ranges.parquet")
    out = access_calls_by_caller_range(spark, str(tmp_path))
    got = {(r.day, r.namespace, r.k8s_sa, r.caller_range): (r.calls, r.callers, r.denied_calls) for r in out.collect()}
    d0, d1 = day.date(), nxt.date()
    assert got == {
        (d0, "spark", "ksa-spark", "pods"): (2, 1, 1),
        (d0, "spark", "ksa-spark", "nodes"): (1, 1, 0),
        (d0, "spark", "ksa-spark", "any"): (1, 1, 0),
        (d0, "spark", "ksa-spark", None): (2, 2, 0),
        (d0, None, "ksa-x", "pods"): (1, 1, 0),
        (d1, "spark", "ksa-spark", "pods"): (1, 1, 0),
    }
    problems = differences(out, str(tmp_path), reference_sql("access_calls_by_caller_range"))
    assert not problems, "\n".join(problems)
