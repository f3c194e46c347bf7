"""Policy audits over logs: address ranges, firewall rules, workload access and CI claims.

Every audit labels each log row and keeps one output row per input row.  Rule, range and
account tables are small lookup tables: they are joined by broadcast after a size check, so the
log itself is never shuffled and a hot address or workload cannot skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.events import json_object
from lakekit.functions.ipv4 import ipv4_to_long, is_valid_ipv4, parse_cidr
from lakekit.operators.series import with_neighbour, with_running_sum
from lakekit.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small, fits_broadcast


def parsed_ranges(ranges: DataFrame, name_col: str = "range_name", cidr_col: str = "cidr") -> DataFrame:
    """``(range_name, prefix, net)`` for every well-formed CIDR (host bits cleared)."""
    return ranges.select(F.col(name_col).alias("range_name"), parse_cidr(F.col(cidr_col)).alias("c")).where(
        F.col("c").isNotNull()).select("range_name", F.col("c.prefix").alias("prefix"), F.col("c.net").alias("net"))


def label_ip(df: DataFrame, ip_col: str, ranges: DataFrame, name_col: str = "range_name",
             cidr_col: str = "cidr", range_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Append ``valid``, ``range_name`` and ``prefix_len``: the most specific range containing
    the address in ``ip_col`` (ties on prefix length go to the smallest name).

    For each prefix length present among the ranges, the address is shifted right to its
    network number and equi-joined to the ranges of that length; the longest matching prefix
    wins.  Joins are equality joins (hash joins, never a nested loop) and the range table is
    broadcast when it has at most ``range_limit`` rows.  Invalid addresses get null labels.
    """
    ranges_p = parsed_ranges(ranges, name_col, cidr_col)
    # At most 33 distinct values (prefix lengths 0..32), whatever the size of the range table.
    prefixes = sorted((r.prefix for r in ranges_p.select("prefix").distinct().collect()), reverse=True)
    small = fits_broadcast(ranges_p, range_limit)
    out = df.withColumn("__ip", ipv4_to_long(F.col(ip_col)))
    names = []
    for p in prefixes:
        shift = 32 - p
        # One name per network of this length: the smallest name breaks ties.
        table = ranges_p.where(F.col("prefix") == p).groupBy(
            F.shiftright("net", shift).alias(f"__key{p}")).agg(F.min("range_name").alias(f"__name{p}"))
        if small:
            table = F.broadcast(table)
        out = out.join(table, F.shiftright(out["__ip"], shift) == table[f"__key{p}"], "left").drop(f"__key{p}")
        names.append((p, F.col(f"__name{p}")))
    range_name = F.coalesce(*[n for _, n in names]) if names else F.lit(None).cast("string")
    prefix_len = F.coalesce(*[F.when(n.isNotNull(), F.lit(p)) for p, n in names]) if names else F.lit(None)
    return out.select(
        *[F.col(c) for c in df.columns],
        F.col("__ip").isNotNull().alias("valid"),
        range_name.alias("range_name"),
        prefix_len.cast("int").alias("prefix_len"),
    )


def _port_span(p: Column) -> Column:
    """``struct(lo, hi)`` for a port text ``n`` or ``a-b`` (null when malformed)."""
    ok = p.rlike(r"^[0-9]+(-[0-9]+)?\z")
    return F.when(ok, F.struct(
        F.substring_index(p, "-", 1).try_cast("int").alias("lo"),
        F.substring_index(p, "-", -1).try_cast("int").alias("hi")))


def parsed_rules(rules: DataFrame) -> DataFrame:
    """Enabled firewall rules, one row per rule and source range: a parsed struct ``r``, the range's ``prefix`` and ``net``."""
    enabled = rules.where(~F.coalesce(F.col("disabled"), F.lit(False))).groupBy(*rules.columns).agg(
        F.count(F.lit(1)).cast("int").alias("copies"))
    nets = F.filter(F.transform(F.coalesce(F.col("source_ranges"), F.array()), parse_cidr), lambda c: c.isNotNull())
    parsed = enabled.select(F.explode(nets).alias("n"), F.struct(
        F.col("priority").alias("priority"),
        F.when(F.lower(F.col("action")) == "deny", 0).otherwise(1).alias("deny_first"),
        F.col("rule_name").alias("rule_name"),
        F.lower(F.col("action")).alias("action"),
        F.col("copies").alias("copies"),
        F.transform(F.coalesce(F.col("protocols"), F.array()), lambda x: F.lower(F.trim(x))).alias("protocols"),
        F.coalesce(F.col("ports"), F.array().cast("array<string>")).alias("ports_text"),
        F.transform(F.coalesce(F.col("ports"), F.array().cast("array<string>")), _port_span).alias("ports"),
        F.coalesce(F.col("target_tags"), F.array().cast("array<string>")).alias("tags"),
    ).alias("r"))
    return parsed.select("r", "n.prefix", "n.net")


def _rule_applies(r: Column, proto: Column, port: Column, tags: Column) -> Column:
    """Protocol, port and target-tag conditions of parsed rule ``r`` for one flow."""
    proto_ok = F.array_contains(r["protocols"], proto)
    port_ok = (F.size(r["ports_text"]) == 0) | F.exists(r["ports"], lambda s: (port >= s["lo"]) & (port <= s["hi"]))
    tag_ok = (F.size(r["tags"]) == 0) | F.arrays_overlap(r["tags"], tags)
    return proto_ok & port_ok & tag_ok


def _verdict(winner: Column, src_ip: Column) -> Column:
    return (
        F.when(~is_valid_ipv4(src_ip), "invalid")
        .when(winner.isNull(), "unmatched")
        .when(winner["action"] == "deny", "denied")
        .otherwise("allowed")
    )


def _with_hits(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """Flows with ``__hit`` (the matching parsed rules) and ``__win`` (the winner's
    ``(priority, deny_first, rule_name, action)``).

    Rules are grouped into one row per source network.  For each prefix length present (at most
    33) the flow's address is shifted to its network number and joined to that table, so a flow
    meets only rules whose range holds its address, and keeps those whose other conditions fit.
    Flows are never aggregated, so this works on a stream too.
    """
    ranges = parsed_rules(rules)
    prefixes = sorted(row.prefix for row in ranges.select("prefix").distinct().collect())
    small = fits_broadcast(ranges)
    out = flows.select(
        "*", ipv4_to_long(F.col("src_ip")).alias("__ip"), F.lower(F.trim(F.col("protocol"))).alias("__proto"),
        F.coalesce(F.col("target_tags"), F.array().cast("array<string>")).alias("__tags"))
    for p in prefixes:
        shift = 32 - p
        table = ranges.where(F.col("prefix") == p).groupBy(F.shiftright("net", shift).alias("__net")).agg(
            F.collect_set("r").alias("__rules"))
        table = F.broadcast(table) if small else table
        joined = out.join(table, F.shiftright(out["__ip"], shift) == table["__net"], "left")
        fits = F.filter("__rules", lambda r: F.coalesce(
            _rule_applies(r, F.col("__proto"), F.col("dst_port"), F.col("__tags")), F.lit(False)))
        out = joined.select(*out.columns, F.coalesce(fits, F.array()).alias(f"__hit{p}"))
    hits = F.array_distinct(F.concat(*[F.col(f"__hit{p}") for p in prefixes])) if prefixes else F.array().cast(
        f"array<{ranges.schema['r'].dataType.simpleString()}>")
    repeated = F.flatten(F.transform(hits, lambda r: F.array_repeat(r, r["copies"])))  # as often as the rule is listed
    hit = out.select(*flows.columns, repeated.alias("__hit"))
    return hit.withColumn("__win", F.array_min(F.transform("__hit", lambda r: F.struct(
        r["priority"], r["deny_first"], r["rule_name"], r["action"]))))


def classify_flows(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """Append ``verdict`` (allowed, denied, unmatched, invalid), ``rule_name`` (the winner) and
    ``matches`` (matching enabled rules) to every flow.

    A rule matches when the source address lies in one of its ranges, the protocol (trimmed,
    lower-cased) is listed, the port is listed or inside a listed ``a-b`` range (an empty list
    means any port; a null port matches only an empty list) and the target tags are empty or
    overlap the flow's.  The lowest priority wins, then deny before allow, then the name.
    """
    return _with_hits(flows, rules).select(
        *[F.col(c) for c in flows.columns],
        _verdict(F.col("__win"), F.col("src_ip")).alias("verdict"),
        F.col("__win.rule_name").alias("rule_name"),
        F.size("__hit").cast("int").alias("matches"),
    )


def flow_rule_matches(flows: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per flow and enabled rule matching it (rules as in :func:`classify_flows`): the
    flow's columns, ``rule_name`` and ``won`` (the rule decides the flow's verdict).

    Flows matching no rule give no row.
    """
    # explode_outer, then a filter on its output: a plain explode lets the optimizer add a
    # non-empty filter below it that evaluates the rule matching a second time.
    exploded = _with_hits(flows, rules).select(
        *[F.col(c) for c in flows.columns], F.explode_outer("__hit").alias("__r"), "__win").where(F.col("__r").isNotNull())
    return exploded.select(*flows.columns, F.col("__r.rule_name").alias("rule_name"),
                           (F.col("__r.rule_name") == F.col("__win.rule_name")).alias("won"))


def audit_access(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Append ``account`` and ``verdict`` to every audited call.

    The call's workload ``(namespace, k8s_sa)`` binds to the account with the same pair
    (exact, case-sensitive; nulls never bind).  ``granted`` when the needed role is one of the
    account's roles by exact name, ``not_granted`` otherwise, ``unbound`` without a binding.
    """
    bindings = (
        accounts.where(F.col("namespace").isNotNull() & F.col("k8s_sa").isNotNull())
        .groupBy("namespace", "k8s_sa")
        .agg(F.min_by(F.struct("account", "roles"), "account").alias("b"))
        .select(
            F.col("namespace").alias("__ns"), F.col("k8s_sa").alias("__sa"),
            F.col("b.account").alias("account"), F.col("b.roles").alias("__roles"),
        )
    )
    bindings = broadcast_if_small(bindings)
    joined = log.join(bindings, (log["namespace"] == bindings["__ns"]) & (log["k8s_sa"] == bindings["__sa"]),
                      "left")
    verdict = (
        F.when(F.col("account").isNull(), "unbound")
        .when(F.coalesce(F.array_contains(F.col("__roles"), F.col("role")), F.lit(False)), "granted")
        .otherwise("not_granted")
    )
    return joined.select(*[log[c] for c in log.columns], F.col("account"), verdict.alias("verdict"))


CLAIM_FIELDS = ("sub", "actor", "repository", "repository_owner")


def audit_claims(tokens: DataFrame, owner: str, repository: str, claims_col: str = "claims") -> DataFrame:
    """Append the ``sub``, ``actor``, ``repository`` and ``repository_owner`` claims (when they
    are JSON strings) and a ``verdict``: ``invalid`` (not a JSON object or a claim missing),
    ``wrong_owner``, ``wrong_repository`` or ``accepted``.  Comparisons are exact."""
    text = F.col(claims_col)
    with_obj = tokens.withColumn("__obj", json_object(text))

    def claim(name: str) -> Column:
        path = F.lit(f"$.{name}")
        value = F.call_function("variant_get", F.col("__obj"), path, F.lit("string"))
        kind = F.call_function("schema_of_variant", F.call_function("variant_get", F.col("__obj"), path))
        return F.when(kind == "STRING", value)

    fields = with_obj.select(*[F.col(c) for c in tokens.columns], F.col("__obj"),
                             *[claim(c).alias(c) for c in CLAIM_FIELDS])
    missing = F.lit(False)
    for c in CLAIM_FIELDS:
        missing = missing | F.col(c).isNull()
    verdict = (
        F.when(F.col("__obj").isNull() | missing, "invalid")
        .when(F.col("repository_owner") != F.lit(owner), "wrong_owner")
        .when(F.col("repository") != F.lit(repository), "wrong_repository")
        .otherwise("accepted")
    )
    return fields.withColumn("verdict", verdict).drop("__obj")


def covering_blocks(addresses: DataFrame, ip: str) -> DataFrame:
    """Distinct addresses (bigint column ``ip``) with ``net`` and ``prefix`` of their block in the shortest cover.

    The cover is the shortest list of networks that hold exactly these addresses.  Within a run of
    adjacent addresses, the block of an address is the largest network around it that the run contains.
    Runs are numbered in spans of 65,536 addresses, so no task sees them all.
    """
    span = F.shiftright(ip, 16)
    before = with_neighbour(addresses, [], [ip], [ip], span, "__before")
    begins = F.coalesce(F.col(f"__before.{ip}") != F.col(ip) - 1, F.lit(True))
    numbered = with_running_sum(before, [], [ip], begins.cast("int"), span, "__run").drop("__before")
    runs = numbered.groupBy("__run").agg(F.min(ip).alias("__lo"), F.max(ip).alias("__hi"))
    joined = numbered.join(broadcast_if_small(runs), "__run")

    def net(bits: Column) -> Column:
        return F.call_function("shiftleft", F.call_function("shiftright", F.col(ip), bits), bits)

    def inside(bits: Column) -> Column:
        return (net(bits) >= F.col("__lo")) & (net(bits) + F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1 <= F.col("__hi"))

    bits = F.array_max(F.filter(F.sequence(F.lit(0), F.lit(32)), inside))
    return joined.withColumn("__bits", bits).select(*addresses.columns, net(F.col("__bits")).alias("net"), (32 - F.col("__bits")).alias("prefix"))
