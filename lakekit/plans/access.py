"""Access jobs: workload access audits and CI identity token checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.audit import audit_access as resolve_access
from lakekit.operators.audit import audit_claims, label_ip
from lakekit.operators.quality import AcceptedValues, Condition, ForeignKey, NotNull, Unique, check_quality
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import land_text, read_zone
from lakekit.sources.tables import read_table

# The CI owner and repository whose tokens the platform trusts.
TRUSTED_OWNER = "northwind-data"
TRUSTED_REPOSITORY = "northwind-data/survey-platform"
AUDIT_STATUSES = ("OK", "PERMISSION_DENIED")


def _audited(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    log = read_table(spark, tables_dir, "access_audit")
    if columns:
        log = log.select(*columns)
    return resolve_access(log, read_table(spark, tables_dir, "service_accounts"))


def audit_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audited call with its bound account and verdict."""
    return _audited(spark, tables_dir, "audit_id", "namespace", "k8s_sa", "role").select(
        "audit_id", "account", "verdict")


def access_findings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and workload: calls split by verdict and by denial."""
    ensure_utc(spark)
    audited = _audited(spark, tables_dir, "ts", "namespace", "k8s_sa", "role", "status")
    denied = F.col("status") == "PERMISSION_DENIED"
    return audited.groupBy(F.to_date("ts").alias("day"), "namespace", "k8s_sa").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("verdict") == "granted").alias("granted"),
        F.count_if(F.col("verdict") == "not_granted").alias("not_granted"),
        F.count_if(F.col("verdict") == "unbound").alias("unbound"),
        F.count_if(denied).alias("denied"),
        F.count_if(denied & (F.col("verdict") == "granted")).alias("denied_but_granted"),
    )


def unused_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every granted (account, role) with the number of granted calls that used it."""
    accounts = read_table(spark, tables_dir, "service_accounts")
    grants = accounts.select("account", F.explode(F.array_distinct("roles")).alias("role")).distinct()
    used = (
        _audited(spark, tables_dir, "ts", "namespace", "k8s_sa", "role")
        .where(F.col("verdict") == "granted")
        .groupBy("account", "role")
        .agg(F.count(F.lit(1)).alias("calls"), F.max("ts").alias("last_used"))
    )
    out = grants.join(used, ["account", "role"], "left")
    calls = F.coalesce(F.col("calls"), F.lit(0)).cast("bigint")
    return out.select("account", "role", calls.alias("calls"), "last_used", (calls == 0).alias("unused"))


def check_audit_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness, completeness, accepted values, role naming and known workloads."""
    log = read_table(spark, tables_dir, "access_audit")
    accounts = read_table(spark, tables_dir, "service_accounts")
    return check_quality(log, [
        Unique("audit_id_unique", "audit_id"),
        NotNull("namespace_not_null", "namespace"),
        AcceptedValues("status_accepted", "status", AUDIT_STATUSES),
        Condition("role_prefixed", F.col("role").isNotNull() & ~F.col("role").startswith("roles/")),
        ForeignKey("workload_known", ("namespace", "k8s_sa"), accounts, ("namespace", "k8s_sa")),
    ])


def audit_ci_claims(spark: SparkSession, tables_dir: str, owner: str = TRUSTED_OWNER,
                    repository: str = TRUSTED_REPOSITORY) -> DataFrame:
    """Identity claims of every CI token and whether the token comes from the trusted repo."""
    tokens = read_table(spark, tables_dir, "ci_tokens")
    return audit_claims(tokens, owner, repository).select(
        "token_id", "issued_at", "sub", "actor", "repository", "repository_owner", "verdict")


def ci_actor_summary(spark: SparkSession, tables_dir: str, owner: str = TRUSTED_OWNER,
                     repository: str = TRUSTED_REPOSITORY) -> DataFrame:
    """Per CI actor: tokens, verdict counts, activity span and distinct repositories."""
    claims = audit_ci_claims(spark, tables_dir, owner, repository).where(F.col("actor").isNotNull())
    v = F.col("verdict")
    return claims.groupBy("actor").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(v == "accepted").alias("accepted"),
        F.count_if(v == "wrong_owner").alias("wrong_owner"),
        F.count_if(v == "wrong_repository").alias("wrong_repository"),
        F.count_if(v == "invalid").alias("invalid"),
        F.min("issued_at").alias("first_issued"),
        F.max("issued_at").alias("last_issued"),
        F.count_distinct("repository").alias("repositories"),
    )


def access_denials_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denied audited calls per method, resource and access verdict, with the number of distinct
    workloads; denials of granted roles point at policy or propagation problems."""
    audited = _audited(spark, tables_dir, "namespace", "k8s_sa", "method", "resource", "role", "status")
    denied = audited.where(F.col("status") == "PERMISSION_DENIED")
    return denied.groupBy("method", "resource", "verdict").agg(
        F.count(F.lit(1)).alias("denied"),
        F.count_distinct(F.struct("namespace", "k8s_sa")).alias("workloads"),
    )


def access_calls_by_caller_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and workload, audited calls grouped by the most specific configured range
    holding the caller address: calls, distinct caller addresses and denied calls.

    Workload identity calls are expected from the pod network; calls from node or outside
    ranges point at credentials used outside the workload.  An invalid caller address has a
    null range.  The range table is a broadcast lookup, so the log is labelled where it is read.
    """
    ensure_utc(spark)
    log = read_table(spark, tables_dir, "access_audit").select("ts", "namespace", "k8s_sa", "status", "caller_ip")
    labelled = label_ip(log, "caller_ip", read_table(spark, tables_dir, "ip_ranges"))
    return labelled.groupBy(F.to_date("ts").alias("day"), "namespace", "k8s_sa",
                            F.col("range_name").alias("caller_range")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("caller_ip").alias("callers"),
        F.count_if(F.col("status") == "PERMISSION_DENIED").alias("denied_calls"),
    )


def landed_claims_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CI tokens per repository owner, from their raw claims in the landing zone.

    Claims are landed as they came and scanned with a schema of the one field needed.  Lines that are no
    JSON are kept by the scan and counted as unreadable, under no owner.
    """
    root = new_run_dir(spark, "claims")
    land_text(read_table(spark, tables_dir, "ci_tokens").where(F.trim("claims") != "").select("claims"), root, "ci_claims", "all")
    claims = read_zone(spark, root, "landing", "ci_claims", "repository_owner string")
    readable = F.col("_corrupt_record").isNull()
    return claims.groupBy(F.when(readable, F.col("repository_owner")).alias("repository_owner")).agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(~readable).alias("unreadable"))
