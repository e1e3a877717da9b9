"""Role-based access control (RBAC) reports: effective privileges and access audits.

Users are members of roles, and roles are granted privileges. Memberships and grants are active
from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, or null if open-ended). There is no
role inheritance.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.literals import literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.account import REPORT_TIME
from tallyhouse.sources.tables import read_table

MEMBERSHIP_KEY = ["user_name", "role"]
GRANT = ["role", "privilege", "object_type", "object_name"]

# End of a validity period, encoded so that open-ended periods sort last.
_PERIOD_END = "struct(valid_to IS NULL AS never, valid_to AS at)"


class AccessPolicy:
    """Membership and grant timelines, built once and reused to authorise requests.

    A timestamp is covered if and only if it is before the latest end of the periods that started
    at or before it. Overlapping and duplicate rows therefore need no cleanup and cause no fan-out.
    """

    def __init__(self, members: DataFrame, grants: DataFrame):
        self._members = Timeline(
            members, MEMBERSHIP_KEY, time="valid_from", value=_PERIOD_END
        )
        self._grants = Timeline(grants, GRANT, time="valid_from", value=_PERIOD_END)

    def check(self, requests: DataFrame) -> DataFrame:
        """Add ``allowed`` and ``reason`` ('ok', 'not_member' or 'no_grant') to each request."""
        with_period_ends = self._grants.look_up(
            self._members.look_up(requests, "ts", "membership_end"), "ts", "grant_end"
        )
        reason = """CASE
            WHEN (membership_end.never OR membership_end.at > ts) IS NOT TRUE THEN 'not_member'
            WHEN (grant_end.never OR grant_end.at > ts) IS NOT TRUE THEN 'no_grant'
            ELSE 'ok' END AS reason"""
        return with_period_ends.selectExpr(
            "* EXCEPT (membership_end, grant_end)", reason, "reason = 'ok' AS allowed"
        )


def audit_requests(
    requests: DataFrame, members: DataFrame, grants: DataFrame
) -> DataFrame:
    """Deduplicate redelivered requests and mark each request as allowed or denied."""
    return AccessPolicy(members, grants).check(requests.distinct())


def privileges_at(members: DataFrame, grants: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's privileges by role at ``as_of``.

    ``held_until`` is the earlier of the membership's and the grant's end times.
    """
    roles = _get_active_periods(members, MEMBERSHIP_KEY, literal(as_of), "member_until")
    privileges = _get_active_periods(grants, GRANT, literal(as_of), "granted_until")
    return lookup_join(roles, privileges, ["role"]).selectExpr(
        "user_name", *GRANT, "least(member_until, granted_until) AS held_until"
    )


def privilege_counts(
    members: DataFrame, grants: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Count each user's distinct roles and privileges at each timestamp, including zero counts."""
    explode_timestamps = (
        f"explode(array({', '.join(map(literal, timestamps))})) AS moment"
    )
    roles = members.selectExpr("*", explode_timestamps).selectExpr(
        "user_name", "moment", f"if({_active_at('moment')}, role, NULL) AS role"
    )
    privileges = grants.selectExpr("*", explode_timestamps).filter(_active_at("moment"))
    privileges = privileges.select("moment", *GRANT)
    return (
        lookup_join(roles.distinct(), privileges.distinct(), ["moment", "role"], "left")
        .groupBy("user_name", "moment")
        .agg(
            expr("count(DISTINCT role) AS role_count"),
            expr(
                "count(DISTINCT privilege, object_type, object_name) AS privilege_count"
            ),
        )
    )


def grant_usage(
    requests: DataFrame,
    members: DataFrame,
    grants: DataFrame,
    now: datetime,
    idle_days: int = 30,
) -> DataFrame:
    """Summarise allowed requests per active grant and flag grants unused for over ``idle_days``."""
    allowed = audit_requests(
        requests.filter(f"ts < {literal(now)}"), members, grants
    ).filter("allowed")
    usage = allowed.groupBy(*GRANT).agg(
        expr("count(*) AS uses"),
        expr("count(DISTINCT user_name) AS users"),
        expr("max(ts) AS last_used"),
    )
    active_grants = grants.filter(_active_at(literal(now))).select(*GRANT).distinct()
    return active_grants.join(usage, GRANT, "left").selectExpr(
        *GRANT,
        "coalesce(uses, 0) AS use_count",
        "coalesce(users, 0) AS user_count",
        "last_used",
        f"coalesce(last_used < {literal(now - timedelta(days=idle_days))}, true) AS unused",
    )


def read_roles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the role membership and role grant tables from ``data_dir``."""
    return read_table(spark, data_dir, "role_members"), read_table(
        spark, data_dir, "role_grants"
    )


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each access request is allowed or denied."""
    audited = audit_requests(
        read_table(spark, data_dir, "access_requests"), *read_roles(spark, data_dir)
    )
    return audited.select("request_id", "ts", "user_name", "role", "allowed", "reason")


def effective_privileges(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Report each user's privileges by role and object at ``as_of``."""
    return privileges_at(*read_roles(spark, data_dir), as_of)


def unused_grants(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report active grants, flagging those unused for 30 days as candidates for revocation."""
    requests = read_table(spark, data_dir, "access_requests")
    return grant_usage(requests, *read_roles(spark, data_dir), now)


def _active_at(as_of: str) -> str:
    return f"valid_from <= {as_of} AND (valid_to IS NULL OR valid_to > {as_of})"


def _get_active_periods(
    periods: DataFrame, keys: Sequence[str], as_of: str, end_col: str
) -> DataFrame:
    active_periods = periods.filter(_active_at(as_of))
    return active_periods.groupBy(*keys).agg(
        expr(f"max({_PERIOD_END}).at AS {end_col}")
    )
