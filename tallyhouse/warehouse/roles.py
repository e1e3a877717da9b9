"""Track role memberships and privilege grants.

Rows are never deleted. Revoking closes a row's validity period, so past access remains auditable.
These tables only record access; enforcement is left to the cluster and its storage layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.literals import literal
from tallyhouse.warehouse.tables import Warehouse

MEMBERS_TABLE = "role_members"
GRANTS_TABLE = "role_grants"

# (privilege, object type, object name)
Privilege = tuple[str, str, str]
_PRIVILEGE_COLUMNS = "privilege, object_type, object_name"


def grant_role(warehouse: Warehouse, role: str, users_df: DataFrame) -> None:
    """Grant a role to each ``user_name`` in ``users_df`` as of now, creating the role if new."""
    with warehouse.statement(f"GRANT ROLE {role} TO USERS"):
        warehouse.append(
            MEMBERS_TABLE,
            _open_validity_periods(
                warehouse, role, users_df.select("user_name").distinct()
            ),
        )


def grant_privileges(
    warehouse: Warehouse, role: str, privileges: Sequence[Privilege]
) -> None:
    """Grant privileges to a role, effective immediately."""
    values_sql = _privileges_to_sql(privileges)
    with warehouse.statement(f"GRANT {values_sql} TO ROLE {role}"):
        grants_df = warehouse.spark.sql(
            f"VALUES {values_sql} AS granted({_PRIVILEGE_COLUMNS})"
        )
        warehouse.append(
            GRANTS_TABLE, _open_validity_periods(warehouse, role, grants_df)
        )


def revoke_privileges(
    warehouse: Warehouse, role: str, privileges: Sequence[Privilege]
) -> None:
    """Revoke the given privileges from a role, effective immediately."""
    values_sql = _privileges_to_sql(privileges)
    with warehouse.statement(f"REVOKE {values_sql} FROM ROLE {role}"):
        condition = (
            f"role = {literal(role)} AND ({_PRIVILEGE_COLUMNS}) IN ({values_sql})"
        )
        _close_validity_periods(warehouse, GRANTS_TABLE, condition)


def drop_role(warehouse: Warehouse, role: str) -> None:
    """Expire all of a role's memberships and grants. This is a no-op if the role does not exist."""
    with warehouse.statement(f"DROP ROLE IF EXISTS {role}"):
        for table in (MEMBERS_TABLE, GRANTS_TABLE):
            _close_validity_periods(warehouse, table, f"role = {literal(role)}")


def _privileges_to_sql(privileges: Sequence[Privilege]) -> str:
    return ", ".join(
        f"({', '.join(map(literal, privilege))})" for privilege in privileges
    )


def _open_validity_periods(warehouse: Warehouse, role: str, df: DataFrame) -> DataFrame:
    now = literal(warehouse.clock())
    return df.selectExpr(
        "*", f"{literal(role)} AS role", f"{now} AS valid_from", "NULL AS valid_to"
    )


def _close_validity_periods(warehouse: Warehouse, table: str, condition: str) -> None:
    now = literal(warehouse.clock())
    open_filter = (
        f"{condition} AND (valid_to IS NULL OR valid_to > greatest(valid_from, {now}))"
    )
    warehouse.update(table, {"valid_to": f"greatest(valid_from, {now})"}, open_filter)
