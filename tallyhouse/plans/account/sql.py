"""DuckDB reference queries for the account reports."""


def active_at(alias: str, as_of: str) -> str:
    """Build a SQL predicate that checks whether a membership or grant is active at ``as_of``."""
    return (
        f"{alias}.valid_from <= {as_of} AND coalesce({alias}.valid_to > {as_of}, true)"
    )


_NOW = "TIMESTAMP '2025-04-01'"

TABLE_STATES = """
states AS (
    SELECT * REPLACE (list_distinct(paths) AS paths), lead(committed_at) OVER history AS ended_at,
        lag(seq) OVER history AS previous_seq, lag(op) OVER history AS previous_op
    FROM snapshot_log
    WINDOW history AS (PARTITION BY namespace, table_name ORDER BY committed_at, seq)),
live AS (SELECT * FROM states WHERE ended_at IS NULL AND op != 'drop'),
holdings AS (SELECT seq, namespace AS holder, unnest(paths) AS path FROM live)
"""

JUDGED_REQUESTS = f"""
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM role_members m
            WHERE m.user_name = r.user_name AND m.role = r.role AND {active_at("m", "r.ts")})
        THEN 'not_member'
        WHEN NOT EXISTS (
            FROM role_grants g
            WHERE g.role = r.role AND g.privilege = r.privilege AND g.object_type = r.object_type
              AND g.object_name = r.object_name AND {active_at("g", "r.ts")})
        THEN 'no_grant' ELSE 'ok' END AS reason
    FROM (SELECT DISTINCT * FROM access_requests) r)
"""

CATALOG_AS_OF_TIME = f"""
WITH {TABLE_STATES},
days AS (SELECT make_date(2025, month, 1) AS as_of FROM range(1, 5) months(month))
SELECT as_of, namespace, table_name, seq, op, committed_at, schema_ddl, len(paths) AS path_count
FROM states JOIN days ON committed_at <= as_of AND coalesce(ended_at > as_of, true)
WHERE op != 'drop'
"""

SNAPSHOT_RETENTION = f"""
WITH {TABLE_STATES}
SELECT hours::BIGINT AS retention_hours, path, max(ended_at) AS released_at,
    count(*) AS snapshot_count
FROM (SELECT ended_at, unnest(paths) AS path FROM states), (VALUES (24), (2160)) periods(hours)
GROUP BY hours, path HAVING bool_and(coalesce(ended_at + to_hours(hours) <= {_NOW}, false))
"""

RESTORE_POINTS = f"""
WITH {TABLE_STATES},
authors AS (SELECT query_id, last(user_name ORDER BY seq) AS user_name FROM job_log GROUP BY 1)
SELECT s.seq, namespace, table_name, s.op, user_name,
    if(s.previous_op != 'drop', s.previous_seq, NULL) AS restore_seq,
    CASE WHEN restore_seq IS NULL THEN 'no_state'
        WHEN s.op = 'drop' AND live.seq IS NOT NULL THEN 'name_in_use'
        WHEN s.committed_at > {_NOW} - INTERVAL 24 HOURS THEN 'within_24_hours'
        WHEN s.committed_at > {_NOW} - INTERVAL 90 DAYS THEN 'within_90_days'
        ELSE 'expired' END AS verdict
FROM states s LEFT JOIN authors USING (query_id) LEFT JOIN live USING (namespace, table_name)
WHERE s.op IN ('update', 'truncate', 'replace', 'drop')
"""

CLONE_LINEAGE = """
WITH RECURSIVE births AS (SELECT * FROM snapshot_log WHERE op IN ('create', 'clone')),
parents AS (
    SELECT child.seq, child.namespace, child.table_name, child.op, max(parent.seq) AS parent_seq
    FROM births child
    LEFT JOIN snapshot_log source
        ON child.op = 'clone' AND source.seq = child.source_seq AND source.seq < child.seq
    LEFT JOIN births parent ON parent.namespace = source.namespace
        AND parent.table_name = source.table_name AND parent.seq <= source.seq
    GROUP BY 1, 2, 3, 4),
descent AS (
    SELECT *, seq AS root_seq, namespace AS root_namespace, table_name AS root_table,
        0::BIGINT AS depth
    FROM parents WHERE parent_seq IS NULL
    UNION ALL SELECT parents.*, root_seq, root_namespace, root_table, depth + 1
    FROM parents JOIN descent ON parents.parent_seq = descent.seq)
SELECT * EXCLUDE (op) FROM descent WHERE op = 'clone'
"""

CLONE_STORAGE_SHARING = f"""
WITH {TABLE_STATES},
shared AS (SELECT *, count(*) OVER (PARTITION BY path) AS holders FROM holdings)
SELECT namespace, table_name, count(path) AS path_count,
    count(*) FILTER (holders > 1) AS shared_paths, coalesce(sum(1 / holders), 0) AS attributed_paths
FROM live LEFT JOIN shared USING (seq) GROUP BY 1, 2
"""

NAMESPACE_TEARDOWN = f"""
WITH {TABLE_STATES},
needed AS (
    SELECT seq, path FROM holdings
    WHERE path IN (SELECT path FROM holdings WHERE NOT ends_with(holder, '__dev')))
SELECT namespace, table_name, seq AS last_seq, max(len(paths)) AS path_count,
    count(path) AS paths_still_used
FROM live LEFT JOIN needed USING (seq) WHERE ends_with(namespace, '__dev') GROUP BY 1, 2, 3
"""

HISTORY_LOOKUP = """
WITH ranked AS (
    SELECT session_id, query_id, query_text, start_time,
        row_number() OVER (PARTITION BY session_id ORDER BY start_time DESC, seq DESC)
            AS statements_back
    FROM job_log),
found AS (
    SELECT DISTINCT ON (session_id) * FROM ranked
    WHERE statements_back <= 5 AND starts_with(query_text, 'UPDATE') ORDER BY statements_back)
SELECT * FROM (SELECT DISTINCT session_id FROM job_log) LEFT JOIN found USING (session_id)
"""

LOAD_TIME_BY_WAREHOUSE_SIZE = """
WITH times AS (
    SELECT query_text, upper(warehouse_size) AS warehouse_size, count(*) AS runs,
        avg(elapsed_ms) AS mean_ms, min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms
    FROM job_log
    WHERE status = 'success' AND starts_with(query_text, 'COPY INTO')
      AND warehouse_size IS NOT NULL AND elapsed_ms > 0
    GROUP BY 1, 2)
SELECT *, max(mean_ms) FILTER (warehouse_size = 'SMALL') OVER (PARTITION BY query_text) / mean_ms
    AS speedup_over_small
FROM times
"""

RESULT_REUSE_AUDIT = """
WITH queries AS (
    SELECT *, lag(query_id) OVER same AS previous_query_id, lag(start_time) OVER same AS since
    FROM job_log WHERE status = 'success' AND query_text ILIKE 'select%'
    WINDOW same AS (PARTITION BY query_text ORDER BY start_time, seq)),
overtaken AS (
    SELECT q.seq FROM (SELECT *, unnest(tables_read) AS name FROM queries) q
    JOIN snapshot_log ON name = namespace || '.' || table_name
        AND committed_at > since AND committed_at <= start_time)
SELECT seq, query_id, previous_query_id,
    CASE WHEN since IS NULL THEN 'first_run'
        WHEN since + INTERVAL 24 HOURS <= start_time THEN 'expired'
        WHEN tables_read IS NULL THEN 'unknown_inputs'
        WHEN seq IN (FROM overtaken) THEN 'data_changed' ELSE 'reusable' END AS verdict
FROM queries
"""

ACCESS_AUDIT = f"""
WITH {JUDGED_REQUESTS}
SELECT request_id, ts, user_name, role, reason = 'ok' AS allowed, reason FROM judged
"""

EFFECTIVE_PRIVILEGES = f"""
SELECT user_name, role, privilege, object_type, object_name,
    nullif(max(coalesce(least(m.valid_to, g.valid_to), 'infinity')), 'infinity') AS held_until
FROM role_members m JOIN role_grants g USING (role)
WHERE {active_at("m", "TIMESTAMP '2025-03-01'")} AND {active_at("g", "TIMESTAMP '2025-03-01'")}
GROUP BY 1, 2, 3, 4, 5
"""

UNUSED_GRANTS = f"""
WITH {JUDGED_REQUESTS},
uses AS (SELECT * FROM judged WHERE reason = 'ok' AND ts < {_NOW})
SELECT role, privilege, object_type, object_name, count(DISTINCT request_id) AS use_count,
    count(DISTINCT user_name) AS user_count, max(ts) AS last_used,
    coalesce(max(ts) < {_NOW} - INTERVAL 30 DAYS, true) AS unused
FROM role_grants g LEFT JOIN uses USING (role, privilege, object_type, object_name)
WHERE {active_at("g", _NOW)} GROUP BY 1, 2, 3, 4
"""

WAREHOUSE_UTILISATION = """
WITH runs AS (
    SELECT seq, warehouse_name, epoch_ms(start_time) AS began, began + elapsed_ms AS ended
    FROM job_log WHERE warehouse_name IS NOT NULL AND elapsed_ms > 0),
covered AS (
    SELECT *, max(ended) OVER earlier AS busy_until FROM runs
    WINDOW earlier AS (
        PARTITION BY warehouse_name ORDER BY began, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
crowds AS (
    SELECT a.seq, count(*) AS running FROM runs a JOIN runs b USING (warehouse_name)
    WHERE b.began <= a.began AND a.began < b.ended GROUP BY 1)
SELECT warehouse_name, count(*) FILTER (coalesce(began > busy_until + 120000, true)) AS resumes,
    sum(greatest(0, ended + 120000 - greatest(began, busy_until + 120000))) / 1000 AS awake_seconds,
    sum(greatest(0, ended - greatest(began, busy_until))) / 1000 AS busy_seconds,
    max(running) AS peak_statements, 1 - busy_seconds / awake_seconds AS idle_share
FROM covered JOIN crowds USING (seq) GROUP BY 1
"""

TABLE_ACTIVITY = f"""
WITH {TABLE_STATES},
reads AS (
    SELECT seq AS job, user_name, start_time, unnest(tables_read) AS name
    FROM job_log WHERE status = 'success')
SELECT namespace, table_name, count(DISTINCT job) AS read_count,
    count(DISTINCT user_name) AS reader_count, max(start_time) AS last_read,
    max(committed_at) AS last_changed,
    greatest(last_read, last_changed) < {_NOW} - INTERVAL 30 DAYS AS dormant
FROM live LEFT JOIN reads ON name = namespace || '.' || table_name GROUP BY 1, 2
"""
