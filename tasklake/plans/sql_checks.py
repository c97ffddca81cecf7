"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes, over the tables registered as views under their own
names (session time zone UTC), the same rows as the job of the same name in
:mod:`tasklake.plans.jobs` with its default parameters.  Tests run both and
compare.
"""

LIVE_TASKS_SQL = """
SELECT DISTINCT id, user_id, title, description, status, priority, due_at, created_at,
       updated_at, completed_at
FROM tasks WHERE deleted_at IS NULL
"""

SEARCH_TASKS_SQL = r"""
SELECT DISTINCT id, user_id FROM tasks
WHERE deleted_at IS NULL
  AND lower(title || ' ' || description) LIKE lower('%Pay_r%t%') ESCAPE '\'
"""

FILTER_STATUS_SQL = """
SELECT DISTINCT id, user_id, status FROM tasks
WHERE deleted_at IS NULL AND status = 'in_progress'
"""

FILTER_PRIORITY_SQL = """
SELECT DISTINCT id, user_id, priority FROM tasks
WHERE deleted_at IS NULL AND priority = 'high'
"""

FILTER_TIME_RANGES_SQL = """
SELECT DISTINCT id, user_id, created_at, due_at, completed_at FROM tasks
WHERE deleted_at IS NULL
  AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND due_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND completed_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
"""

LIST_TASKS_SQL = """
WITH c AS (
  SELECT DISTINCT id, user_id, created_at FROM tasks
  WHERE deleted_at IS NULL AND priority = 'high'
    AND due_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND due_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND lower(title || ' ' || description) LIKE '%quarterly report%'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST,
                                                              id DESC) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM c
)
SELECT user_id, CAST(pos AS INTEGER) AS pos, id AS task_id, n > 5 AS has_more,
       CASE WHEN n > 5 THEN max(CASE WHEN pos = 5 THEN id END) OVER (PARTITION BY user_id)
       END AS next_last_id
FROM r WHERE pos <= 5
"""

PAGE_PER_USER_SQL = """
WITH c AS (SELECT DISTINCT id, user_id, created_at FROM tasks WHERE deleted_at IS NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST,
                                                              id DESC) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM c
)
SELECT user_id, CAST(pos AS INTEGER) AS pos, id AS task_id, created_at, n > 20 AS has_more
FROM r WHERE pos <= 20
"""

KEYSET_PAGE_SQL = """
WITH c AS (SELECT DISTINCT id, user_id, created_at FROM tasks WHERE deleted_at IS NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST,
                                                              id DESC) AS n
  FROM c
), s AS (
  SELECT user_id, bool_or(n = 20 AND created_at IS NOT NULL) AS walk_on FROM r GROUP BY user_id
)
SELECT r.user_id, CAST((n - 1) // 20 + 1 AS INTEGER) AS page,
       CAST((n - 1) % 20 + 1 AS INTEGER) AS pos, id AS task_id
FROM r JOIN s USING (user_id)
WHERE n <= 20 OR s.walk_on
"""

_CLAIMABLE = """
  r.remind_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND (r.status = 'pending'
       OR (r.status = 'processing'
           AND r.updated_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 10 MINUTE))
  AND EXISTS (SELECT 1 FROM tasks t WHERE t.deleted_at IS NULL AND t.id = r.task_id
                                          AND t.user_id = r.user_id)
"""

DUE_REMINDERS_SQL = f"""
SELECT r.id, r.user_id, r.status, r.remind_at, r.attempts FROM reminders r
WHERE {_CLAIMABLE}
"""

OLDEST_DUE_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, id, remind_at FROM (
  SELECT r.id, r.remind_at, row_number() OVER (ORDER BY r.remind_at, r.id) AS pos
  FROM reminders r WHERE {_CLAIMABLE}
) WHERE pos <= 25
"""

DELIVERY_LOG_SQL = f"""
SELECT r.id,
       'reminder due: reminder_id=' || r.id || ' task_id=' || r.task_id || ' user_id='
       || r.user_id || ' type=' || r.type || ' remind_at='
       || strftime(r.remind_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS log_line
FROM reminders r WHERE {_CLAIMABLE}
"""

DUPLICATE_REMINDER_SLOTS_SQL = """
SELECT task_id, user_id, type, remind_at, count(*) AS holders FROM reminders
GROUP BY task_id, user_id, type, remind_at HAVING count(*) > 1
"""

RESOLVE_OWNERS_SQL = """
SELECT DISTINCT a.seq, a.kind, (u.id IS NOT NULL) AS known
FROM api_requests a LEFT JOIN users u ON a.user_id = u.id
"""

LOOKUP_USERS_BY_EMAIL_SQL = """
SELECT l.id AS legacy_id, u.id AS user_id
FROM legacy_users l LEFT JOIN users u ON l.email = u.email
"""

SENDABLE_REMINDERS_SQL = """
SELECT DISTINCT s.reminder_id,
       EXISTS (SELECT 1 FROM reminders r JOIN tasks t
                 ON t.id = r.task_id AND t.user_id = r.user_id AND t.deleted_at IS NULL
               WHERE r.id = s.reminder_id AND r.status = 'processing') AS sendable
FROM send_results s
"""

SCAN_TABLES_SQL = """
SELECT 'users' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_keys,
       count(*) FILTER (WHERE id IS NULL) AS null_keys FROM users
UNION ALL SELECT 'tasks', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM tasks
UNION ALL SELECT 'tags', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM tags
UNION ALL SELECT 'task_tags', count(*), count(DISTINCT task_id),
                 count(*) FILTER (WHERE task_id IS NULL) FROM task_tags
UNION ALL SELECT 'reminders', count(*), count(DISTINCT id),
                 count(*) FILTER (WHERE id IS NULL) FROM reminders
"""

AUDIT_INTEGRITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM tasks), g AS (SELECT DISTINCT * FROM tags),
l AS (SELECT DISTINCT * FROM task_tags), r AS (SELECT DISTINCT * FROM reminders),
u AS (SELECT DISTINCT * FROM users),
counts AS (
  SELECT 'tasks_due_at_null' AS rule, (SELECT count(*) FROM t WHERE due_at IS NULL) AS violations
  UNION ALL SELECT 'task_tags_user_null', (SELECT count(*) FROM l WHERE user_id IS NULL)
  UNION ALL SELECT 'tags_name_taken', (SELECT count(*) FROM (
      SELECT user_id, name FROM g WHERE user_id IS NOT NULL AND name IS NOT NULL
      GROUP BY user_id, name HAVING count(*) > 1))
  UNION ALL SELECT 'reminders_slot_taken', (SELECT count(*) FROM (
      SELECT 1 FROM r GROUP BY task_id, user_id, type, remind_at HAVING count(*) > 1))
  UNION ALL SELECT 'tasks_user_missing', (SELECT count(*) FROM t
      WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = t.user_id))
  UNION ALL SELECT 'tags_user_missing', (SELECT count(*) FROM g
      WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = g.user_id))
  UNION ALL SELECT 'task_tags_task_missing', (SELECT count(*) FROM l
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = l.task_id AND t.user_id = l.user_id))
  UNION ALL SELECT 'task_tags_tag_missing', (SELECT count(*) FROM l
      WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.id = l.tag_id AND g.user_id = l.user_id))
  UNION ALL SELECT 'reminders_task_missing', (SELECT count(*) FROM r
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = r.task_id AND t.user_id = r.user_id))
  UNION ALL SELECT 'reminders_user_missing', (SELECT count(*) FROM r
      WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = r.user_id))
)
SELECT rule, violations FROM counts WHERE violations > 0
"""

UPGRADE_LEGACY_TABLES_SQL = """
SELECT DISTINCT id, user_id, title, description, status, 'medium' AS priority,
       CAST(NULL AS TIMESTAMPTZ) AS due_at, created_at, updated_at,
       CAST(NULL AS TIMESTAMPTZ) AS completed_at, CAST(NULL AS TIMESTAMPTZ) AS deleted_at
FROM legacy_items
"""

UPGRADE_LEGACY_USERS_SQL = """
SELECT id, username, email, password_hash AS password, created_at, updated_at FROM legacy_users
"""

BACKFILL_DUE_AT_SQL = """
SELECT DISTINCT id, coalesce(created_at, updated_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS due_at
FROM tasks WHERE due_at IS NULL
"""

BACKFILL_LINK_OWNER_SQL = """
WITH l AS (SELECT DISTINCT * FROM task_tags WHERE user_id IS NULL),
t AS (SELECT DISTINCT id, user_id FROM tasks), g AS (SELECT DISTINCT id, user_id FROM tags)
SELECT l.task_id, l.tag_id, CASE WHEN t.user_id = g.user_id THEN t.user_id END AS user_id
FROM l LEFT JOIN t ON t.id = l.task_id LEFT JOIN g ON g.id = l.tag_id
"""


def _uuid(expr: str) -> str:
    """DuckDB text: the canonical lower-case hyphenated UUID of ``expr``, or NULL.

    Accepted forms: 36 characters with hyphens, the same in braces, with a
    case-insensitive urn:uuid: prefix, or 32 bare hex digits.
    """
    hex36 = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    digits = f"lower(regexp_replace(regexp_replace({expr}, '^[uU][rR][nN]:[uU][uU][iI][dD]:', ''), '[{{}}-]', '', 'g'))"
    return (f"(CASE WHEN regexp_full_match({expr}, '{hex36}') "
            f"OR regexp_full_match({expr}, '\\{{{hex36}\\}}') "
            f"OR regexp_full_match({expr}, '[uU][rR][nN]:[uU][uU][iI][dD]:{hex36}') "
            f"OR regexp_full_match({expr}, '[0-9a-fA-F]{{32}}') "
            f"THEN substr({digits}, 1, 8) || '-' || substr({digits}, 9, 4) || '-' || "
            f"substr({digits}, 13, 4) || '-' || substr({digits}, 17, 4) || '-' || "
            f"substr({digits}, 21, 12) END)")


_CALLS = """(SELECT DISTINCT * FROM api_requests WHERE kind = '{kind}')"""

# The Unicode white space characters, as a DuckDB text expression for trim().
_WHITE_SPACE = " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199,
    8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288))


def _trim(expr: str) -> str:
    return f"trim({expr}, {_WHITE_SPACE})"
_KNOWN = "(r.user_id IS NOT NULL AND r.user_id IN (SELECT id FROM users))"

LOOKUP_USERS_SQL = f"""
WITH r AS (SELECT seq, {_uuid('target_id')} AS uid FROM {_CALLS.format(kind='get_user')})
SELECT r.seq,
       CASE WHEN r.uid IS NULL THEN 'invalid' WHEN u.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       u.id, u.username, u.email, u.created_at, u.updated_at
FROM r LEFT JOIN users u ON u.id = r.uid
"""

LOOKUP_TASKS_SQL = f"""
WITH r AS (SELECT *, {_uuid('target_id')} AS tid FROM {_CALLS.format(kind='get_task')}),
t AS (SELECT DISTINCT id, user_id, title, status, priority, due_at, created_at
      FROM tasks WHERE deleted_at IS NULL),
j AS (SELECT r.seq, {_KNOWN} AS known, r.tid, t.* EXCLUDE (user_id)
      FROM r LEFT JOIN t ON t.id = r.tid AND t.user_id = r.user_id)
SELECT seq, CASE WHEN NOT known THEN 'unknown_user' WHEN tid IS NULL THEN 'invalid'
                 WHEN id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       CASE WHEN known AND id IS NOT NULL THEN title END AS title,
       CASE WHEN known AND id IS NOT NULL THEN status END AS status,
       CASE WHEN known AND id IS NOT NULL THEN priority END AS priority,
       CASE WHEN known AND id IS NOT NULL THEN due_at END AS due_at,
       CASE WHEN known AND id IS NOT NULL THEN created_at END AS created_at
FROM j
"""

LOOKUP_TAGS_SQL = f"""
WITH r AS (SELECT *, {_uuid('target_id')} AS gid FROM {_CALLS.format(kind='get_tag')}),
j AS (SELECT r.seq, {_KNOWN} AS known, r.gid, g.id, g.name, g.color
      FROM r LEFT JOIN tags g ON g.id = r.gid AND g.user_id = r.user_id AND g.deleted_at IS NULL)
SELECT seq, CASE WHEN NOT known THEN 'unknown_user' WHEN gid IS NULL THEN 'invalid'
                 WHEN id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       CASE WHEN known AND id IS NOT NULL THEN name END AS name,
       CASE WHEN known AND id IS NOT NULL THEN color END AS color
FROM j
"""

_VISIBLE_REMINDERS = """(SELECT m.* FROM reminders m WHERE EXISTS (
    SELECT 1 FROM tasks t WHERE t.deleted_at IS NULL AND t.id = m.task_id AND t.user_id = m.user_id))"""

LOOKUP_REMINDERS_SQL = f"""
WITH r AS (SELECT *, {_uuid('target_id')} AS rid FROM {_CALLS.format(kind='get_reminder')}),
j AS (SELECT r.seq, {_KNOWN} AS known, r.rid, m.id, m.task_id, m.type, m.status, m.remind_at,
             m.attempts
      FROM r LEFT JOIN {_VISIBLE_REMINDERS} m ON m.id = r.rid AND m.user_id = r.user_id)
SELECT seq, CASE WHEN NOT known THEN 'unknown_user' WHEN rid IS NULL THEN 'invalid'
                 WHEN id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       CASE WHEN known AND id IS NOT NULL THEN task_id END AS task_id,
       CASE WHEN known AND id IS NOT NULL THEN type END AS type,
       CASE WHEN known AND id IS NOT NULL THEN status END AS status,
       CASE WHEN known AND id IS NOT NULL THEN remind_at END AS remind_at,
       CASE WHEN known AND id IS NOT NULL THEN attempts END AS attempts
FROM j
"""

REMINDERS_FOR_TASKS_SQL = f"""
WITH r AS (SELECT *, {_uuid('task_id')} AS tid FROM {_CALLS.format(kind='task_reminders')}),
t AS (SELECT DISTINCT id, user_id FROM tasks WHERE deleted_at IS NULL),
o AS (SELECT r.seq, r.user_id,
             CASE WHEN NOT {_KNOWN} THEN 'unknown_user' WHEN r.tid IS NULL THEN 'invalid'
                  WHEN t.id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome, t.id AS tid
      FROM r LEFT JOIN t ON t.id = r.tid AND t.user_id = r.user_id)
SELECT o.seq, o.outcome, m.id AS reminder_id, m.type, m.status, m.remind_at
FROM o LEFT JOIN reminders m ON o.outcome = 'ok' AND m.task_id = o.tid AND m.user_id = o.user_id
"""

SELECT_BY_ID_SET_SQL = f"""
WITH items AS (
  SELECT DISTINCT seq, {_uuid(_trim("item"))} AS task_id
  FROM (SELECT seq, unnest(string_split(ids, ',')) AS item FROM api_requests
        WHERE kind IN ('delete_tasks', 'get_tasks_tags') AND ids IS NOT NULL)
)
SELECT DISTINCT i.seq, i.task_id, t.user_id
FROM items i JOIN tasks t ON t.id = i.task_id
WHERE i.task_id IS NOT NULL
"""

REJECT_PAST_TIMES_SQL = """
SELECT seq, kind, supplied, supplied < received_at AS past FROM (
  SELECT DISTINCT seq, kind, received_at,
         CASE WHEN kind IN ('insert_task', 'patch_task') THEN due_at ELSE remind_at END AS supplied
  FROM api_requests
  WHERE kind IN ('insert_task', 'patch_task', 'insert_reminder', 'patch_reminder')
) WHERE supplied IS NOT NULL
"""

CLAIM_DUE_SQL = f"""
SELECT r.id, 'processing' AS status, r.attempts + 1 AS attempts,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at, r.remind_at
FROM reminders r WHERE {_CLAIMABLE}
ORDER BY r.remind_at, r.id LIMIT 25
"""

_FIRST_REPORTS = """
  SELECT s.*, row_number() OVER (PARTITION BY s.reminder_id ORDER BY s.reported_at, s.result_id) AS n
  FROM send_results s WHERE {cond}
"""

MARK_SENT_SQL = f"""
WITH s AS ({_FIRST_REPORTS.format(cond='s.error IS NULL')}),
p AS (SELECT id FROM reminders WHERE status = 'processing')
SELECT s.result_id, s.reminder_id,
       CASE WHEN s.n = 1 AND p.id IS NOT NULL THEN 'ok' ELSE 'not_found' END AS outcome,
       CASE WHEN s.n = 1 AND p.id IS NOT NULL THEN s.reported_at END AS sent_at
FROM s LEFT JOIN p ON p.id = s.reminder_id
"""

MARK_FAILED_SQL = f"""
WITH s AS ({_FIRST_REPORTS.format(cond='s.error IS NOT NULL')}),
p AS (SELECT id, attempts FROM reminders WHERE status = 'processing')
SELECT s.result_id, s.reminder_id,
       CASE WHEN s.n = 1 AND p.id IS NOT NULL THEN 'ok' ELSE 'not_found' END AS outcome,
       CASE WHEN s.n = 1 AND p.id IS NOT NULL
            THEN CASE WHEN p.attempts >= 3 THEN 'failed' ELSE 'pending' END END AS status,
       CASE WHEN s.n = 1 AND p.id IS NOT NULL THEN s.error END AS last_attempt_error
FROM s LEFT JOIN p ON p.id = s.reminder_id
"""

CHECK_TAG_SETS_SQL = f"""
WITH r AS (SELECT * FROM {_CALLS.format(kind='replace_tags')}),
o AS (SELECT seq, user_id, tag_ids,
             CASE WHEN NOT {_KNOWN} THEN 'unknown_user'
                  WHEN tag_ids IS NULL
                       OR len(list_filter(tag_ids, lambda x: {_uuid(_trim("x"))} IS NULL)) > 0
                       OR len(list_filter(tag_ids, lambda x: x IS NULL)) > 0 THEN 'invalid'
                  ELSE 'ok' END AS outcome
      FROM r),
w AS (SELECT DISTINCT o.seq, o.user_id, {_uuid(_trim("x.x"))} AS tag_id
      FROM o, unnest(o.tag_ids) AS x(x) WHERE o.outcome = 'ok'),
c AS (SELECT w.seq, count(*) AS asked, count(g.id) AS found
      FROM w LEFT JOIN (SELECT DISTINCT id, user_id FROM tags WHERE deleted_at IS NULL) g
        ON g.id = w.tag_id AND g.user_id = w.user_id
      GROUP BY w.seq)
SELECT o.seq, o.outcome,
       CASE WHEN o.outcome = 'ok' THEN CAST(coalesce(c.asked, 0) AS INTEGER) END AS asked,
       CASE WHEN o.outcome = 'ok' THEN CAST(coalesce(c.found, 0) AS INTEGER) END AS found,
       CASE WHEN o.outcome = 'ok' THEN coalesce(c.asked, 0) = coalesce(c.found, 0) END AS passes
FROM o LEFT JOIN c USING (seq)
"""

_LIVE_LINKS = """(
  SELECT l.task_id, l.tag_id, l.user_id, g.name, g.color, g.created_at AS tag_created_at
  FROM (SELECT DISTINCT task_id, tag_id, user_id FROM task_tags) l
  JOIN tags g ON g.id = l.tag_id AND g.user_id = l.user_id AND g.deleted_at IS NULL
  WHERE EXISTS (SELECT 1 FROM tasks t WHERE t.id = l.task_id AND t.user_id = l.user_id
                                          AND t.deleted_at IS NULL))"""

TASKS_FOR_TAGS_SQL = f"""
WITH r AS (SELECT *, {_uuid('target_id')} AS gid FROM {_CALLS.format(kind='tag_tasks')}),
o AS (SELECT seq, user_id, gid,
             CASE WHEN NOT {_KNOWN} THEN 'unknown_user' WHEN gid IS NULL THEN 'invalid'
                  ELSE 'ok' END AS outcome FROM r),
f AS (SELECT DISTINCT o.seq, l.task_id, t.title, t.created_at
      FROM o JOIN {_LIVE_LINKS} l ON o.outcome = 'ok' AND l.tag_id = o.gid AND l.user_id = o.user_id
      JOIN (SELECT DISTINCT id, title, created_at FROM tasks WHERE deleted_at IS NULL) t
        ON t.id = l.task_id),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY seq ORDER BY created_at DESC NULLS FIRST,
                                                                task_id DESC) AS INTEGER) AS pos
      FROM f)
SELECT o.seq, o.outcome, p.pos, p.task_id, p.title, p.created_at
FROM o LEFT JOIN p USING (seq)
"""

TAGS_FOR_TASKS_SQL = f"""
WITH r AS (SELECT * FROM {_CALLS.format(kind='get_tasks_tags')}),
o AS (SELECT seq, user_id, ids,
             CASE WHEN NOT {_KNOWN} THEN 'unknown_user'
                  WHEN ids IS NULL OR ids = ''
                       OR len(list_filter(string_split(ids, ','), lambda x: {_uuid(_trim("x"))} IS NULL)) > 0
                  THEN 'invalid' ELSE 'ok' END AS outcome
      FROM r),
w AS (SELECT DISTINCT o.seq, o.user_id, {_uuid(_trim("x.x"))} AS task_id
      FROM o, unnest(string_split(o.ids, ',')) AS x(x) WHERE o.outcome = 'ok'),
f AS (SELECT w.seq, l.task_id, l.tag_id, l.name, l.color,
             CAST(row_number() OVER (PARTITION BY w.seq, l.task_id
                                     ORDER BY l.tag_created_at ASC NULLS LAST, l.tag_id) AS INTEGER)
               AS pos
      FROM w JOIN {_LIVE_LINKS} l ON l.task_id = w.task_id AND l.user_id = w.user_id)
SELECT o.seq, o.outcome, f.task_id, f.pos, f.tag_id, f.name, f.color
FROM o LEFT JOIN f USING (seq)
"""

AUDIT_OWNERSHIP_SQL = """
WITH t AS (SELECT DISTINCT * FROM tasks), g AS (SELECT DISTINCT * FROM tags),
l AS (SELECT DISTINCT * FROM task_tags), m AS (SELECT DISTINCT * FROM reminders),
u AS (SELECT DISTINCT id FROM users)
SELECT DISTINCT * FROM (
  SELECT 'tasks' AS table_name, 'user' AS fk, id AS row_key, 'missing' AS reason FROM t
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)
  UNION ALL
  SELECT 'tags', 'user', id, 'missing' FROM g
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)
  UNION ALL
  SELECT 'task_tags', 'task', l.task_id || '|' || l.tag_id,
         CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.id = l.task_id) THEN 'owner_mismatch'
              ELSE 'missing' END
  FROM l WHERE l.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM t WHERE t.id = l.task_id AND t.user_id = l.user_id)
  UNION ALL
  SELECT 'task_tags', 'tag', l.task_id || '|' || l.tag_id,
         CASE WHEN EXISTS (SELECT 1 FROM g WHERE g.id = l.tag_id) THEN 'owner_mismatch'
              ELSE 'missing' END
  FROM l WHERE l.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM g WHERE g.id = l.tag_id AND g.user_id = l.user_id)
  UNION ALL
  SELECT 'reminders', 'task', m.id,
         CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.id = m.task_id) THEN 'owner_mismatch'
              ELSE 'missing' END
  FROM m WHERE m.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM t WHERE t.id = m.task_id AND t.user_id = m.user_id)
  UNION ALL
  SELECT 'reminders', 'user', id, 'missing' FROM m
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)
)
"""

DAILY_TASK_BACKLOG_SQL = """
WITH t AS (SELECT DISTINCT id, created_at AS c, completed_at AS f, deleted_at AS x, due_at AS d
           FROM tasks WHERE created_at IS NOT NULL),
span AS (SELECT min(least(c, f, x)) AS low, max(greatest(c, f, x)) AS high FROM t),
days AS (SELECT unnest(generate_series(date_trunc('day', low), date_trunc('day', high), INTERVAL 1 DAY)) AS d0 FROM span)
SELECT CAST(d0 AS DATE) AS day,
       count(*) FILTER (c >= d0 AND c < d0 + INTERVAL 1 DAY) AS created,
       count(*) FILTER (f >= d0 AND f < d0 + INTERVAL 1 DAY) AS completed,
       count(*) FILTER (x >= d0 AND x < d0 + INTERVAL 1 DAY) AS deleted,
       count(*) FILTER (c < d0 + INTERVAL 1 DAY AND coalesce(f >= d0 + INTERVAL 1 DAY, true)
                        AND coalesce(x >= d0 + INTERVAL 1 DAY, true)) AS open_at_end,
       count(*) FILTER (c < d0 + INTERVAL 1 DAY AND coalesce(f >= d0 + INTERVAL 1 DAY, true)
                        AND coalesce(x >= d0 + INTERVAL 1 DAY, true) AND d < d0 + INTERVAL 1 DAY) AS overdue_at_end
FROM days CROSS JOIN t GROUP BY d0
"""

DELIVER_WITH_SENDER_SQL = """
WITH reported AS (
  SELECT reminder_id, error FROM send_results
  QUALIFY row_number() OVER (PARTITION BY reminder_id ORDER BY reported_at NULLS FIRST, result_id) = 1),
due AS (
  SELECT DISTINCT r.* FROM reminders r
  WHERE remind_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND (status = 'pending' OR status = 'processing' AND updated_at < TIMESTAMPTZ '2026-06-30 23:50:00+00')
    AND EXISTS (SELECT 1 FROM tasks t WHERE t.id = r.task_id AND t.user_id = r.user_id AND t.deleted_at IS NULL))
SELECT id, CASE WHEN error IS NULL THEN 'sent' WHEN attempts + 1 >= 3 THEN 'failed' ELSE 'pending' END AS status,
       attempts + 1 AS attempts, coalesce(error, last_attempt_error) AS last_attempt_error,
       CASE WHEN error IS NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE sent_at END AS sent_at
FROM due LEFT JOIN reported ON reminder_id = id
"""
