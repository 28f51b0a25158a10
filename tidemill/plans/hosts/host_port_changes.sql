WITH snapshots AS (SELECT DISTINCT ON (snapshot_id) * FROM host_snapshots), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY host_uuid ORDER BY taken_at, snapshot_id) AS step,
       (SELECT login.username FROM unnest(logged_in_users) AS logins(login) WHERE login.username IS NOT NULL
        ORDER BY login.login_time DESC NULLS LAST, login.username LIMIT 1) AS username
    FROM snapshots WHERE listening_ports IS NOT NULL
), entries AS (
    SELECT host_uuid, step, unnest(listening_ports) AS entry, 1 AS change FROM ordered
    UNION ALL SELECT host_uuid, step + 1, unnest(listening_ports), -1 FROM ordered
)
SELECT snapshot_id, entry.port, entry.protocol, host_uuid, taken_at, username,
       CASE WHEN sum(change) > 0 THEN 'added' ELSE 'removed' END AS action, abs(sum(change))::BIGINT AS copies
FROM entries JOIN ordered USING (host_uuid, step)
WHERE entry IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING sum(change) <> 0
