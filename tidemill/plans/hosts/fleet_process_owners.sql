WITH latest AS (
    SELECT * FROM host_snapshots
    QUALIFY row_number() OVER (PARTITION BY host_uuid ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT process_name, username, count(DISTINCT host_uuid) AS hosts
FROM (SELECT host_uuid, unnest(processes, recursive := true) FROM latest)
JOIN (SELECT host_uuid, unnest(user_accounts, recursive := true) FROM latest) USING (host_uuid, uid)
GROUP BY ALL
