WITH latest AS (
    SELECT * FROM host_snapshots
    QUALIFY row_number() OVER (PARTITION BY host_uuid ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT host_uuid, username, count(*) AS key_count, min(host_key) AS host_key
FROM (SELECT host_uuid, unnest(user_accounts, recursive := true) FROM latest)
JOIN (SELECT host_uuid, unnest(known_hosts, recursive := true) FROM latest) USING (host_uuid, uid)
GROUP BY host_uuid, username
