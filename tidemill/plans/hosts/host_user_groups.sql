WITH latest AS (
    SELECT * FROM host_snapshots
    QUALIFY row_number() OVER (PARTITION BY host_uuid ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT host_uuid, uid, username, gid, groupname
FROM (SELECT host_uuid, unnest(user_accounts, recursive := true) FROM latest)
JOIN (SELECT host_uuid, unnest(user_groups, recursive := true) FROM latest) USING (host_uuid, gid)
