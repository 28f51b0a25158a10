SELECT * EXCLUDE (taken_at), min(taken_at) AS first_seen, max(taken_at) AS last_seen
FROM (SELECT host_uuid, taken_at, unnest(open_sockets, recursive := true) FROM host_snapshots)
WHERE socket_path <> '' OR remote_address <> ''
GROUP BY ALL
