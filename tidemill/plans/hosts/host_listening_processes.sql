WITH snapshots AS (SELECT DISTINCT ON (snapshot_id) * FROM host_snapshots)
SELECT snapshot_id, host_uuid, pid, port, protocol, uid, process_name
FROM (SELECT snapshot_id, host_uuid, unnest(listening_ports, recursive := true) FROM snapshots)
JOIN (SELECT snapshot_id, unnest(processes, recursive := true) FROM snapshots) USING (snapshot_id, pid)
