WITH snapshots AS (SELECT DISTINCT ON (snapshot_id) * FROM host_snapshots)
SELECT snapshot_id, mac, host_uuid, count(*) AS mac_count, min(address) AS address,
       count(DISTINCT address) AS address_count
FROM (SELECT snapshot_id, host_uuid, unnest(arp_cache, recursive := true) FROM snapshots)
WHERE mac IS NOT NULL
GROUP BY snapshot_id, mac, host_uuid
