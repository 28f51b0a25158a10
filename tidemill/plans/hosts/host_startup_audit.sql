WITH latest AS (
    SELECT * FROM host_snapshots
    QUALIFY row_number() OVER (PARTITION BY host_uuid ORDER BY taken_at DESC, snapshot_id DESC) = 1
), items AS (SELECT host_uuid, unnest(launch_items, recursive := true) FROM latest)
SELECT host_uuid, 'system_daemon' AS rule, item_name, program || program_arguments AS detail
FROM items
WHERE run_at_load = 'true' AND keep_alive = 'true' AND (program || program_arguments) ILIKE '/System/%'
UNION ALL
SELECT host_uuid, 'launchport', item_name, item_path FROM items WHERE item_path ILIKE '%org.example.launchport.plist'
UNION ALL
SELECT host_uuid, 'foreign_extension', item_name, item_path
FROM (SELECT host_uuid, unnest(kernel_extensions, recursive := true) FROM latest)
WHERE item_name NOT ILIKE 'com.example%'
