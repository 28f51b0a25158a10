WITH latest AS (
    SELECT * FROM host_snapshots
    QUALIFY row_number() OVER (PARTITION BY host_uuid ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT host_uuid, taken_at, hostname, cpu_brand, physical_memory,
       (SELECT login.username FROM unnest(logged_in_users) AS logins(login) WHERE login.username IS NOT NULL
        ORDER BY login.login_time DESC NULLS LAST, login.username LIMIT 1) AS latest_user,
       coalesce(list_sort(list_distinct([login.username FOR login IN logged_in_users])), []) AS usernames
FROM latest
