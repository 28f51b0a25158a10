SELECT left(file_path, length) AS folder, count(*) AS file_count, sum(file_size)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM (SELECT file_path, file_size, modified_at, unnest(generate_series(0, len(file_path))) AS length FROM stored_files)
WHERE length = 0 OR file_path[length] = '/'
GROUP BY folder
