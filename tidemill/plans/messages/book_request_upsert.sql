WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS content
    FROM queue_messages WHERE exchange_name = 'book_requests'
), requests AS (
    SELECT published_at, message_id,
           CASE WHEN json_type(content, '$.uuid') = 'VARCHAR' THEN content ->> '$.uuid' END AS request_uuid,
           CASE WHEN json_type(content, '$.title') = 'VARCHAR' THEN content ->> '$.title' END AS book,
           CASE WHEN json_type(content, '$.email') = 'VARCHAR' THEN content ->> '$.email' END AS address,
           (book <> '' AND regexp_full_match(address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+')) IS TRUE
               AS is_good
    FROM messages
)
SELECT request_uuid, last(book ORDER BY published_at, message_id) FILTER (is_good) AS title,
       last(address ORDER BY published_at, message_id) FILTER (is_good) AS email,
       max(published_at) FILTER (is_good) AS updated_at,
       count(*) FILTER (is_good) AS accepted, count(*) FILTER (NOT is_good) AS rejected
FROM requests
WHERE request_uuid IS NOT NULL
GROUP BY request_uuid
