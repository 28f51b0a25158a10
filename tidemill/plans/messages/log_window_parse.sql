SELECT message_id, published_at, floor(epoch(published_at))::BIGINT AS epoch_seconds, body AS log_line,
       substr(body, 2, closing - 2) AS logging_type, substr(body, closing + 2) AS logging_message
FROM (SELECT DISTINCT *, CASE WHEN starts_with(body, '[') THEN nullif(strpos(body, '] '), 0) END AS closing
      FROM queue_messages WHERE exchange_name = 'logs')
WHERE epoch_seconds BETWEEN 1740981600 AND 1741197600
