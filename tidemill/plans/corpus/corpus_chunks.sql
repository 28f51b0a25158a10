SELECT doc_id, (start // 412)::INTEGER AS chunk_no, source, start::INTEGER AS start_token,
       len(tokens[start + 1 : start + 512])::INTEGER AS token_count,
       array_to_string(tokens[start + 1 : start + 512], ' ') AS chunk_text
FROM (SELECT *, unnest(range(0, len(tokens), 412)) AS start
      FROM (SELECT doc_id, source, regexp_extract_all(text, '[^ \t\n\r\f\v]+') AS tokens FROM documents))
WHERE start = 0 OR start + 100 < len(tokens)
