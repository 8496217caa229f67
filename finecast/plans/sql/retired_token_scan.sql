WITH files AS (
    SELECT doc_id, coalesce(source, '') || '/' || doc_id || '.txt' AS path,
           regexp_split_to_array(text, '\r\n|\r|\n') AS lines
    FROM documents WHERE strlen(text) <= 2000000
), numbered AS (
    SELECT doc_id, path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files WHERE path NOT LIKE 'src5/%' AND NOT regexp_matches(path, '(^|/)(\.git|node_modules)/')
)
SELECT doc_id, line_no, token, path,
       left(regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 100) AS excerpt
FROM numbered
JOIN (VALUES ('MIT License'), ('Apache License'), ('CC BY-NC 4.0'), ('All rights reserved')) AS retired(token)
    ON contains(line, token)
WHERE NOT (token = 'MIT License' AND path LIKE 'src1%')
