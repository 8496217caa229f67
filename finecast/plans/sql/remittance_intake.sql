WITH grammar AS (
    SELECT '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 5) || '("(?:[^"]|"")*"|[^,"]*)$' AS record
), split AS (
    SELECT record_id, regexp_matches(raw_line, record) AS is_record,
           list_transform(
               [regexp_extract(raw_line, record, 1), regexp_extract(raw_line, record, 2),
                regexp_extract(raw_line, record, 3), regexp_extract(raw_line, record, 4),
                regexp_extract(raw_line, record, 5), regexp_extract(raw_line, record, 6)],
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM (SELECT DISTINCT record_id, raw_line FROM remittance_lines), grammar
), judged AS (
    SELECT record_id,
           CASE WHEN is_record IS NOT TRUE THEN 'malformed'
                WHEN fields[1] = 'chargeback_id' THEN 'header'
                WHEN fields[1] IS NULL THEN 'no_id'
                WHEN fields[4] IS NOT NULL AND NOT (regexp_full_match(fields[4], '\d{4}-\d\d-\d\d')
                     AND fields[4] >= '0001' AND try_cast(fields[4] AS DATE) IS NOT NULL) THEN 'bad_date'
                WHEN NOT regexp_full_match(fields[5], '-?\d{1,16}(\.\d\d?)?') THEN 'bad_amount'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS valid
    FROM split
)
SELECT record_id, status, valid[1] AS chargeback_id, valid[2] AS retailer_id, valid[3] AS sku,
       valid[4]::DATE AS chargeback_date, valid[5]::DECIMAL(18, 2) AS amount, valid[6] AS reason
FROM judged
