WITH scores AS (
    SELECT rule_probability AS score, sum(chargeback) AS positives, sum(1 - chargeback) AS negatives
    FROM rule_scored_lines WHERE split = 'test' GROUP BY ALL
), shares AS (
    SELECT 'auc' AS metric,
           sum(high.positives * low.negatives * if(high.score > low.score, 2, 1)) AS part,
           (SELECT 2 * sum(positives) * sum(negatives) FROM scores) AS whole
    FROM scores AS high JOIN scores AS low ON high.score >= low.score
    UNION ALL SELECT 'precision', sum(positives), sum(positives + negatives) FROM scores WHERE score >= 0.5
    UNION ALL SELECT 'recall', sum(positives) FILTER (score >= 0.5), sum(positives) FROM scores
), rounded AS (
    SELECT metric, coalesce(((part * 20000 + whole) // nullif(2 * whole, 0)) / 10000, 0) AS value FROM shares
)
SELECT max(value) FILTER (metric = 'auc') AS auc, max(value) FILTER (metric = 'precision') AS "precision",
       max(value) FILTER (metric = 'recall') AS recall,
       (SELECT count(*) FROM temporal_split WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM temporal_split WHERE split = 'test') AS n_test
FROM rounded
