WITH RECURSIVE filed AS (
    SELECT DISTINCT transaction_code, transaction_id FROM transaction_facts
    WHERE transaction_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.transaction_id AS here, b.transaction_id AS there
    FROM filed a JOIN filed b USING (transaction_code)
), labels(transaction_id, label) AS (
    SELECT transaction_id, transaction_id FROM filed
    UNION
    SELECT there, min(label) FROM labels JOIN links ON here = transaction_id GROUP BY there
)
SELECT transaction_id, min(label) AS group_id,
       count(*) OVER (PARTITION BY min(label)) AS group_families
FROM labels
GROUP BY transaction_id
