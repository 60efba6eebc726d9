-- uses: past_periods as audited, current_rate_pairs as rate_pairs, selection_classes
WITH lines AS (
    SELECT * FROM selection_classes
    UNION ALL BY NAME
    SELECT * REPLACE ('TOTAL GENERAL' AS error_classification) FROM selection_classes
    UNION ALL BY NAME
    SELECT DISTINCT selection, 'TOTAL GENERAL' AS error_classification FROM audited
)
SELECT selection.day AS audit_day, error_classification,
       coalesce(sum(affected_transactions) FILTER (NOT selection.to_date), 0)::bigint
           AS affected_transactions,
       coalesce(sum(affected_transactions) FILTER (selection.to_date), 0)::bigint
           AS affected_transactions_mtd,
       coalesce(sum(affected_sales) FILTER (NOT selection.to_date), 0)::decimal(28, 2)
           AS affected_sales,
       coalesce(sum(affected_sales) FILTER (selection.to_date), 0)::decimal(28, 2)
           AS affected_sales_mtd,
       coalesce(sum(total_quantified_error) FILTER (NOT selection.to_date), 0)::decimal(38, 10)
           AS total_quantified_error,
       coalesce(sum(total_quantified_error) FILTER (selection.to_date), 0)::decimal(38, 10)
           AS total_quantified_error_mtd
FROM lines
GROUP BY ALL
