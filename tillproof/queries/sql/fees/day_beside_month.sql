-- uses: selection_classes
SELECT coalesce(error_classification, 'TOTAL GENERAL') AS error_classification,
       coalesce(sum(affected_transactions) FILTER (selection = 'diario'), 0)::bigint
           AS affected_transactions,
       coalesce(sum(affected_transactions) FILTER (selection = 'MTD'), 0)::bigint
           AS affected_transactions_mtd,
       coalesce(sum(affected_sales) FILTER (selection = 'diario'), 0)::decimal(28, 2)
           AS affected_sales,
       coalesce(sum(affected_sales) FILTER (selection = 'MTD'), 0)::decimal(28, 2)
           AS affected_sales_mtd,
       coalesce(sum(total_quantified_error) FILTER (selection = 'diario'), 0)::decimal(38, 10)
           AS total_quantified_error,
       coalesce(sum(total_quantified_error) FILTER (selection = 'MTD'), 0)::decimal(38, 10)
           AS total_quantified_error_mtd
FROM selection_classes
GROUP BY ROLLUP (error_classification)
