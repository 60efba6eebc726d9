-- uses: selection_discrepancies
SELECT selection, error_classification,
       sum(trx_count)::bigint AS affected_transactions,
       coalesce(sum(sales_volume), 0)::decimal(28, 2) AS affected_sales,
       coalesce(sum(quantified_error), 0)::decimal(38, 10) AS total_quantified_error
FROM selection_discrepancies
GROUP BY ALL
