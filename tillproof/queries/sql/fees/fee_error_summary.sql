-- uses: fee_discrepancies
SELECT *, row_number() OVER (
           ORDER BY error_classification = 'TOTAL GENERAL', s.total_quantified_error DESC,
                    error_classification)::int AS sort_position
FROM (
    SELECT coalesce(error_classification, 'TOTAL GENERAL') AS error_classification,
           coalesce(sum(trx_count), 0)::bigint AS affected_transactions,
           coalesce(sum(sales_volume), 0)::decimal(28, 2) AS affected_sales,
           coalesce(sum(quantified_error), 0)::decimal(38, 10) AS total_quantified_error
    FROM fee_discrepancies
    GROUP BY ROLLUP (error_classification)
) s
