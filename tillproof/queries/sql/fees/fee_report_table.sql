-- uses: fee_day_vs_mtd
WITH ordered AS (
    SELECT row_number() OVER (
               ORDER BY error_classification = 'TOTAL GENERAL', s.total_quantified_error DESC,
                        error_classification)::int AS sort_position, *
    FROM fee_day_vs_mtd s
), figures AS (
    SELECT *, trunc(abs(figure))::hugeint AS whole, abs(figure) - trunc(abs(figure)) AS rest
    FROM (UNPIVOT ordered ON COLUMNS('affected|total')::decimal(38, 10) INTO NAME name VALUE figure)
), texts AS (
    SELECT sort_position, error_classification, name,
           if(figure < 0, '-', '') || replace(format('{:,}',
               (whole + (rest > 0.5 OR (rest = 0.5 AND whole & 1 = 1))::int)::bigint), ',', '.')
                   AS text
    FROM figures
)
SELECT sort_position, error_classification,
       max(text) FILTER (name = 'affected_transactions') AS affected_transactions,
       max(text) FILTER (name = 'affected_transactions_mtd') AS affected_transactions_mtd,
       max(text) FILTER (name = 'affected_sales') AS affected_sales,
       max(text) FILTER (name = 'affected_sales_mtd') AS affected_sales_mtd,
       max(text) FILTER (name = 'total_quantified_error') AS total_quantified_error,
       max(text) FILTER (name = 'total_quantified_error_mtd') AS total_quantified_error_mtd,
       (SELECT min(trx_date) FROM selection_discrepancies WHERE selection = 'MTD') AS fecha_min,
       (SELECT max(trx_date) FROM selection_discrepancies WHERE selection = 'MTD') AS fecha_max
FROM texts
GROUP BY sort_position, error_classification
