-- uses: source_reconciliation_job, invalid_target_job, merchant_classification_job
SELECT DATE '2025-06-20' AS run_date, *, violations > 0 AS fired
FROM (SELECT 'source_reconciliation_job' AS check_name, count(*) AS violations
      FROM source_reconciliation_job
      UNION ALL SELECT 'invalid_target_job', count(*) FROM invalid_target_job
      UNION ALL SELECT 'merchant_classification_job', count(*) FROM merchant_classification_job)
