-- uses: fee_discrepancies, fee_audit_coverage, invalid_target_causes, merchant_classification_job
SELECT m.*,
       (SELECT coalesce(sum(trx_count), 0)::bigint FROM fee_discrepancies d
        WHERE d.merchant_id = m.merchant_id) AS fee_error_transactions,
       (SELECT coalesce(sum(quantified_error), 0) FROM fee_discrepancies d
        WHERE d.merchant_id = m.merchant_id) AS fee_error,
       (SELECT coalesce(sum(c.sales_volume), 0)::decimal(28, 2) FROM fee_audit_coverage c
        WHERE c.merchant_id = m.merchant_id AND status NOT IN ('audited', 'overlap'))
           AS unaudited_sales,
       (SELECT coalesce(sum(no_target + null_target + negative_target + low_target), 0)::bigint
        FROM invalid_target_causes WHERE id_comercio = m.merchant_id) AS invalid_targets,
       merchant_id IN (SELECT rut_comercio FROM merchant_classification_job) AS misclassified
FROM (SELECT merchant_id, count(*) AS settlement_rows,
             coalesce(sum(gross_amount), 0)::decimal(28, 2) AS sales_volume
      FROM settlements WHERE merchant_id IS NOT NULL GROUP BY ALL) m
