-- uses: merchant_classification_job
SELECT ceco_final, strftime(settlement_date, '%Y-%m') AS periodo,
       count(DISTINCT merchant_id) AS merchants, count(*) AS settlement_rows,
       coalesce(sum(gross_amount), 0)::decimal(28, 2) AS sales_volume,
       coalesce(sum(commission_amount), 0)::decimal(28, 2) AS commission
FROM settlements
JOIN (SELECT rut_comercio, min(ceco_final) AS ceco_final
    FROM merchant_classification_job GROUP BY 1)
  ON merchant_id = rut_comercio
WHERE settlement_date IS NOT NULL
GROUP BY ALL
