WITH rows AS (
    SELECT merchant_id, settlement_date::date AS day, transaction_code, gross_amount,
           round(commission_amount / 1.19)::hugeint AS fee
    FROM settlements
)
SELECT d.merchant_id, settlement_day,
       count(DISTINCT transaction_code) FILTER (day = settlement_day) AS trx_count,
       coalesce(sum(gross_amount) FILTER (day = settlement_day), 0)::decimal(28, 2) AS sales_volume,
       coalesce(sum(fee) FILTER (day = settlement_day), 0)::decimal(28, 0) AS total_fee,
       count(DISTINCT transaction_code) AS trx_count_mtd,
       coalesce(sum(gross_amount), 0)::decimal(28, 2) AS sales_volume_mtd,
       coalesce(sum(fee), 0)::decimal(28, 0) AS total_fee_mtd
FROM (SELECT DISTINCT merchant_id, day AS settlement_day FROM rows) d
JOIN rows r ON r.merchant_id = d.merchant_id
 AND day BETWEEN date_trunc('month', settlement_day) AND settlement_day
GROUP BY 1, 2
