SELECT merchant_id,
       coalesce(sum(gross_amount) FILTER (age = 0), 0)::decimal(28, 2) AS last_1,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 2), 0)::decimal(28, 2) AS last_3,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 3), 0)::decimal(28, 2) AS last_4,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 4), 0)::decimal(28, 2) AS last_5,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 11), 0)::decimal(28, 2) AS last_12,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 23), 0)::decimal(28, 2) AS semester,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 51), 0)::decimal(28, 2) AS last_52,
       coalesce(sum(gross_amount) FILTER (age BETWEEN 0 AND 24), 0)::decimal(28, 2) AS ytd,
       coalesce(sum(gross_amount) FILTER (age = 1), 0)::decimal(28, 2) AS back_1,
       coalesce(sum(gross_amount) FILTER (age = 2), 0)::decimal(28, 2) AS back_2,
       coalesce(sum(gross_amount) FILTER (age = 3), 0)::decimal(28, 2) AS back_3
FROM (SELECT *, (DATE '2025-06-16' - date_trunc('week', transaction_date)::date) // 7 AS age
      FROM settlements)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
