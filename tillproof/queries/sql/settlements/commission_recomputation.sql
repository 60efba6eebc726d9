SELECT id, merchant_id, gross_amount, commission_amount,
       round((gross_amount::decimal(20, 2) * variable_fee_rate
              + fixed_fee_rate::decimal(20, 6) * applied_exchange_rate) * 1.19, 2)::decimal(28, 2)
           AS expected_commission,
       (commission_amount - expected_commission)::decimal(28, 2) AS difference
FROM settlements
WHERE abs(difference) > 1
