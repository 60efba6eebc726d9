-- uses: latest_periods
SELECT * FROM latest_periods
WHERE merchant_id IN ('11111111-1', '22222222-2', '33333333-3')
   OR (merchant_id = '99999999-9' AND store_id IN ('100001', '100002', '100003'))
