-- uses: invalid_target_days
SELECT *, 'Mayo 2025' AS month_label
FROM invalid_target_days
WHERE periodo ^@ '2025-05'
  AND id_comercio IN ('11111111-1', '22222222-2', '33333333-3', '44444444-4', '55555555-5')
