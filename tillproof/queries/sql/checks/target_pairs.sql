SELECT merchant_id AS id_comercio, transaction_date::date AS day, transaction_code, objetivo,
       o.id IS NOT NULL AS has_target
FROM settlements s LEFT JOIN objetivos o ON o.id = s.id
WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL
  AND transaction_type NOT IN ('ANULACION_TIPO_A', 'ANULACION_TIPO_B', 'REVERSA_TIPO_C',
                               'CONTRACARGO_TIPO_A', 'CONTRACARGO_TIPO_B')
