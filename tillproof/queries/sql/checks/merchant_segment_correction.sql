-- uses: merchant_classification_job
SELECT *, false AS corrected
FROM segmentacion ANTI JOIN merchant_classification_job USING (rut_comercio)
UNION ALL
SELECT DISTINCT rut_comercio, 'Clasificación Correcta Esperada', 0, 'SEGMENTO X', 'GENERAL', true
FROM merchant_classification_job
