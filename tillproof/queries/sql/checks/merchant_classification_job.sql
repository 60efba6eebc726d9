SELECT DISTINCT * FROM segmentacion SEMI JOIN lista_comercios USING (rut_comercio)
WHERE clasificacion_final <> 'Clasificación Correcta Esperada'
