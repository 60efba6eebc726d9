SELECT l.rut_comercio, count(s.rut_comercio) AS segment_rows,
       count(s.rut_comercio)
           FILTER (clasificacion_final IS DISTINCT FROM 'Clasificación Correcta Esperada')
           AS wrong_class,
       count(s.rut_comercio) FILTER (ceco_final IS DISTINCT FROM 0) AS wrong_ceco,
       count(s.rut_comercio) FILTER (segmentacion_final IS DISTINCT FROM 'SEGMENTO X')
           AS wrong_segment,
       count(s.rut_comercio) FILTER (segmentacion_final_general IS DISTINCT FROM 'GENERAL')
           AS wrong_general,
       CASE WHEN segment_rows = 0 THEN 'absent'
            WHEN wrong_class + wrong_ceco + wrong_segment + wrong_general = 0 THEN 'ok'
            ELSE 'wrong' END AS status
FROM (SELECT DISTINCT * FROM lista_comercios WHERE rut_comercio IS NOT NULL) l
LEFT JOIN (SELECT DISTINCT * FROM segmentacion) s ON s.rut_comercio = l.rut_comercio
GROUP BY l.rut_comercio
