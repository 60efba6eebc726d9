-- uses: cost_consolidation_job
WITH loads AS (
    SELECT 'ADQ' AS fuente, fecha_tx::date AS fecha_tx, fecha_carga
    FROM costos_marcas SEMI JOIN settlements USING (id)
    UNION ALL SELECT 'RECHAZOS', tx_fecha_hora::date, fecha_carga FROM costos_rechazadas
    UNION ALL SELECT 'CHECKIN', fecha_venta::date, fecha_carga FROM tabla_checkin
), actions AS (
    SELECT fuente, fecha_tx,
           CASE WHEN min(fecha_carga) >= DATE '2025-06-01' THEN 'inserted'
                WHEN max(fecha_carga) >= DATE '2025-06-01' THEN 'updated'
                ELSE 'kept' END AS day_action
    FROM loads
    GROUP BY ALL
)
SELECT c.*, day_action FROM cost_consolidation_job c JOIN actions USING (fuente, fecha_tx)
