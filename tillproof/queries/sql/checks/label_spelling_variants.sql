WITH stacked AS (
    SELECT 'settlements' AS source_table, * FROM settlements
    UNION ALL BY NAME SELECT 'transaction_facts' AS source_table, * FROM transaction_facts
    UNION ALL BY NAME SELECT 'costos_marcas' AS source_table, * FROM costos_marcas
    UNION ALL BY NAME SELECT 'costos_rechazadas' AS source_table, * FROM costos_rechazadas
    UNION ALL BY NAME SELECT 'tabla_checkin' AS source_table, * FROM tabla_checkin
    UNION ALL BY NAME SELECT 'consolidated' AS source_table, * FROM consolidated
    UNION ALL BY NAME SELECT 'segmentacion' AS source_table, * FROM segmentacion
), counted AS (
    SELECT source_table, column_name, label, count(*) AS row_count
    FROM (UNPIVOT stacked
          ON transaction_type, card_brand, product_category, card_present_flag, transaction_origin,
             tarjeta_presente, marca, nacionalidad_tx, tx_codigo_mandante, fuente,
             clasificacion_final
          INTO NAME column_name VALUE label)
    GROUP BY ALL
)
SELECT *, first_value(label) OVER (
           PARTITION BY source_table, column_name,
                        regexp_replace(strip_accents(lower(label)), '\pZ', '', 'g')
           ORDER BY row_count DESC, label) AS usual_label
FROM counted
QUALIFY label <> usual_label
