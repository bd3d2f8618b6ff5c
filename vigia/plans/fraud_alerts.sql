SELECT * EXCLUDE (es_fraude_potencial, fecha_dia)
FROM ${enriched_transactions}
WHERE es_fraude_potencial
