SELECT
    *,
    fecha::DATE AS fecha_dia,
    coalesce(strftime(fecha, '%Y-%m'), 'NaT') AS anio_mes,
    CASE WHEN monto > 5000 THEN 'Alto' WHEN monto > 1000 THEN 'Medio' WHEN monto > 0 THEN 'Bajo' END
        AS nivel_riesgo,
    es_fraude_potencial IS TRUE AS flagged
FROM transacciones
