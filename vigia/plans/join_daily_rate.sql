SELECT t.*, t.fecha::DATE AS fecha_dia, r.tipo_cambio_mxn_usd
FROM transacciones AS t
LEFT JOIN tipo_cambio AS r ON r.fecha = t.fecha::DATE AND r.tipo_cambio_mxn_usd IS NOT NULL
