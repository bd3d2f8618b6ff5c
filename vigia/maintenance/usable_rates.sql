SELECT fecha, max(tipo_cambio_mxn_usd) AS rate
FROM tipo_cambio
WHERE fecha IS NOT NULL AND tipo_cambio_mxn_usd > 0
GROUP BY fecha
