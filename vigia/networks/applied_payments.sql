SELECT DISTINCT *
FROM pagos
WHERE estatus = 'Aplicado' AND monto > 0 AND fecha IS NOT NULL AND cuenta_origen <> cuenta_destino
