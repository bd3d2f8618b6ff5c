SELECT * FROM transacciones ANTI JOIN transacciones_cambios USING (id_transaccion)
UNION ALL
SELECT * EXCLUDE (id_cambio, operacion)
FROM transacciones_cambios
QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY id_cambio DESC) = 1
    AND operacion <> 'D'
