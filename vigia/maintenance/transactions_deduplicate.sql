SELECT *, greatest(count(id_transaccion) OVER (PARTITION BY id_transaccion), 1) AS versions
FROM transacciones
QUALIFY id_transaccion IS NULL OR row_number() OVER (
    PARTITION BY id_transaccion
    ORDER BY
        fecha_registro DESC NULLS LAST, fecha DESC NULLS LAST, id_cliente DESC NULLS LAST,
        num_cuenta DESC NULLS LAST, monto DESC NULLS LAST, tipo DESC NULLS LAST,
        categoria DESC NULLS LAST, comercio DESC NULLS LAST, canal DESC NULLS LAST,
        latitud DESC NULLS LAST, longitud DESC NULLS LAST, es_fraude_potencial DESC NULLS LAST
) = 1
