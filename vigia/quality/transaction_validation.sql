WITH facts AS (
    SELECT
        *,
        count(id_transaccion) OVER (PARTITION BY id_transaccion) AS postings,
        EXISTS (FROM clientes AS c WHERE c.id_cliente = t.id_cliente) AS customer_known,
        EXISTS (FROM cuentas AS a WHERE a.num_cuenta = t.num_cuenta) AS account_known,
        EXISTS (FROM cuentas AS a WHERE a.num_cuenta = t.num_cuenta AND a.id_cliente = t.id_cliente)
            AS is_owner
    FROM transacciones AS t
)
SELECT
    id_transaccion, fecha, id_cliente, num_cuenta, monto, es_fraude_potencial,
    concat_ws(
        ',',
        if(id_transaccion IS NULL, 'no_id', NULL),
        if(postings > 1, 'repeated_id', NULL),
        if(fecha IS NULL, 'no_date', NULL),
        if(coalesce(monto, 0) <= 0, 'bad_amount', NULL),
        if(
            (latitud IS NULL) <> (longitud IS NULL) OR (latitud = 0 AND longitud = 0)
                OR abs(latitud) > 90 OR abs(longitud) > 180,
            'bad_position',
            NULL
        ),
        if(customer_known, NULL, 'unknown_customer'),
        if(account_known, NULL, 'unknown_account'),
        if(customer_known AND account_known AND NOT is_owner, 'not_owner', NULL)
    ) AS reasons
FROM facts
WHERE reasons <> ''
