WITH padded AS (SELECT encode(rpad('example-secret', 64, chr(0)))::BIT AS secret),
keys AS (
    SELECT
        xor(secret, repeat('\x36'::BLOB, 64)::BIT)::BLOB AS inner_key,
        xor(secret, repeat('\x5C'::BLOB, 64)::BIT)::BLOB AS outer_key
    FROM padded
),
tokenized AS (
    SELECT
        *,
        [
            sha256(outer_key || unhex(sha256(inner_key || encode(message))))
            FOR message IN [
                'id_transaccion:' || id_transaccion,
                'id_cliente:' || id_cliente,
                'num_cuenta:' || num_cuenta
            ]
        ] AS tokens
    FROM ${fraud_alerts}, keys
)
SELECT
    tokens[1] AS transaction_token, fecha, anio_mes, hora, dia_semana, mes, anio, monto, monto_usd,
    tipo_cambio_mxn_usd, nivel_riesgo, tipo, categoria, comercio, canal,
    if(abs(latitud) <= 90, floor(latitud * 10) / 10, NULL) AS latitud,
    if(abs(longitud) <= 180, floor(longitud * 10) / 10, NULL) AS longitud,
    tokens[2] AS customer_token, genero, edad, segmento_edad,
    tokens[3] AS account_token, tipo_cuenta, saldo, estatus
FROM tokenized
