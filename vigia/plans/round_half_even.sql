SELECT
    id_transaccion,
    monto / nullif(tipo_cambio_mxn_usd, 0) AS exact_usd,
    round_even(exact_usd * 100, 0) / 100 AS monto_usd
FROM ${join_daily_rate}
