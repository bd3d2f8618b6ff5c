SELECT
    id_transaccion, monto, tipo_cambio_mxn_usd,
    round_even(monto / nullif(tipo_cambio_mxn_usd, 0) * 100, 0) / 100 AS monto_usd
FROM ${join_daily_rate}
