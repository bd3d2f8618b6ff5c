SELECT
    id_transaccion, t.fecha, monto, es_fraude_potencial,
    r.fecha AS rate_date,
    r.rate AS tipo_cambio_mxn_usd,
    (t.fecha_dia - r.fecha)::INTEGER AS rate_age_days,
    round_even(monto / r.rate * 100, 0) / 100 AS monto_usd
FROM ${labelled_transactions} AS t
ASOF LEFT JOIN ${usable_rates} AS r ON t.fecha_dia >= r.fecha
