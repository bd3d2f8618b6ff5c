SELECT
    t.id_transaccion, t.fecha, t.anio_mes,
    hour(t.fecha)::INTEGER AS hora,
    dayname(t.fecha) AS dia_semana,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
     'Octubre', 'Noviembre', 'Diciembre'][month(t.fecha)] AS mes,
    year(t.fecha)::INTEGER AS anio,
    t.monto,
    round_even(t.monto / nullif(r.tipo_cambio_mxn_usd, 0) * 100, 0) / 100 AS monto_usd,
    r.tipo_cambio_mxn_usd, t.nivel_riesgo,
    t.tipo, t.categoria, t.comercio, t.canal, t.latitud, t.longitud,
    t.id_cliente, c.nombre, c.apellido_paterno, c.apellido_materno, c.genero, c.edad,
    c.segmento_edad,
    t.num_cuenta, a.tipo_cuenta, a.saldo, a.estatus,
    t.es_fraude_potencial, t.fecha_dia
FROM ${labelled_transactions} AS t
LEFT JOIN ${select_rename} AS c ON t.id_cliente IS NOT DISTINCT FROM c.id_cliente
LEFT JOIN cuentas AS a ON t.num_cuenta IS NOT DISTINCT FROM a.num_cuenta
LEFT JOIN tipo_cambio AS r ON t.fecha_dia = r.fecha AND r.tipo_cambio_mxn_usd IS NOT NULL
