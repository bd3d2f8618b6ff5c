SELECT * REPLACE (
    if(tipo IN ${missing_tokens}, NULL, tipo) AS tipo,
    if(categoria IN ${missing_tokens}, NULL, categoria) AS categoria,
    if(comercio IN ${missing_tokens}, NULL, comercio) AS comercio,
    if(canal IN ${missing_tokens}, NULL, canal) AS canal,
    if(nombre IN ${missing_tokens}, NULL, nombre) AS nombre,
    if(apellido_paterno IN ${missing_tokens}, NULL, apellido_paterno) AS apellido_paterno,
    if(apellido_materno IN ${missing_tokens}, NULL, apellido_materno) AS apellido_materno,
    if(genero IN ${missing_tokens}, NULL, genero) AS genero,
    if(num_cuenta IN ${missing_tokens}, NULL, num_cuenta) AS num_cuenta,
    if(tipo_cuenta IN ${missing_tokens}, NULL, tipo_cuenta) AS tipo_cuenta,
    if(estatus IN ${missing_tokens}, NULL, estatus) AS estatus
)
FROM ${fraud_alerts}
