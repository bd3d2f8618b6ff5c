SELECT * REPLACE (
    fecha_envio::DATE AS fecha_envio,
    if(medio IN ${missing_tokens}, NULL, medio) AS medio,
    if(mensaje IN ${missing_tokens}, NULL, mensaje) AS mensaje
)
FROM notificaciones
