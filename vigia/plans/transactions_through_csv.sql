SELECT * REPLACE (
    if(num_cuenta IN ${missing_tokens}, NULL, num_cuenta) AS num_cuenta,
    if(tipo IN ${missing_tokens}, NULL, tipo) AS tipo,
    if(categoria IN ${missing_tokens}, NULL, categoria) AS categoria,
    if(comercio IN ${missing_tokens}, NULL, comercio) AS comercio,
    if(canal IN ${missing_tokens}, NULL, canal) AS canal
)
FROM transacciones
