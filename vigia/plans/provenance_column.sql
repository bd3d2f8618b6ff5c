SELECT *, 'Banco de México — SIE CF373' AS fuente
FROM ${currency_convert}
WHERE monto_usd IS NOT NULL
