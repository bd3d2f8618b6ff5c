SELECT * REPLACE (fecha::DATE AS fecha, fecha_registro::DATE AS fecha_registro)
FROM ${transactions_through_csv}
