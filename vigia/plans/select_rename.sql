SELECT
    id_cliente, nombre, apellido_paterno, apellido_materno, genero,
    floor((DATE '2025-01-01' - fecha_nacimiento) / 365)::BIGINT AS edad,
    CASE
        WHEN edad BETWEEN 1 AND 29 THEN 'Joven (18-29)'
        WHEN edad BETWEEN 30 AND 59 THEN 'Adulto (30-59)'
        WHEN edad BETWEEN 60 AND 120 THEN 'Senior (60+)'
    END AS segmento_edad
FROM clientes
