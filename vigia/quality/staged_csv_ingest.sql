WITH readings AS (
    SELECT
        archivo, f,
        [try_cast(regexp_extract(v, '^ *([+-]?\d+)(\.0)? *$', 1) AS BIGINT) FOR v IN f] AS ids,
        [
            if(isfinite(n), n, NULL)
            FOR n IN [
                try_cast(
                    regexp_extract(v, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
                )
                FOR v IN f
            ]
        ] AS numbers
    FROM ${staged_fields}
    WHERE well_formed
),
typed AS (
    SELECT
        archivo, f,
        ids[1] AS id_transaccion,
        try_cast(
            regexp_extract(f[2], '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$')
            AS TIMESTAMP
        ) AS fecha,
        ids[3] AS id_cliente,
        f[4] AS num_cuenta,
        numbers[5] AS monto,
        f[6] AS tipo, f[7] AS categoria, f[8] AS comercio, f[9] AS canal,
        numbers[10] AS latitud,
        numbers[11] AS longitud,
        CASE
            WHEN lower(f[12]) IN ('true', '1') THEN true
            WHEN lower(f[12]) IN ('false', '0') THEN false
        END AS es_fraude_potencial
    FROM readings
)
SELECT
    * EXCLUDE (f),
    list_count([
        if(id_transaccion IS NULL, f[1], NULL),
        if(fecha IS NULL, f[2], NULL),
        if(id_cliente IS NULL, f[3], NULL),
        if(monto IS NULL, f[5], NULL),
        if(latitud IS NULL, f[10], NULL),
        if(longitud IS NULL, f[11], NULL),
        if(es_fraude_potencial IS NULL, f[12], NULL)
    ])::INTEGER AS bad_fields
FROM typed
