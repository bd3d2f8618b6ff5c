WITH entries AS (
    SELECT *
    FROM cuentas_cambios
    QUALIFY row_number() OVER (PARTITION BY num_cuenta, vigente_desde ORDER BY id_cambio DESC) = 1
),
starts AS (
    SELECT *
    FROM entries
    WINDOW w AS (PARTITION BY num_cuenta ORDER BY vigente_desde)
    QUALIFY row_number() OVER w = 1
        OR tipo_cuenta IS DISTINCT FROM lag(tipo_cuenta) OVER w
        OR estatus IS DISTINCT FROM lag(estatus) OVER w
)
SELECT
    num_cuenta,
    row_number() OVER periods AS version,
    tipo_cuenta, estatus,
    vigente_desde AS valid_from,
    lead(vigente_desde) OVER periods AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY num_cuenta ORDER BY vigente_desde)
