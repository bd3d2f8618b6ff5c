"""Schemas of the source tables and published datasets."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas, in order."""
    return StructType([field for schema in schemas for field in schema])


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


TRANSACTION_RECORD = columns(
    id_transaccion=BIGINT,
    fecha=TIMESTAMP,
    id_cliente=BIGINT,
    num_cuenta=STRING,
    monto=DOUBLE,
    tipo=STRING,
    categoria=STRING,
    comercio=STRING,
    canal=STRING,
    latitud=DOUBLE,
    longitud=DOUBLE,
    es_fraude_potencial=BOOLEAN,
)
TRANSACTIONS = concat_schemas(TRANSACTION_RECORD, columns(fecha_registro=TIMESTAMP))
CUSTOMERS = columns(
    id_cliente=BIGINT,
    nombre=STRING,
    apellido_paterno=STRING,
    apellido_materno=STRING,
    genero=STRING,
    fecha_nacimiento=DATE,
)
ACCOUNT_STATE = columns(tipo_cuenta=STRING, saldo=DOUBLE, estatus=STRING)
DAILY_RATE = columns(fecha=DATE, tipo_cambio_mxn_usd=DOUBLE)

SOURCE_TABLES = {
    "transacciones": TRANSACTIONS,
    "clientes": CUSTOMERS,
    "cuentas": concat_schemas(
        columns(num_cuenta=STRING, id_cliente=BIGINT),
        ACCOUNT_STATE,
        columns(fecha_apertura=DATE),
    ),
    "tipo_cambio": concat_schemas(DAILY_RATE, columns(fuente=STRING)),
    "tipo_cambio_archivo": columns(num_linea=BIGINT, contenido=BINARY),
    "transacciones_csv": columns(archivo=STRING, num_linea=BIGINT, linea=STRING),
    "transacciones_cambios": concat_schemas(
        columns(id_cambio=BIGINT, operacion=STRING), TRANSACTIONS
    ),
    "cuentas_cambios": concat_schemas(
        columns(id_cambio=BIGINT, num_cuenta=STRING, vigente_desde=TIMESTAMP),
        ACCOUNT_STATE,
    ),
    "datos_personales": columns(
        id_cliente=BIGINT, telefono=STRING, correo=STRING, direccion=STRING
    ),
    "pagos": columns(
        id_pago=BIGINT,
        fecha=TIMESTAMP,
        cuenta_origen=STRING,
        cuenta_destino=STRING,
        monto=DecimalType(14, 2),
        estatus=STRING,
        concepto=STRING,
    ),
    "notificaciones": columns(
        id_notificacion=BIGINT,
        id_cliente=BIGINT,
        id_transaccion=BIGINT,
        fecha_envio=TIMESTAMP,
        medio=STRING,
        mensaje=STRING,
        leida=BOOLEAN,
    ),
}

# Schema of the published alerts table. Downstream consumers depend on this column order.
ALERTS = columns(
    id_transaccion=BIGINT,
    fecha=TIMESTAMP,
    anio_mes=STRING,
    hora=INT,
    dia_semana=STRING,
    mes=STRING,
    anio=INT,
    monto=DOUBLE,
    monto_usd=DOUBLE,
    tipo_cambio_mxn_usd=DOUBLE,
    nivel_riesgo=STRING,
    tipo=STRING,
    categoria=STRING,
    comercio=STRING,
    canal=STRING,
    latitud=DOUBLE,
    longitud=DOUBLE,
    id_cliente=BIGINT,
    nombre=STRING,
    apellido_paterno=STRING,
    apellido_materno=STRING,
    genero=STRING,
    edad=BIGINT,
    segmento_edad=STRING,
    num_cuenta=STRING,
    tipo_cuenta=STRING,
    saldo=DOUBLE,
    estatus=STRING,
)

RESULT_DATASETS = {
    "alertas_fraude": ALERTS,
    "fraude_por_categoria": columns(
        categoria=STRING,
        total_fraudes=BIGINT,
        monto_total=DOUBLE,
        monto_promedio=DOUBLE,
    ),
    "fraude_por_canal": columns(
        canal=STRING, total_fraudes=BIGINT, monto_total=DOUBLE, porcentaje=DOUBLE
    ),
    "fraude_por_mes": columns(
        anio_mes=STRING, total_fraudes=BIGINT, monto_total=DOUBLE
    ),
    "resumen_general": columns(
        total_transacciones=BIGINT,
        total_fraudes=BIGINT,
        tasa_fraude_pct=DOUBLE,
        monto_total_fraude=DOUBLE,
        monto_total_fraude_usd=DOUBLE,
        monto_promedio_fraude=DOUBLE,
        monto_maximo_fraude=DOUBLE,
    ),
}

# Column renames for consumers that expect the Spanish spelling of the year columns.
SPANISH_COLUMN_NAMES = {"anio": "año", "anio_mes": "año_mes"}
