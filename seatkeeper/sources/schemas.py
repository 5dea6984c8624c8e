"""Schema definitions for all input tables.

Dates, times, seats and specialties are strings because they are entered manually and the jobs decide how to
parse them. `src_order` is a row's position in its source file and is used as a tiebreaker.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

SCHEMAS: dict[str, Schema] = {
    "enrollments": {
        "src_order": "bigint",
        "sal_run": "bigint",
        "rbd": "bigint",
        "fecha_incorporacion": "string",
        "fecha_retiro": "string",
        "cod_ens": "bigint",
        "cod_gra": "bigint",
        "sal_fec_nac": "string",
        "cod_region": "bigint",
        "tipo_dependencia": "bigint",
        "note": "string",
    },
    "course_lines": {
        "src_order": "bigint",
        "id_log_cupo": "bigint",
        "rbd": "bigint",
        "id_sede_anexo": "bigint",
        "cod_ens": "bigint",
        "cod_gra": "bigint",
        "cod_esp": "string",
        "tipo_alumnado": "bigint",
        "tipo_jornada": "bigint",
        "total_cupos": "string",
    },
    "declaration_log": {
        "src_order": "bigint",
        "rbd": "bigint",
        "id_log_cupo": "bigint",
        "fecha_ultima_actualizacion": "string",
        "cargado_vitrina": "bigint",
    },
    "course_catalog": {
        "cod_curso": "bigint",
        "cod_nivel": "bigint",
        "cod_gra": "bigint",
        "cod_ens": "bigint",
        "cod_esp": "string",
        "cod_sede": "bigint",
        "cod_genero": "bigint",
        "cod_jor": "bigint",
    },
    "annexes": {"id_anexo": "bigint", "n_correlativo": "bigint"},
    "schools": {"rbd": "bigint", "nombre": "string"},
    "level_codes": {"cod_ens": "bigint", "cod_gra": "bigint", "cod_nivel": "bigint"},
    "mergers": {"rbd": "bigint", "rbd_principal": "bigint"},
    "supplied_offer": {"rbd": "bigint", "cod_nivel": "bigint"},
    "deliveries": {
        "file_id": "bigint",
        "file_name": "string",
        "sent_at": "timestamp_ntz",
        "content": "binary",
    },
}

# The nine input tables used to build the offer and the roster.
OFFER_INPUTS = (
    "course_lines",
    "declaration_log",
    "annexes",
    "course_catalog",
    "schools",
)
STUDENT_INPUTS = ("enrollments", "level_codes", "mergers")
ROSTER_INPUTS = (*STUDENT_INPUTS, "supplied_offer")
JOB_INPUTS = (*OFFER_INPUTS, *ROSTER_INPUTS)

# Enrollment columns required by the roster rules.
RECORD_COLUMNS = (
    "sal_run",
    "rbd",
    "fecha_incorporacion",
    "fecha_retiro",
    "cod_ens",
    "cod_gra",
    "sal_fec_nac",
)

# Maps each parsed date column to its raw enrollment column.
DATE_COLUMNS = {
    "joined": "fecha_incorporacion",
    "withdrawn": "fecha_retiro",
    "born": "sal_fec_nac",
}

# Descriptive columns that an input may omit, unless a job declares them with `requires_columns`.
OPTIONAL_COLUMNS = frozenset({"cod_region", "tipo_dependencia", "note", "nombre"})

# ID columns that may be strings instead of numbers, e.g. a student ID that includes its check letter.
TEXT_OR_NUMBER_IDS = ("sal_run", "cod_curso")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
