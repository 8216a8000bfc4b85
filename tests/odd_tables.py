"""Small input tables covering the edge cases that the schemas allow.

All keys, document numbers, dates and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.functions.periods import ENGLISH_MONTHS
from riskframe.plans import schemas
from tests.helpers import NAN

SCHEMAS = {
    "policies": {**schemas.POLICIES, "loaded_at": "timestamp_ntz"},
    "vehicles": schemas.VEHICLES,
    "persons": {
        **schemas.PERSONS,
        **dict.fromkeys(
            ["tipo_documento", "documento", "fec_nacimiento", "fec_alta"], "string"
        ),
        **dict.fromkeys(["created_at", "updated_at"], "timestamp_ntz"),
    },
    "renewals": {**schemas.RENEWALS, "periodo": "int"},
    "churn_scores": {
        "row_id": "bigint",
        **schemas.CHURN_SCORES,
        "canal": "string",
        "loaded_at": "timestamp_ntz",
    },
    "bureau_months": {**schemas.CREDIT_REPORTS, "loaded_at": "timestamp_ntz"},
    "landing_lines": {
        "line_id": "bigint",
        "file_path": "string",
        "line_text": "string",
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_TEXTS = [
    None,
    "",
    " ",
    "ND",
    "Nd",
    "nan",
    "otro",
    "OTRO",
    "A",
    "A",
    "A",
    "a",
    "Ñ",
    "it's",
    'say "x", \\',
    "€😀",
    "l1\r\nl2",
]
_BAD_PERIODS = [None, 0, -5, 201713, 201800, 999912, 2147483647]
_CUSTOMERS = [None, "", "ND", *["6-HOT"] * 12, *[f"1-{n:08d}" for n in range(20)]]
_PLATES = [
    None,
    None,
    "",
    "-",
    "EN TRAMITE",
    "EN TRAMITE",
    "abc-1",
    *[f"ABC-{n}" for n in range(8)],
]
_ENGINES = [None, "ND", "ABC-1", *[f"M{n}" for n in range(6)]]
_PERSON_IDS = [None, *[1] * 12, *range(2, 24), 2**53 + 1]
_BAD_DATES = [
    None,
    "",
    "15-Mar-16",
    "15-MAR-1",
    "15-MAR- 6",
    "15-MAR-+6",
    " 15-MAR-16",
    "15-JUL-01",
    "31-FEB-18x",
]
_VALUES_BY_COLUMN = {
    "cuc": _CUSTOMERS,
    "placa": _PLATES,
    "p_auto": _PLATES,
    "nro_motor": _ENGINES,
    "motor": _ENGINES,
    "id_persona": _PERSON_IDS,
    "id_asegurado": [*_PERSON_IDS, 999],
    "id_unico": _PERSON_IDS,
    "periodo": [
        *_BAD_PERIODS,
        *[year * 100 + month for year in (2017, 2018) for month in range(1, 13)],
    ],
    "prima_emitida": [None, NAN, -3.0, 200.0, 200.01, *[900.5] * 15],
    "mto_reserva": [None, NAN, 0.0, -10.0, 4000.0, 4000.01, 123.25],
    "nro_siniestros": [None, -1, 0, 0, 0, 1, 2, 2147483647],
    "prob_f": [None, NAN, -0.5, 0.0, 0.07, 0.29, 0.5, 0.57, 0.99, 1.0, 1.5],
    "prob": [None, NAN, 0.0, 0.25, 0.5, 0.75],
    "ubigeo": [None, -150101, 2, 99, 100, 40101, 99999, 100000, 150101, 1501011],
    "grado_instruccion": [
        None,
        "",
        "SEC",
        "SECUNDARIA INCOMPLETA",
        "superior",
        "ILETRADO",
        "ETA",
        "TECNICA COMPLETA ",
    ],
    "fec_nacimiento": [
        None,
        "",
        "1/2/1980",
        "31/02/1980",
        "01/02/80",
        "29/2/2000",
        "29/2/1900",
        "1/1/0000",
        "1/1/1980 ",
        "198",
    ],
    "fec_alta": [
        None,
        "201803",
        "201813",
        "20180229",
        " 31/12/2017 ",
        "31-12-2017",
        "2017-12-31",
        "1/1/2017",
        "000001",
        "31/12/2017 23:59:59",
        "31/12/2017 23:59:60",
        "2017-12-31 24:00:00",
        "2018-03-11 02:30:00",
        "2017-12-31T10:00:00",
    ],
    "documento": [
        None,
        "",
        "-",
        "-123",
        "+1",
        "123",
        "12345678",
        "123456789",
        "ñ1",
        " 12",
        "7",
    ],
    "tipo_documento": [None, "", "1"],
    "puertas": [
        None,
        " ",
        "4",
        " 5 ",
        "4+1",
        "nan",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e1",
        ".5",
        "5.",
        "-",
    ],
    "cal_gral": [None, "", "ok", *["OK"] * 6, "CPP", "PER"],
    "nse_interno": [None, "A", "A ", "E", "D1"],
    "color1": [*_TEXTS, "PLATEADO", "PLATA", "PLOMO", "VERDE"],
    "descrip": [
        None,
        "",
        "x",
        *[
            "PLAN (full)/Año a-b auto_1 plan",
            "plan AÑO 1ª m² Ã± full",
            "Plan " * 300 + "año",
        ]
        * 6,
    ],
}
_DEFAULT_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "int": [None, 0, -128, 126, 2015],
    "double": [None, NAN, 0.0, 0.0, -1.5, 4.35, 12000000.0, 0.0005],
    "timestamp_ntz": [
        None,
        datetime(2018, 1, 31, 23),
        datetime(2018, 2, 1),
        datetime(2018, 3, 2, 22, 59, 59, 999999),
    ],
}

VEHICLE_HEADER = "PLACA,MOTOR,MARCA_REVISADA,MODELO,CLASE,LONGITUD,ANCHO,ALTURA,VALOR_AUTO_NUEVO,ANHO_FAB,COLOR1,PUERTAS,ASIENTOS"
_VEHICLE_LINES = [
    '007,M1,Ñandú,"A,B",ND,4.35, 1.5 ,"1,55",1e4,+2015,"ROJO ""FUEGO""", ,5',
    'A1,,€,back\\slash,NA,NaN,Infinity,1d,.5,2147483648,"",4+1,-',
    "short,line",
    "",
    "  ",
    "1,2,3,4,5,6,7,8,9,10,11,12,13,",
    "1,2,3,4,5,6,7,8,9,10.0,11,12,13",
    ",,,,,,,,,,,,",
    VEHICLE_HEADER,
]
LANDING_FILES = {
    "parque/a/hot.csv": [VEHICLE_HEADER, *_VEHICLE_LINES * 20],
    "parque/a/hot.csv.gz": [VEHICLE_HEADER, *_VEHICLE_LINES],
    "parque/b c/mes=1/campiña 100%+[1].csv.gz": [
        'MOTOR,PLACA,placa,PLACA,,"OBS, 1",file_path',
        "m,P,p,second,x,y,z",
        "m",
    ],
    "parque/_late/hidden.csv.gz": [VEHICLE_HEADER, *_VEHICLE_LINES],
    "parque/.hidden.csv": ["PLACA", "año"],
    "parque/only_header.csv": [VEHICLE_HEADER + ",EXTRA "],
    "parque/old_summary.csv": ["IGNORED", "1"],
    "parque/COPY.CSV": ["IGNORED", "1"],
    "personas/one.csv": [
        "ID_PERSONA,TDOC,DOCUMENTO,INGRESO",
        "1,01,007,ND",
        "9223372036854775808,NA, 7,1",
        "1,2,3,4,5",
    ],
    "personas/v1.0/two.csv.gz": ["tdoc,dni,ID_PERSONA,UBIGEO", "1,00012,-3,040101"],
    "personas/v1.0/_READY": ["ok"],
    "personas/.hidden": ["ok"],
    "renovaciones/blank_header.csv": ["", "1", "1,2"],
    "loose.csv": ["N", "1"],
}


def write_table(folder: Path, name: str, rows: list[Mapping[str, object]]) -> None:
    """Write rows to the named input table as Parquet. Columns missing from a row are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema=schema), folder / f"{name}.parquet"
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all seven input tables."""
    rng = random.Random(seed)

    def generate_rows(name: str, n_rows: int) -> list[dict]:
        ids = rng.sample(range(-50, 10 * n_rows), n_rows)
        rows = [
            {
                column: rng.choice(
                    _VALUES_BY_COLUMN.get(column)
                    or _DEFAULT_VALUES_BY_TYPE.get(dtype, [i])
                )
                for column, dtype in SCHEMAS[name].items()
            }
            for i in ids
        ]
        return [
            row
            | {
                "loaded_at": datetime(2018, 6, 1)
                + timedelta(microseconds=rng.randint(-3, 1))
            }
            for row in rows
        ]

    def generate_date_string(year: int, month: int) -> str | None:
        return (
            rng.choice(_BAD_DATES)
            if rng.random() < 0.04
            else f"15-{ENGLISH_MONTHS[month - 1]}-{year % 100:02d}"
        )

    policies = generate_rows("policies", 1800)
    for row in policies:
        year, month = rng.randint(2013, 2018), rng.randint(1, 11)
        row |= {
            "fecinicert": generate_date_string(year, month),
            "fecfincert": generate_date_string(year + 1, month + (rng.random() < 0.04)),
        }
        row |= {
            name: rng.choice(
                [None, "15-JUL-01", generate_date_string(year, rng.randint(1, 12))]
            )
            for name in ("fecanul", "fecanucert")
        }
        row |= {
            "periodo": (
                rng.choice(_BAD_PERIODS) if rng.random() < 0.05 else year * 100 + month
            )
        }
        row |= {
            "modular": None,
            "hip_ini_24": rng.choice([None, NAN]),
            "n_hijos": rng.choice([0.0, -0.0]),
        }
    write_table(folder, "policies", policies)
    write_table(
        folder,
        "vehicles",
        [row for row in generate_rows("vehicles", 150) if row["placa"] != "ABC-0"],
    )
    write_table(folder, "churn_scores", generate_rows("churn_scores", 600))
    for name, n_rows in {"persons": 90, "renewals": 90, "bureau_months": 900}.items():
        rows = generate_rows(name, n_rows)
        write_table(folder, name, rows + rng.sample(rows, n_rows // 5))

    lines = [
        (path, line_index, text)
        for path, texts in LANDING_FILES.items()
        for line_index, text in enumerate(texts)
    ]
    landing_rows = [
        {
            "line_id": (line_index - 3) * 5000 + list(LANDING_FILES).index(path),
            "file_path": path,
            "line_text": text,
        }
        for path, line_index, text in lines
    ]
    write_table(folder, "landing_lines", rng.sample(landing_rows, len(landing_rows)))
