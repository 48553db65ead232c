"""A small source folder in which almost every row has something wrong with it.

All names, codes and broken messages here are made up for the tests. Numbers are multiples of a
quarter, so that sums do not depend on the order of rows.
"""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartilha.sources.schemas import TARGET_COLUMNS
from tests.support import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

MUNICIPALITY_IDS = [
    *map(str, range(100, 112)),
    "100",
    "100",
    "100",
    " 101",
    "102\t",
    "",
    "999",
    None,
]
YEARS = [2023, 2024, 2024, 2025, 2025, 2027, None]
STATES = ["AA", "AA", "BB", " bb", "cc\N{NO-BREAK SPACE}", " ", None]
REGIONS = ["Norte", " Norte", "Sul", "Sul", "", None]
NAMES = [
    "Água Boa",
    "água boa",
    "Zabelê\n",
    'Vila "Nova", Alta',
    "\N{IDEOGRAPHIC SPACE}",
    None,
]
GRADES = ["2"] * 8 + ["3", None]
NETWORKS = ["3"] * 6 + ["1", "2", "4", "5", "03", None]
FLAGS = ["0", "1", "1", "9", None]
LABELS = [
    *["Rede do Município"] * 4,
    "REDE DO MUNICÍPIO",
    " Rede do Município",
    unicodedata.normalize("NFD", "Rede do Município"),
    "Rede Pública",
    None,
]
EVENT_TIMES = [
    *[
        f"2026-06-{day:02}T0{hour}:30:00.25"
        for day in (1, 15, 29)
        for hour in (0, 2, 9)
    ],
    "2026-06-15 00:30:00.25Z",
    "2026-06-28T23:30:00-03:00",
    "2026-06-31T10:00:00",
    "15/06/2026 10:00",
    "",
    None,
]
MALFORMED_BODIES = [
    '{"id_municipio": "100", "ano": 20',
    "",
    'olá\n"mundo"',
    "17",
    "null",
    "{}",
    None,
]
JUNE = datetime(2026, 6, 1, tzinfo=UTC)


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, using small value pools so keys often collide."""
    rng = random.Random(seed)
    rates = [
        *[rng.randrange(400) / 4 for _ in range(25)],
        0.0,
        100.0,
        -0.25,
        100.25,
        None,
        None,
    ]
    scores = [
        *[rng.randrange(2700, 3250) / 4 for _ in range(40)],
        743.0,
        733.0,
        693.0,
        None,
        None,
    ]
    timestamps = [
        JUNE + timedelta(hours=17 * step, microseconds=step) for step in range(40)
    ]

    def generate_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    result_pools = {
        "ano": YEARS,
        "serie": GRADES,
        "rede": NETWORKS,
        "taxa_alfabetizacao": rates,
        "media_portugues": scores,
    }
    target_pools = {
        "ano": YEARS,
        "rede": LABELS,
        **dict.fromkeys(["taxa_alfabetizacao", *TARGET_COLUMNS], rates),
    }
    events = generate_rows(
        250,
        tipo_evento=["atualizacao_indicador", "", None],
        id_municipio=[*MUNICIPALITY_IDS, 103],
        ano=[*YEARS, "2024", "n/d"],
        taxa_alfabetizacao=[*rates[18:], "61,5", "61.5", 70],
        timestamp_evento=EVENT_TIMES,
    )
    messages = [
        {
            "id_mensagem": 2**62 + rng.randrange(220),
            "entregue_em": rng.choice(timestamps) + timedelta(seconds=index),
            "dados": body,
        }
        for index, body in enumerate([*map(json.dumps, events), *MALFORMED_BODIES])
    ]
    return {
        "alunos": generate_rows(
            1500,
            ano=YEARS,
            id_municipio=MUNICIPALITY_IDS,
            id_escola=["a", "b", "c", "", None],
            id_aluno=[*map(str, range(300)), "", *[None] * 15],
            caderno=["1", "7", "16", None],
            serie=GRADES,
            rede=NETWORKS,
            presenca=FLAGS,
            alfabetizado=FLAGS,
            proficiencia=scores,
            peso_aluno=[0.25, 1.0, 1.0, 1.5, 3.0, 0.0, -1.0, None],
        ),
        "indicador_municipio": generate_rows(
            300, id_municipio=MUNICIPALITY_IDS, **result_pools
        ),
        "indicador_uf": generate_rows(70, sigla_uf=STATES, **result_pools),
        "meta_municipio": generate_rows(
            80, id_municipio=MUNICIPALITY_IDS, **target_pools
        ),
        "meta_uf": generate_rows(40, sigla_uf=STATES, **target_pools),
        "meta_brasil": [
            *generate_rows(12, **target_pools),
            {"ano": 2022, "taxa_alfabetizacao": 50.0},
        ],
        "dicionario": _make_dictionary_rows(),
        "diretorio_municipio": generate_rows(
            24,
            id_municipio=MUNICIPALITY_IDS,
            nome=NAMES,
            sigla_uf=STATES,
            nome_regiao=REGIONS,
        ),
        "diretorio_uf": generate_rows(8, sigla=STATES, nome=NAMES, regiao=REGIONS),
        "mensagens_indicador": messages + rng.sample(messages, 20),
        "log_execucoes": generate_rows(
            40,
            id_execucao=["20260601_000000", "20260602_000000", "20260602_000001"],
            etapa=["camada_bronze", "camada_silver", "camada_gold"],
            status=["OK", "OK", "FALHA", "falha"],
            duracao_segundos=[0.0, 0.25, 12.5, 900.0],
            inicio=timestamps[:6],
        ),
        "log_qualidade": generate_rows(
            200,
            data_execucao=timestamps,
            regra=["duplicidade", "consistencia"],
            tabela=["silver.alunos"],
            status=["OK", "OK", "OK", "OK", "ALERTA", "FALHA", "ok"],
            registros_afetados=[0, 1, 7, 2**40],
            detalhe=["um", "outro"],
        ),
    }


def _make_dictionary_rows() -> list[dict]:
    entries = [
        ("serie", "2", "Segundo ano"),
        ("rede", "1", "Rede da União"),
        ("rede", "1", "Colégios da União"),
        ("rede", "2", "Rede do Estado"),
        ("rede", "2", "Rede do Estado"),
        ("rede", "3", "Rede do Município"),
        ("rede", "4", None),
        ("rede", "5", "Rede Pública (estado e município)"),
        ("rede", None, "Não informada"),
        ("presenca", "1", "Compareceu"),
    ]
    return [
        {"id_tabela": table_id, "nome_coluna": column, "chave": code, "valor": label}
        for table_id in ("alunos", "municipio", "uf", "Alunos", None)
        for column, code, label in entries
    ]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    fields = [field.split() for field in INPUT_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a source folder; a table that is not given has no rows."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
