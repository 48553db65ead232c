"""Schemas of the raw inputs and the incrementally written tables.

Table and column names are in Portuguese, matching their publishers and downstream consumers.
"""

from cartilha.domain import TARGET_YEARS
from cartilha.sources import names

TARGET_COLUMNS = [f"meta_alfabetizacao_{year}" for year in TARGET_YEARS]
LEVEL_COLUMNS = [f"proporcao_aluno_nivel_{level}" for level in range(9)]


def _double_columns_ddl(*columns: str) -> str:
    return ", ".join(f"{column} double" for column in columns)


def column_names(schema: str) -> list[str]:
    """Return the column names from one of this module's DDL schema strings."""
    return [field.split()[0] for field in schema.split(",")]


_RESULT_FIELDS_DDL = _double_columns_ddl(
    "taxa_alfabetizacao", "media_portugues", *LEVEL_COLUMNS
)
_TARGET_FIELDS_DDL = _double_columns_ddl("taxa_alfabetizacao", *TARGET_COLUMNS)

SOURCE_SCHEMAS = {
    "alunos": (
        "ano bigint, id_municipio string, id_escola string, id_aluno string, caderno string, "
        "serie string, rede string, presenca string, preenchimento_caderno string, "
        "alfabetizado string, proficiencia double, peso_aluno double"
    ),
    "indicador_municipio": (
        f"ano bigint, id_municipio string, serie string, rede string, {_RESULT_FIELDS_DDL}"
    ),
    "indicador_uf": f"ano bigint, sigla_uf string, serie string, rede string, {_RESULT_FIELDS_DDL}",
    "meta_municipio": (
        f"ano bigint, id_municipio string, rede string, {_TARGET_FIELDS_DDL}, "
        "nivel_alfabetizacao string, percentual_participacao double"
    ),
    "meta_uf": (
        f"ano bigint, sigla_uf string, rede string, {_TARGET_FIELDS_DDL}, percentual_participacao double"
    ),
    "meta_brasil": f"ano bigint, rede string, {_TARGET_FIELDS_DDL}, percentual_participacao double",
    "dicionario": (
        "id_tabela string, nome_coluna string, chave string, cobertura_temporal string, "
        "valor string"
    ),
    "diretorio_municipio": "id_municipio string, nome string, sigla_uf string, nome_regiao string",
    "diretorio_uf": "sigla string, nome string, regiao string",
}

MESSAGES_SCHEMA = "id_mensagem bigint, entregue_em timestamp, dados string"

EVENTS_SCHEMA = (
    "id_mensagem bigint, tipo_evento string, id_municipio string, ano bigint, "
    "taxa_alfabetizacao double, timestamp_evento string, _consumido_ts timestamp, "
    "legivel boolean, dados_ilegiveis string, dt date"
)

RUN_LOG_SCHEMA = "id_execucao string, etapa string, status string, duracao_segundos double, inicio timestamp"

QUALITY_LOG_SCHEMA = (
    "data_execucao timestamp, regra string, tabela string, status string, "
    "registros_afetados bigint, detalhe string"
)

# Optional inputs that a source folder may contain in addition to the nine source tables.
SIDE_INPUT_SCHEMAS = {
    "mensagens_indicador": MESSAGES_SCHEMA,
    "log_execucoes": RUN_LOG_SCHEMA,
    "log_qualidade": QUALITY_LOG_SCHEMA,
}

_LATEST_EVENTS_SCHEMA = "id_municipio string, ano bigint, taxa_alfabetizacao_evento double, timestamp_evento timestamp"
_VALIDATED_EVENTS_SCHEMA = (
    "id_mensagem bigint, id_municipio string, ano bigint, taxa_alfabetizacao double, "
    "timestamp_evento timestamp"
)

# Log and streaming output tables, which read as empty until their first row is written.
INITIALLY_EMPTY_SCHEMAS = {
    names.BRONZE_EVENTS: EVENTS_SCHEMA,
    names.RUN_LOG: RUN_LOG_SCHEMA,
    names.QUALITY_LOG: QUALITY_LOG_SCHEMA,
    names.ACCEPTED_EVENTS: _VALIDATED_EVENTS_SCHEMA,
    names.QUARANTINE: f"{_VALIDATED_EVENTS_SCHEMA}, motivo string, dados string",
    names.LATEST_EVENTS: _LATEST_EVENTS_SCHEMA,
    names.TARGET_ALERTS: f"{_LATEST_EVENTS_SCHEMA}, meta double, gap_pontos double, avaliado_em timestamp",
    names.DISTINCT_MESSAGES: (
        "id_mensagem bigint, primeira_entrega timestamp, ultima_entrega timestamp, "
        "entregas bigint, dados string"
    ),
    names.DAILY_ACTIVITY: (
        "dia date, sigla_uf string, eventos bigint, taxa_media double, taxa_minima double, "
        "taxa_maxima double, soma_taxas double, taxas_validas bigint"
    ),
}
