"""Conversions between queue messages and typed rate updates, for both batch and streaming."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import as_double, as_long, parse_finite, parse_integer
from cartilha.functions.text import as_text
from cartilha.functions.times import to_utc, parse_instant, utc_day
from cartilha.operators.reshape import project_columns
from cartilha.operators.rows import latest_per_key, drop_null_rows

EVENT_FIELDS = (
    "tipo_evento",
    "id_municipio",
    "ano",
    "taxa_alfabetizacao",
    "timestamp_evento",
)
EVENT_KEY = ("id_municipio", "ano")
UPDATE_EVENT_TYPE = "atualizacao_indicador"

# Read fields as strings first, so that one malformed number does not invalidate the whole message.
_BODY_SCHEMA = ", ".join(f"{field} string" for field in (*EVENT_FIELDS, "_corrupt"))
_BODY_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
}
_ENCODING_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_events(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each delivery into a bronze event, with its UTC date as ``dt`` and any ``keep`` columns.

    A body that is not a JSON object is kept in ``dados_ilegiveis`` instead of failing the job.
    """
    # The generator blocks predicate pushdown, so each body is parsed once instead of being
    # parsed again for every downstream filter on its fields.
    body = F.explode(F.array(F.from_json("dados", _BODY_SCHEMA, _BODY_OPTIONS)))
    is_parseable = F.isnotnull("body") & F.isnull("body._corrupt")
    parsed_df = messages_df.withColumn("body", body).withColumns(
        {"legivel": is_parseable, "body": F.when(is_parseable, F.col("body"))}
    )
    return project_columns(
        parsed_df,
        id_mensagem="id_mensagem",
        tipo_evento="body.tipo_evento",
        id_municipio="body.id_municipio",
        ano=parse_integer(F.col("body.ano")),
        taxa_alfabetizacao=parse_finite(F.col("body.taxa_alfabetizacao")),
        timestamp_evento="body.timestamp_evento",
        _consumido_ts="entregue_em",
        legivel="legivel",
        dados_ilegiveis=F.when(~F.col("legivel"), F.col("dados")),
        dt=utc_day("entregue_em"),
        **{column: column for column in keep},
    )


def extract_rate_updates(events: DataFrame) -> DataFrame:
    """Extract rate updates from bronze events with a municipality ID, parsing the event time."""
    return project_columns(
        drop_null_rows(events, "id_municipio"),
        id_municipio=as_text("id_municipio"),
        ano=as_long("ano"),
        taxa_alfabetizacao_evento=as_double("taxa_alfabetizacao"),
        timestamp_evento=parse_instant(F.col("timestamp_evento")),
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update per municipality and year by event time, then by highest rate.

    Arrival order is ignored, so late and duplicate deliveries never overwrite a newer update.
    """
    latest_df = latest_per_key(
        updates_df, EVENT_KEY, ["timestamp_evento", "taxa_alfabetizacao_evento"]
    )
    return latest_df.select(*EVENT_KEY, "taxa_alfabetizacao_evento", "timestamp_evento")


def latest_events(events: DataFrame) -> DataFrame:
    """Deduplicate the bronze event history to the latest update per municipality and year."""
    return get_latest_updates(extract_rate_updates(events))


def encode_updates(updates_df: DataFrame, sent_at: datetime) -> DataFrame:
    """Encode rate updates as queue messages. IDs are body hashes, so a resend keeps its ID."""
    payload = F.struct(
        F.lit(UPDATE_EVENT_TYPE).alias("tipo_evento"),
        *EVENT_KEY,
        F.col("taxa_alfabetizacao_evento").alias("taxa_alfabetizacao"),
        "timestamp_evento",
    )
    return project_columns(
        updates_df.select(F.to_json(payload, _ENCODING_OPTIONS).alias("dados")),
        id_mensagem=F.xxhash64("dados"),
        entregue_em=F.lit(to_utc(sent_at)),
        dados="dados",
    )
