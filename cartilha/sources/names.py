"""Names of the lake tables shared by multiple jobs."""

BRONZE_EVENTS = "bronze.eventos_indicador"

INTEGRATED = "silver.indicador_integrado"
DISTINCT_MESSAGES = "silver.mensagens"
ACCEPTED_EVENTS = "silver.eventos_aceitos"
LATEST_EVENTS = "silver.eventos_correntes"

TARGET_ALERTS = "gold.alertas_meta"
DAILY_ACTIVITY = "gold.atividade_diaria"

RUN_LOG = "governanca.log_execucoes"
QUALITY_LOG = "governanca.log_qualidade"
QUARANTINE = "governanca.quarentena_eventos"
