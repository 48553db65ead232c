SELECT
    etapa,
    len(durations) AS execucoes,
    round(list_avg(durations)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS duracao_media_s,
    round(list_max(durations)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS duracao_maxima_s,
    falhas
FROM (
    SELECT etapa, list(duracao_segundos) AS durations, count(*) FILTER (status = 'FALHA') AS falhas
    FROM log_execucoes
    GROUP BY ALL
)
ORDER BY duracao_media_s DESC, etapa
