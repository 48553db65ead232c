SELECT
    id_execucao,
    count(*) AS etapas,
    sum(duracao_segundos) AS duracao_total_s,
    bool_or(status = 'FALHA') AS houve_falha,
    first(etapa ORDER BY inicio, etapa) FILTER (status = 'FALHA') AS etapa_com_falha
FROM log_execucoes
GROUP BY ALL
