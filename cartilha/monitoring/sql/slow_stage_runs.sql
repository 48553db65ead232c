SELECT
    log_execucoes.* REPLACE (inicio AT TIME ZONE 'UTC' AS inicio),
    mediana_s,
    duracao_segundos / nullif(mediana_s, 0) AS vezes_mediana
FROM log_execucoes
JOIN (
    SELECT etapa, list_sort(list(duracao_segundos))[(count(*) + 1) // 2] AS mediana_s
    FROM log_execucoes
    WHERE status = 'OK'
    GROUP BY etapa
) USING (etapa)
WHERE duracao_segundos > 3 * mediana_s
