SELECT
    row_number() OVER (
        PARTITION BY id_execucao ORDER BY inicio, etapa, status, duracao_segundos
    )::INT AS posicao,
    etapa, status, duracao_segundos
FROM log_execucoes
QUALIFY id_execucao = max(id_execucao) OVER ()
