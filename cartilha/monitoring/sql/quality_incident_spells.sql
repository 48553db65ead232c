WITH checks AS (
    SELECT
        regra, tabela, detalhe, data_execucao AT TIME ZONE 'UTC' AS moment,
        bool_or(status <> 'OK') AS bad,
        max(registros_afetados) FILTER (status <> 'OK') AS affected
    FROM log_qualidade
    GROUP BY ALL
), resolved AS (
    SELECT *, min(moment) FILTER (NOT bad) OVER (
        PARTITION BY regra, tabela, detalhe ORDER BY moment DESC
    ) AS resolvido_em
    FROM checks
)
SELECT
    regra, tabela, detalhe,
    min(moment) AS inicio, max(moment) AS fim, count(*) AS verificacoes,
    max(affected) AS maximo_afetados, resolvido_em
FROM resolved
WHERE bad
GROUP BY ALL
