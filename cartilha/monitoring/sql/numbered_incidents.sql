SELECT
    row_number() OVER (ORDER BY data_execucao DESC, regra, tabela, status, registros_afetados)::INT
        AS posicao,
    (data_execucao AT TIME ZONE 'UTC')::DATE AS dia,
    * EXCLUDE (data_execucao, detalhe)
FROM log_qualidade
WHERE status <> 'OK'
QUALIFY posicao <= 20
