-- uses: weighted_pupils
SELECT
    *,
    round((pct_privada - pct_publica)::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE AS diferenca_pontos
FROM (
    SELECT
        ano, nome_regiao,
        count(*) FILTER (rede <> '4') AS alunos_publica,
        count(*) FILTER (rede = '4') AS alunos_privada,
        100 * sum(literate_weight) FILTER (rede <> '4') / sum(peso_aluno) FILTER (rede <> '4')
            AS pct_publica,
        100 * sum(literate_weight) FILTER (rede = '4') / sum(peso_aluno) FILTER (rede = '4')
            AS pct_privada
    FROM weighted_pupils
    WHERE rede IN ('1', '2', '3', '4')
    GROUP BY ALL
)
