-- uses: weighted_pupils
SELECT
    nivel, chave, ano,
    count(*) AS alunos,
    sum(peso_aluno) AS peso_total,
    sum(peso_aluno * proficiencia) / peso_total AS proficiencia_ponderada,
    100 * (sum(literate_weight) / peso_total) AS pct_acima_corte_743
FROM (
    SELECT 'uf' AS nivel, sigla_uf AS chave, * FROM weighted_pupils
    UNION ALL SELECT 'regiao', nome_regiao, * FROM weighted_pupils
    UNION ALL SELECT 'brasil', 'BR', * FROM weighted_pupils
)
GROUP BY nivel, chave, ano
