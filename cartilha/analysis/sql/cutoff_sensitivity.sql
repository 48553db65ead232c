-- uses: weighted_pupils
SELECT
    ano, sigla_uf, corte,
    count(*) FILTER (proficiencia >= corte) AS alunos_acima,
    count(*) FILTER (proficiencia >= corte - 10 AND proficiencia < corte) AS alunos_quase,
    100 * (sum(if(proficiencia >= corte, peso_aluno, 0)) / sum(peso_aluno)) AS pct_acima
FROM (SELECT *, unnest(range(703, 784, 10))::INT AS corte FROM weighted_pupils)
GROUP BY ano, sigla_uf, corte
