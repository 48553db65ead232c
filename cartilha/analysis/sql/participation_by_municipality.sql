SELECT
    ano, id_municipio,
    count(DISTINCT id_aluno) AS inscritos,
    count(DISTINCT id_aluno) FILTER (presenca = '1') AS presentes,
    count(DISTINCT id_aluno) FILTER (proficiencia IS NOT NULL) AS avaliados,
    count(DISTINCT id_aluno) FILTER (proficiencia >= 743) AS acima_do_corte,
    100 * (avaliados / inscritos) AS pct_participacao,
    100 * (acima_do_corte / inscritos) AS taxa_minima,
    100 * ((acima_do_corte + inscritos - avaliados) / inscritos) AS taxa_maxima
FROM alunos
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND id_aluno IS NOT NULL
GROUP BY ano, id_municipio
