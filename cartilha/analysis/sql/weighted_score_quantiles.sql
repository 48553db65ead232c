-- uses: weighted_pupils
SELECT
    ano, id_municipio, count(*) AS alunos, sum(peso_aluno) AS peso_total,
    min(proficiencia) FILTER (reached >= (0.1 - 1e-9) * whole) AS p10,
    min(proficiencia) FILTER (reached >= (0.25 - 1e-9) * whole) AS p25,
    min(proficiencia) FILTER (reached >= (0.5 - 1e-9) * whole) AS p50,
    min(proficiencia) FILTER (reached >= (0.75 - 1e-9) * whole) AS p75,
    min(proficiencia) FILTER (reached >= (0.9 - 1e-9) * whole) AS p90
FROM (
    SELECT
        *,
        sum(peso_aluno) OVER (PARTITION BY ano, id_municipio ORDER BY proficiencia) AS reached,
        sum(peso_aluno) OVER (PARTITION BY ano, id_municipio) AS whole
    FROM weighted_pupils
)
GROUP BY ALL
