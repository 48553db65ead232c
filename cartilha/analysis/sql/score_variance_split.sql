-- uses: scored_pupils
SELECT
    ano, sigla_uf, count(*) AS alunos,
    round(avg((proficiencia - state_mean) ** 2), 6) AS variancia_total,
    round(avg((town_mean - state_mean) ** 2), 6) AS entre_municipios,
    round(avg((school_mean - town_mean) ** 2), 6) AS entre_escolas,
    round(avg((proficiencia - school_mean) ** 2), 6) AS dentro_escolas
FROM scored_pupils
GROUP BY ALL
