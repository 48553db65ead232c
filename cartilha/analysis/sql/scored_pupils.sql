-- uses: territories
SELECT
    *,
    avg(proficiencia) OVER (PARTITION BY ano, sigla_uf) AS state_mean,
    avg(proficiencia) OVER (PARTITION BY ano, id_municipio) AS town_mean,
    avg(proficiencia) OVER (PARTITION BY ano, id_municipio, id_escola) AS school_mean
FROM alunos LEFT JOIN territories USING (id_municipio)
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND id_escola IS NOT NULL
    AND id_aluno IS NOT NULL AND proficiencia IS NOT NULL
