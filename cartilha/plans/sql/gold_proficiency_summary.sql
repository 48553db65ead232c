-- uses: silver_pupils, silver_municipality_dim
SELECT
    * EXCLUDE (mean, share),
    round(mean::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS proficiencia_media,
    round((100 * share)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_acima_corte_743
FROM (
    SELECT
        ano, id_municipio, nome_municipio, sigla_uf, rede,
        count(*) AS alunos_avaliados,
        avg(proficiencia) AS mean,
        sum(peso_aluno * (proficiencia >= 743)::INT) / nullif(sum(peso_aluno), 0) AS share
    FROM silver_pupils LEFT JOIN silver_municipality_dim USING (id_municipio)
    WHERE proficiencia IS NOT NULL
    GROUP BY ALL
)
