-- uses: weighted_pupils, silver_municipality_targets
WITH in_force AS (
    SELECT DISTINCT ON (id_municipio, ano_meta) id_municipio, ano_meta AS ano, meta_taxa AS meta
    FROM silver_municipality_targets
    WHERE meta_taxa BETWEEN 0 AND 100
    ORDER BY ano_base DESC, meta_taxa DESC
), ranked AS (
    SELECT
        *,
        proficiencia < 743 AND 100 * coalesce(sum(peso_aluno) OVER ahead, 0)
            / sum(peso_aluno) OVER (PARTITION BY ano, id_municipio) < meta - 1e-7 AS needed
    FROM weighted_pupils JOIN in_force USING (id_municipio, ano)
    WHERE serie = '2' AND rede = '3'
    WINDOW ahead AS (
        PARTITION BY ano, id_municipio ORDER BY proficiencia DESC, peso_aluno DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    ano, id_municipio, meta,
    count(*) AS alunos,
    100 * sum(literate_weight) / sum(peso_aluno) AS taxa,
    count(*) FILTER (needed) AS alunos_a_recuperar,
    max(if(needed, 743 - proficiencia, 0)) AS pontos_necessarios
FROM ranked
GROUP BY ano, id_municipio, meta
