-- uses: territories, silver_municipality_targets
WITH rates AS (
    SELECT id_municipio, ano, max(taxa_alfabetizacao) AS taxa_alfabetizacao
    FROM indicador_municipio
    WHERE serie = '2' AND rede = '3' AND taxa_alfabetizacao BETWEEN 0 AND 100
        AND id_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY id_municipio, ano
), known AS (
    SELECT
        id_municipio, ano,
        first(meta_taxa ORDER BY ano_base DESC, meta_taxa DESC) FILTER (ano_meta = ano) AS meta,
        first(meta_taxa ORDER BY ano_base DESC, meta_taxa DESC) FILTER (ano_meta = ano + 1)
            AS meta_seguinte
    FROM rates JOIN silver_municipality_targets USING (id_municipio)
    WHERE ano_base <= ano
    GROUP BY id_municipio, ano
), tested AS (
    SELECT
        id_municipio, ano, count(proficiencia) AS scores, avg(proficiencia) AS proficiencia_media,
        100 * (count(proficiencia) / count(*)) AS participacao
    FROM alunos
    WHERE serie = '2' AND rede = '3' AND id_aluno IS NOT NULL
    GROUP BY id_municipio, ano
), labels AS (
    SELECT id_municipio, ano - 1 AS ano, taxa_alfabetizacao AS taxa_seguinte FROM rates
)
SELECT
    id_municipio, ano, nome_regiao, taxa_alfabetizacao, meta, taxa_alfabetizacao - meta AS gap,
    meta_seguinte, ifnull(scores, 0) AS alunos_avaliados, proficiencia_media, participacao,
    taxa_seguinte
FROM rates
LEFT JOIN territories USING (id_municipio)
LEFT JOIN known USING (id_municipio, ano)
LEFT JOIN tested USING (id_municipio, ano)
LEFT JOIN labels USING (id_municipio, ano)
