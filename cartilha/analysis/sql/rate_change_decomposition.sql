-- uses: weighted_pupils
WITH towns AS (
    SELECT
        ano, sigla_uf, id_municipio,
        100 * sum(literate_weight) / sum(peso_aluno) AS rate,
        sum(peso_aluno) / sum(sum(peso_aluno)) OVER (PARTITION BY ano, sigla_uf) AS share
    FROM weighted_pupils
    GROUP BY ano, sigla_uf, id_municipio
)
SELECT
    ifnull(later.ano, earlier.ano + 1) AS ano,
    ifnull(later.sigla_uf, earlier.sigla_uf) AS sigla_uf,
    sum(earlier.share * earlier.rate) AS taxa_anterior,
    sum(later.share * later.rate) AS taxa,
    ifnull(sum((earlier.share + later.share) / 2 * (later.rate - earlier.rate)), 0)
        AS efeito_desempenho,
    taxa - taxa_anterior - efeito_desempenho AS efeito_composicao
FROM towns earlier
FULL JOIN towns later
    ON later.ano = earlier.ano + 1 AND later.id_municipio IS NOT DISTINCT FROM earlier.id_municipio
GROUP BY 1, 2
HAVING efeito_composicao IS NOT NULL
