-- uses: weighted_pupils
-- The closed-form standard error that resampling schools approximates.
WITH schools AS (
    SELECT ano, sigla_uf, sum(literate_weight) AS literate, sum(peso_aluno) AS weight
    FROM weighted_pupils
    GROUP BY ano, sigla_uf, id_municipio, id_escola
), shares AS (
    SELECT *, sum(literate) OVER state / sum(weight) OVER state AS share
    FROM schools
    WINDOW state AS (PARTITION BY ano, sigla_uf)
)
SELECT
    ano, sigla_uf, count(*) AS escolas, 100 * min(share) AS taxa,
    100 * sqrt(sum((literate - weight * share) ** 2)) / sum(weight) AS erro_padrao
FROM shares
GROUP BY ALL
