WITH yearly AS (
    SELECT *, unnest(range(1, 8)) AS step
    FROM (SELECT *, list_value(*COLUMNS('^meta_alfabetizacao_')) AS path FROM meta_municipio)
    WHERE id_municipio IS NOT NULL
)
SELECT
    ano AS ano_base, id_municipio, rede, 2023 + step AS ano_meta, path[step] AS meta,
    [value FOR value IN path[:step - 1] IF value BETWEEN 0 AND 100][-1] AS meta_anterior,
    CASE
        WHEN meta IS NULL THEN 'ausente'
        WHEN meta NOT BETWEEN 0 AND 100 THEN 'fora_da_faixa'
        WHEN meta < meta_anterior THEN 'decrescente'
    END AS problema
FROM yearly
WHERE problema IS NOT NULL
