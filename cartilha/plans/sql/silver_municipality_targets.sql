SELECT *
FROM (
    SELECT
        ano AS ano_base,
        id_municipio,
        rede,
        taxa_alfabetizacao AS taxa_alfabetizacao_base,
        unnest(range(2024, 2031)) AS ano_meta,
        unnest(list_value(*COLUMNS('^meta_alfabetizacao_'))) AS meta_taxa
    FROM meta_municipio
)
WHERE meta_taxa IS NOT NULL AND id_municipio IS NOT NULL
