SELECT *
FROM (
    SELECT
        ano AS ano_base,
        rede,
        taxa_alfabetizacao AS taxa_alfabetizacao_base,
        unnest(range(2024, 2031)) AS ano_meta,
        unnest(list_value(*COLUMNS('^meta_alfabetizacao_'))) AS meta_taxa
    FROM meta_brasil
)
WHERE meta_taxa IS NOT NULL
