SELECT *
FROM (
    SELECT
        ano AS ano_base,
        upper(regexp_replace(sigla_uf, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sigla_uf,
        rede,
        taxa_alfabetizacao AS taxa_alfabetizacao_base,
        unnest(range(2024, 2031)) AS ano_meta,
        unnest(list_value(*COLUMNS('^meta_alfabetizacao_'))) AS meta_taxa
    FROM meta_uf
)
WHERE meta_taxa IS NOT NULL AND sigla_uf IS NOT NULL
