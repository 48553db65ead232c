-- uses: silver_municipality_targets
SELECT DISTINCT ON (id_municipio, ano_meta, network)
    id_municipio, ano_meta, lower(rede) AS network, ano_base, meta_taxa AS meta
FROM silver_municipality_targets
ORDER BY ano_base DESC, meta_taxa DESC
