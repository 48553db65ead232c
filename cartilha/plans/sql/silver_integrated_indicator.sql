-- uses: silver_municipality_indicator, silver_municipality_dim, silver_municipality_targets
SELECT
    ano, id_municipio, nome_municipio, sigla_uf, nome_regiao, serie, rede,
    taxa_alfabetizacao, media_portugues, meta_taxa_ano,
    NULL::DOUBLE AS taxa_evento_recente,
    NULL::TIMESTAMP AS timestamp_evento_recente
FROM (SELECT *, lower(rede) AS network FROM silver_municipality_indicator)
LEFT JOIN silver_municipality_dim USING (id_municipio)
LEFT JOIN (
    SELECT id_municipio, ano_meta AS ano, lower(rede) AS network, meta_taxa AS meta_taxa_ano
    FROM silver_municipality_targets
) USING (id_municipio, ano, network)
