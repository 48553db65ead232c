-- uses: silver_merge_events
SELECT DISTINCT ON (id_municipio, serie, rede) * EXCLUDE (meta_taxa_ano)
FROM silver_merge_events
ORDER BY ano DESC, nome_municipio, sigla_uf, nome_regiao, taxa_alfabetizacao, media_portugues
