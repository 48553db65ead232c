-- uses: silver_municipality_indicator, silver_municipality_dim, targets_in_force
WITH results AS (
    SELECT DISTINCT ON (ano, id_municipio, serie, rede) *, ano AS ano_meta, lower(rede) AS network
    FROM silver_municipality_indicator
    WHERE ano IS NOT NULL AND serie IS NOT NULL AND rede IS NOT NULL
    ORDER BY taxa_alfabetizacao DESC, media_portugues DESC
), entries AS (
    SELECT DISTINCT ON (id_municipio) *
    FROM silver_municipality_dim
    ORDER BY nome_municipio, sigla_uf, nome_regiao
)
SELECT
    ano, id_municipio, serie, rede, nome_municipio, sigla_uf, nome_regiao,
    taxa_alfabetizacao, media_portugues, ano_base, meta,
    round((taxa_alfabetizacao - meta)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pontos,
    taxa_alfabetizacao >= meta AS atingiu_meta
FROM results
LEFT JOIN entries USING (id_municipio)
LEFT JOIN targets_in_force USING (id_municipio, ano_meta, network)
