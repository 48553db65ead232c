-- uses: silver_latest_events, silver_municipality_targets
SELECT
    *,
    round((taxa_alfabetizacao_evento - meta)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pontos
FROM silver_latest_events
JOIN (
    SELECT DISTINCT ON (id_municipio, ano_meta) id_municipio, ano_meta AS ano, meta_taxa AS meta
    FROM silver_municipality_targets
    ORDER BY ano_base DESC, meta_taxa DESC
) USING (id_municipio, ano)
WHERE taxa_alfabetizacao_evento < meta
