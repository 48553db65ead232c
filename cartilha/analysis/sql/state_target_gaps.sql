-- uses: silver_state_indicator, silver_state_targets
WITH results AS (
    SELECT *, taxa_alfabetizacao AS resultado, CASE lower(rede)
        WHEN 'rede pública (estado e município)' THEN 'rede pública' ELSE lower(rede)
    END AS network
    FROM silver_state_indicator
), in_force AS (
    SELECT DISTINCT ON (sigla_uf, ano_meta, network)
        sigla_uf, ano_meta AS ano, lower(rede) AS network, ano_base, meta_taxa AS meta
    FROM silver_state_targets
    ORDER BY ano_base DESC, meta_taxa DESC
)
SELECT
    ano, sigla_uf, serie, rede, ano_base, resultado, meta,
    round((resultado - meta)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pontos,
    resultado >= meta AS atingiu_meta
FROM results JOIN in_force USING (sigla_uf, ano, network)
