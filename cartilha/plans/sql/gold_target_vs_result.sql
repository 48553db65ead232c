-- uses: silver_integrated_indicator, silver_state_indicator, silver_state_targets
-- uses: silver_state_dim, silver_national_targets
WITH pairs (nivel, ano, chave, nome, sigla_uf, rede, resultado, meta) AS (
    SELECT
        'municipio', ano, id_municipio, nome_municipio, sigla_uf, rede,
        taxa_alfabetizacao, meta_taxa_ano
    FROM silver_integrated_indicator
    UNION ALL
    SELECT 'uf', ano, sigla_uf, nome_uf, sigla_uf, result.rede, taxa_alfabetizacao, meta_taxa
    FROM silver_state_indicator result
    JOIN silver_state_targets target USING (sigla_uf)
    LEFT JOIN silver_state_dim USING (sigla_uf)
    WHERE ano = ano_meta AND lower(result.rede) = lower(target.rede)
    UNION ALL
    SELECT 'brasil', ano_base, 'BR', 'Brasil', NULL, rede, taxa_alfabetizacao_base, meta_taxa
    FROM silver_national_targets
    WHERE ano_base = ano_meta
)
SELECT
    *,
    round((resultado - meta)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gap_pontos,
    resultado >= meta AS atingiu_meta
FROM pairs
WHERE meta IS NOT NULL
