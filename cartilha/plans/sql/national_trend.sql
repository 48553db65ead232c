-- uses: silver_national_targets
SELECT ano_base AS ano, rede, taxa_alfabetizacao_base AS taxa_alfabetizacao
FROM silver_national_targets
GROUP BY ALL
ORDER BY ALL NULLS FIRST
