-- uses: silver_integrated_indicator, silver_municipality_targets
SELECT numero, regra, tabela, if(n = 0, 'OK', severity) AS status, n AS registros_afetados
FROM (VALUES
    (
        7, 'consistencia', 'silver.indicador_integrado', 'FALHA',
        (
            SELECT count(*) FILTER (taxa_alfabetizacao NOT BETWEEN 0 AND 100)
            FROM silver_integrated_indicator
        )
    ),
    (
        8, 'consistencia', 'silver.metas_municipio', 'FALHA',
        (SELECT count(*) FILTER (meta_taxa NOT BETWEEN 0 AND 100) FROM silver_municipality_targets)
    )
) rules (numero, regra, tabela, severity, n)
