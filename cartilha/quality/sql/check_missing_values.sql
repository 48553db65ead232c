-- uses: silver_integrated_indicator
SELECT numero, regra, tabela, if(n = 0, 'OK', severity) AS status, n AS registros_afetados
FROM (VALUES
    (
        3, 'valores_ausentes', 'silver.indicador_integrado', 'FALHA',
        (
            SELECT count(*) FILTER (id_municipio IS NULL OR taxa_alfabetizacao IS NULL)
            FROM silver_integrated_indicator
        )
    ),
    (
        4, 'valores_ausentes', 'silver.indicador_integrado', 'ALERTA',
        (SELECT count(*) - count(nome_municipio) FROM silver_integrated_indicator)
    )
) rules (numero, regra, tabela, severity, n)
