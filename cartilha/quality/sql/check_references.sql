-- uses: silver_municipality_indicator, silver_latest_events, silver_municipality_dim
SELECT numero, regra, tabela, if(n = 0, 'OK', severity) AS status, n AS registros_afetados
FROM (VALUES
    (
        5, 'chave_relacionamento', 'silver.indicador_municipio -> dim_municipio', 'FALHA',
        (
            SELECT count(*)
            FROM silver_municipality_indicator
            ANTI JOIN silver_municipality_dim USING (id_municipio)
        )
    ),
    (
        6, 'chave_relacionamento', 'silver.eventos_indicador -> dim_municipio', 'FALHA',
        (
            SELECT count(*)
            FROM silver_latest_events
            ANTI JOIN silver_municipality_dim USING (id_municipio)
        )
    )
) rules (numero, regra, tabela, severity, n)
