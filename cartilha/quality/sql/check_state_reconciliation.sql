-- uses: state_rate_divergences
SELECT numero, regra, tabela, if(n = 0, 'OK', severity) AS status, n AS registros_afetados
FROM (VALUES
    (
        10, 'consistencia', 'silver.indicador_municipio vs silver.indicador_uf', 'ALERTA',
        (SELECT count(*) FROM state_rate_divergences)
    )
) rules (numero, regra, tabela, severity, n)
