-- uses: silver_municipality_indicator, duplicate_pupil_keys
SELECT numero, regra, tabela, if(n = 0, 'OK', severity) AS status, n AS registros_afetados
FROM (VALUES
    (
        1, 'duplicidade', 'silver.indicador_municipio', 'FALHA',
        (
            SELECT count(*) FILTER (copies > 1)
            FROM (
                SELECT ano, id_municipio, serie, rede, count(*) AS copies
                FROM silver_municipality_indicator
                GROUP BY ALL
            )
        )
    ),
    (
        2, 'duplicidade', 'silver.alunos', 'FALHA',
        (SELECT count(*) FROM duplicate_pupil_keys)
    )
) rules (numero, regra, tabela, severity, n)
