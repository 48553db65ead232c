SELECT
    9 AS numero,
    'consistencia' AS regra,
    'silver.dim_municipio' AS tabela,
    CASE WHEN codes < 5500 OR codes > 5600 THEN 'ALERTA' ELSE 'OK' END AS status,
    codes AS registros_afetados
FROM (SELECT count(DISTINCT id_municipio) AS codes FROM diretorio_municipio)
