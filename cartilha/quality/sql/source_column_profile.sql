-- Rows become JSON objects. The outer join gives an empty table one uncounted row of nulls.
WITH records (tabela, counted, record) AS (
    SELECT 'alunos', EXISTS (FROM alunos), to_json(t)
    FROM (SELECT 1) LEFT JOIN alunos t ON true
    UNION ALL
    SELECT 'indicador_municipio', EXISTS (FROM indicador_municipio), to_json(t)
    FROM (SELECT 1) LEFT JOIN indicador_municipio t ON true
    UNION ALL
    SELECT 'indicador_uf', EXISTS (FROM indicador_uf), to_json(t)
    FROM (SELECT 1) LEFT JOIN indicador_uf t ON true
    UNION ALL
    SELECT 'meta_municipio', EXISTS (FROM meta_municipio), to_json(t)
    FROM (SELECT 1) LEFT JOIN meta_municipio t ON true
    UNION ALL
    SELECT 'meta_uf', EXISTS (FROM meta_uf), to_json(t)
    FROM (SELECT 1) LEFT JOIN meta_uf t ON true
    UNION ALL
    SELECT 'meta_brasil', EXISTS (FROM meta_brasil), to_json(t)
    FROM (SELECT 1) LEFT JOIN meta_brasil t ON true
    UNION ALL
    SELECT 'dicionario', EXISTS (FROM dicionario), to_json(t)
    FROM (SELECT 1) LEFT JOIN dicionario t ON true
    UNION ALL
    SELECT 'diretorio_municipio', EXISTS (FROM diretorio_municipio), to_json(t)
    FROM (SELECT 1) LEFT JOIN diretorio_municipio t ON true
    UNION ALL
    SELECT 'diretorio_uf', EXISTS (FROM diretorio_uf), to_json(t)
    FROM (SELECT 1) LEFT JOIN diretorio_uf t ON true
), cells AS (
    SELECT
        tabela, counted,
        unnest(json_keys(record)) AS coluna,
        unnest(json_extract_string(record, '$.*')) AS value
    FROM records
), typed AS (
    SELECT *, NOT regexp_matches(coluna, '^(ano|taxa|media|meta|pro|peso|percentual)') AS is_text
    FROM cells
)
SELECT
    tabela, coluna,
    count(*) FILTER (counted) AS linhas,
    linhas - count(value) AS nulos,
    count(DISTINCT value) AS distintos,
    if(is_text, count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*')), NULL) AS em_branco,
    count(*) FILTER (regexp_matches(value, '^$|^[\s\v\x85\pZ]|[\s\v\x85\pZ]$'))
        - em_branco AS com_margem
FROM typed
GROUP BY tabela, coluna, is_text
