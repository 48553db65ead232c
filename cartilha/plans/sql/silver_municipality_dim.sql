SELECT
    id_municipio,
    regexp_replace(nome, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nome_municipio,
    upper(regexp_replace(sigla_uf, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sigla_uf,
    regexp_replace(nome_regiao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nome_regiao
FROM diretorio_municipio
WHERE id_municipio IS NOT NULL
GROUP BY ALL
