SELECT
    upper(regexp_replace(sigla, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sigla_uf,
    regexp_replace(nome, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nome_uf,
    regexp_replace(regiao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nome_regiao
FROM diretorio_uf
WHERE sigla IS NOT NULL
GROUP BY ALL
