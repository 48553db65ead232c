-- uses: code_labels
SELECT
    ano,
    upper(regexp_replace(sigla_uf, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sigla_uf,
    ifnull(grade.label, serie) AS serie,
    ifnull(network.label, rede) AS rede,
    taxa_alfabetizacao,
    media_portugues
FROM indicador_uf
LEFT JOIN code_labels grade ON grade.code = ['uf', 'serie', serie]
LEFT JOIN code_labels network ON network.code = ['uf', 'rede', rede]
WHERE sigla_uf IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
