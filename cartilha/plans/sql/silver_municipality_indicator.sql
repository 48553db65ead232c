-- uses: code_labels
SELECT
    ano,
    id_municipio,
    ifnull(grade.label, serie) AS serie,
    ifnull(network.label, rede) AS rede,
    taxa_alfabetizacao,
    media_portugues
FROM indicador_municipio
LEFT JOIN code_labels grade ON grade.code = ['municipio', 'serie', serie]
LEFT JOIN code_labels network ON network.code = ['municipio', 'rede', rede]
WHERE id_municipio IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
