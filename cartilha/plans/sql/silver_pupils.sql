-- uses: code_labels
SELECT
    ano, id_municipio, id_escola, id_aluno,
    ifnull(grade.label, serie) AS serie,
    ifnull(network.label, rede) AS rede,
    ifnull(attendance.label, presenca) AS presenca,
    ifnull(literacy.label, alfabetizado) AS alfabetizado,
    proficiencia, peso_aluno
FROM alunos
LEFT JOIN code_labels grade ON grade.code = ['alunos', 'serie', serie]
LEFT JOIN code_labels network ON network.code = ['alunos', 'rede', rede]
LEFT JOIN code_labels attendance ON attendance.code = ['alunos', 'presenca', presenca]
LEFT JOIN code_labels literacy ON literacy.code = ['alunos', 'alfabetizado', alfabetizado]
WHERE id_aluno IS NOT NULL
