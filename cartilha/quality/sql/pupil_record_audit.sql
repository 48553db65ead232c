SELECT ano, id_municipio, id_escola, id_aluno, proficiencia, peso_aluno, motivo
FROM (
    SELECT *, 'alfabetizado_sem_nota_suficiente' AS motivo
    FROM alunos WHERE alfabetizado = '1' AND ifnull(proficiencia < 743, true)
    UNION ALL
    SELECT *, 'nota_suficiente_nao_alfabetizado'
    FROM alunos WHERE alfabetizado = '0' AND proficiencia >= 743
    UNION ALL
    SELECT *, 'ausente_com_nota'
    FROM alunos WHERE presenca = '0' AND proficiencia IS NOT NULL
    UNION ALL
    SELECT *, 'nota_sem_peso'
    FROM alunos WHERE proficiencia IS NOT NULL AND ifnull(peso_aluno <= 0, true)
)
WHERE id_aluno IS NOT NULL
