-- uses: territories
SELECT *, if(proficiencia >= 743, peso_aluno, 0) AS literate_weight
FROM alunos LEFT JOIN territories USING (id_municipio)
WHERE ano IS NOT NULL AND id_aluno IS NOT NULL AND proficiencia IS NOT NULL AND peso_aluno > 0
