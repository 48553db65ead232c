-- uses: silver_pupils
SELECT
    ano, id_aluno,
    count(*) AS linhas,
    count(DISTINCT pupil) AS versoes,
    count(DISTINCT id_municipio) AS municipios,
    count(DISTINCT id_escola) AS escolas,
    min(proficiencia) AS nota_minima,
    max(proficiencia) AS nota_maxima
FROM silver_pupils pupil
GROUP BY ALL
HAVING linhas > 1
