-- uses: weighted_pupils
WITH recomputed AS (
    SELECT
        ano, id_municipio, serie, rede, count(*) AS pupils,
        100 * (sum(literate_weight) / sum(peso_aluno)) AS taxa_microdados
    FROM weighted_pupils
    GROUP BY ALL
), published AS (
    SELECT ano, id_municipio, serie, rede, max(taxa_alfabetizacao) AS taxa_publicada
    FROM indicador_municipio
    WHERE taxa_alfabetizacao IS NOT NULL
    GROUP BY ALL
)
SELECT
    ano, id_municipio, serie, rede, ifnull(pupils, 0) AS alunos, taxa_microdados, taxa_publicada,
    CASE
        WHEN pupils IS NULL THEN 'so_publicada'
        WHEN taxa_publicada IS NULL THEN 'so_microdados'
        WHEN abs(taxa_microdados - taxa_publicada) > 20.000001 THEN 'diverge'
        ELSE 'confere'
    END AS situacao
FROM recomputed FULL JOIN published USING (ano, id_municipio, serie, rede)
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND serie IS NOT NULL
    AND rede IN ('1', '2', '3', '4')
