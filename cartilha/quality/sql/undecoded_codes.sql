WITH uses (tabela, scope, coluna, codigo) AS (
    SELECT 'alunos', 'alunos', 'serie', serie FROM alunos
    UNION ALL SELECT 'alunos', 'alunos', 'rede', rede FROM alunos
    UNION ALL SELECT 'alunos', 'alunos', 'presenca', presenca FROM alunos
    UNION ALL SELECT 'alunos', 'alunos', 'alfabetizado', alfabetizado FROM alunos
    UNION ALL SELECT 'indicador_municipio', 'municipio', 'serie', serie FROM indicador_municipio
    UNION ALL SELECT 'indicador_municipio', 'municipio', 'rede', rede FROM indicador_municipio
    UNION ALL SELECT 'indicador_uf', 'uf', 'serie', serie FROM indicador_uf
    UNION ALL SELECT 'indicador_uf', 'uf', 'rede', rede FROM indicador_uf
), codes AS (
    SELECT *, count(*) AS linhas FROM uses WHERE codigo IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT tabela, coluna, codigo, linhas, count(chave) AS entradas, count(valor) AS labels
    FROM codes LEFT JOIN dicionario ON id_tabela = scope AND nome_coluna = coluna AND chave = codigo
    GROUP BY ALL
)
SELECT
    tabela, coluna, codigo,
    CASE entradas WHEN 0 THEN 'sem_entrada' WHEN 1 THEN 'sem_rotulo' ELSE 'repetido' END
        AS problema,
    entradas, linhas
FROM matched
WHERE entradas <> 1 OR labels = 0
