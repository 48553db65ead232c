SELECT *
FROM (
    SELECT 'alunos', count(*), 12 FROM alunos
    UNION ALL SELECT 'indicador_municipio', count(*), 15 FROM indicador_municipio
    UNION ALL SELECT 'indicador_uf', count(*), 15 FROM indicador_uf
    UNION ALL SELECT 'meta_municipio', count(*), 13 FROM meta_municipio
    UNION ALL SELECT 'meta_uf', count(*), 12 FROM meta_uf
    UNION ALL SELECT 'meta_brasil', count(*), 11 FROM meta_brasil
    UNION ALL SELECT 'dicionario', count(*), 5 FROM dicionario
    UNION ALL SELECT 'diretorio_municipio', count(*), 4 FROM diretorio_municipio
    UNION ALL SELECT 'diretorio_uf', count(*), 3 FROM diretorio_uf
) sizes (tabela, linhas, colunas)
