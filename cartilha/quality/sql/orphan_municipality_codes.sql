-- uses: parse_event_messages
WITH known AS (SELECT id_municipio FROM diretorio_municipio WHERE id_municipio IS NOT NULL),
codes AS (
    SELECT
        tabela, id_municipio, count(*) AS linhas, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
    FROM (
        SELECT 'alunos' AS tabela, id_municipio, ano FROM alunos
        UNION ALL SELECT 'indicador_municipio', id_municipio, ano FROM indicador_municipio
        UNION ALL SELECT 'meta_municipio', id_municipio, ano FROM meta_municipio
        UNION ALL SELECT 'eventos_indicador', id_municipio, ano FROM parse_event_messages
    )
    WHERE id_municipio IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    regexp_replace(id_municipio, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        IN (FROM known) AS corrigivel
FROM codes ANTI JOIN known USING (id_municipio)
