-- uses: silver_municipality_targets, silver_municipality_indicator
-- uses: silver_state_targets, silver_state_indicator
WITH labels (side, nivel, chave, ano, rede) AS (
    SELECT 'target', 'municipio', id_municipio, ano_meta, rede FROM silver_municipality_targets
    UNION ALL SELECT 'target', 'uf', sigla_uf, ano_meta, rede FROM silver_state_targets
    UNION ALL
    SELECT 'result', 'municipio', id_municipio, ano, rede FROM silver_municipality_indicator
    UNION ALL SELECT 'result', 'uf', sigla_uf, ano, rede FROM silver_state_indicator
), spelled AS (
    SELECT
        *,
        lower(rede) AS network,
        strip_accents(lower(regexp_replace(rede, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')))
            AS loose,
        count(*) AS linhas
    FROM labels
    GROUP BY ALL
), results AS (
    FROM spelled WHERE side = 'result' AND rede IS NOT NULL
), result_names AS (
    SELECT nivel, chave, ano, rede, loose, 'grafia' AS kind FROM results
    UNION ALL
    SELECT nivel, chave, ano, rede, 'rede publica', 'sinonimo' FROM results
    WHERE network = 'rede pública (estado e município)'
)
SELECT
    nivel, chave, ano, rede, linhas, rede_provavel,
    CASE
        WHEN coalesce(loose, '') = '' THEN 'sem_nome'
        WHEN kind IS NOT NULL THEN kind
        WHEN known IS NULL THEN 'nome_desconhecido'
        ELSE 'sem_resultado_publicado'
    END AS motivo
FROM (FROM spelled WHERE side = 'target')
SEMI JOIN results same_year USING (nivel, chave, ano)
ANTI JOIN results same_network USING (nivel, chave, ano, network)
LEFT JOIN (
    SELECT DISTINCT ON (nivel, chave, ano, loose) * RENAME (rede AS rede_provavel)
    FROM result_names
    ORDER BY kind, rede
) USING (nivel, chave, ano, loose)
LEFT JOIN (SELECT DISTINCT nivel, loose, true AS known FROM result_names) USING (nivel, loose)
