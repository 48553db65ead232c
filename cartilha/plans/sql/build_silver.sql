-- uses: silver_municipality_dim, silver_state_dim, silver_municipality_indicator
-- uses: silver_state_indicator, silver_municipality_targets, silver_state_targets
-- uses: silver_national_targets, silver_pupils, silver_latest_events
-- uses: silver_merge_events
WITH measured (tabela, linhas, filled) AS (
    SELECT 'silver.dim_municipio', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_municipality_dim)
    UNION ALL
    SELECT 'silver.dim_uf', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_state_dim)
    UNION ALL
    SELECT 'silver.indicador_municipio', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_municipality_indicator)
    UNION ALL
    SELECT 'silver.indicador_uf', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_state_indicator)
    UNION ALL
    SELECT 'silver.metas_municipio', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_municipality_targets)
    UNION ALL
    SELECT 'silver.metas_uf', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_state_targets)
    UNION ALL
    SELECT 'silver.metas_brasil', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_national_targets)
    UNION ALL
    SELECT 'silver.alunos', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_pupils)
    UNION ALL
    SELECT 'silver.eventos_indicador', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_latest_events)
    UNION ALL
    SELECT 'silver.indicador_integrado', n, list_value(*COLUMNS(* EXCLUDE n))
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_merge_events)
)
SELECT tabela, linhas, (linhas * len(filled) - list_sum(filled))::BIGINT AS celulas_nulas
FROM measured
