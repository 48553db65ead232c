-- uses: gold_current_indicator, gold_target_vs_result, gold_time_series
-- uses: gold_proficiency_summary
WITH measured (tabela, linhas, linhas_distintas, filled) AS (
    SELECT 'gold.indicador_por_municipio', n, d, list_value(*COLUMNS(* EXCLUDE (n, d)))
    FROM (SELECT count(*) n, count(DISTINCT t) d, count(COLUMNS(*)) FROM gold_current_indicator t)
    UNION ALL
    SELECT 'gold.meta_vs_resultado', n, d, list_value(*COLUMNS(* EXCLUDE (n, d)))
    FROM (SELECT count(*) n, count(DISTINCT t) d, count(COLUMNS(*)) FROM gold_target_vs_result t)
    UNION ALL
    SELECT 'gold.evolucao_temporal', n, d, list_value(*COLUMNS(* EXCLUDE (n, d)))
    FROM (SELECT count(*) n, count(DISTINCT t) d, count(COLUMNS(*)) FROM gold_time_series t)
    UNION ALL
    SELECT 'gold.proficiencia_municipio', n, d, list_value(*COLUMNS(* EXCLUDE (n, d)))
    FROM (SELECT count(*) n, count(DISTINCT t) d, count(COLUMNS(*)) FROM gold_proficiency_summary t)
)
SELECT * EXCLUDE (filled), (linhas * len(filled) - list_sum(filled))::BIGINT AS celulas_nulas
FROM measured
