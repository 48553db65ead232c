-- uses: stage_latency, numbered_incidents, numbered_last_run
SELECT
    'latencia' AS painel,
    row_number() OVER (ORDER BY duracao_media_s DESC, etapa)::INT AS posicao,
    *
FROM stage_latency
UNION ALL BY NAME SELECT 'incidentes' AS painel, * FROM numbered_incidents
UNION ALL BY NAME SELECT 'ultima_execucao' AS painel, * FROM numbered_last_run
