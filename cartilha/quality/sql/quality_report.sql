SELECT * EXCLUDE (data_execucao)
FROM log_qualidade
QUALIFY data_execucao >= least(max(data_execucao) OVER (), TIMESTAMPTZ '2026-06-30 23:55:00Z')
ORDER BY status DESC, regra
