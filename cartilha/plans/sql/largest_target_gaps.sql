-- uses: gold_target_vs_result
SELECT nome, sigla_uf, rede, ano, resultado, meta, gap_pontos
FROM gold_target_vs_result
WHERE nivel = 'municipio' AND resultado IS NOT NULL
GROUP BY ALL
ORDER BY gap_pontos, nome, sigla_uf, rede, ano, resultado, meta
LIMIT 10
