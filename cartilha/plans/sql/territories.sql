-- uses: silver_municipality_dim
SELECT id_municipio, min(sigla_uf) AS sigla_uf, min(nome_regiao) AS nome_regiao
FROM silver_municipality_dim
GROUP BY id_municipio
