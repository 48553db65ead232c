-- uses: silver_integrated_indicator, silver_state_indicator, silver_state_dim, national_trend
SELECT nivel, chave, nome, sigla_uf, ano, serie, rede, taxa_alfabetizacao
FROM (
    SELECT *, 'municipio' AS nivel, id_municipio AS chave, nome_municipio AS nome
    FROM silver_integrated_indicator
    UNION ALL BY NAME
    SELECT *, 'uf' AS nivel, sigla_uf AS chave, nome_uf AS nome
    FROM silver_state_indicator LEFT JOIN silver_state_dim USING (sigla_uf)
    UNION ALL BY NAME
    SELECT *, 'brasil' AS nivel, 'BR' AS chave, 'Brasil' AS nome
    FROM national_trend
)
