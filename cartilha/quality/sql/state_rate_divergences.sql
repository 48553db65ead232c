-- uses: silver_municipality_indicator, silver_municipality_dim, silver_state_indicator
WITH municipal AS (
    SELECT
        sigla_uf, ano, serie, rede,
        count(*) AS resultados,
        avg(taxa_alfabetizacao) AS media_municipal
    FROM silver_municipality_indicator JOIN silver_municipality_dim USING (id_municipio)
    GROUP BY ALL
)
SELECT municipal.*, taxa_alfabetizacao AS taxa_uf, media_municipal - taxa_uf AS diferenca
FROM municipal JOIN silver_state_indicator USING (sigla_uf, ano, serie, rede)
WHERE abs(diferenca) > 20
