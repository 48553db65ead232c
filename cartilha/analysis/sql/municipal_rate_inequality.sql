-- uses: municipal_panel
WITH rates AS (
    SELECT
        *, taxa_alfabetizacao AS rate,
        row_number() OVER (PARTITION BY ano, nome_regiao, serie, rede ORDER BY rate) AS place,
        count(*) OVER (PARTITION BY ano, nome_regiao, serie, rede) AS n
    FROM municipal_panel
    WHERE taxa_alfabetizacao BETWEEN 0 AND 100
)
SELECT
    ano, nome_regiao, serie, rede, n AS municipios,
    avg(rate) AS media,
    quantile_cont(rate, 0.1) AS p10,
    quantile_cont(rate, 0.5) AS mediana,
    quantile_cont(rate, 0.9) AS p90,
    if(min(rate) = max(rate), 0, sum((2 * place - n - 1) * rate) / (n * sum(rate))) AS gini
FROM rates
GROUP BY ano, nome_regiao, serie, rede, n
