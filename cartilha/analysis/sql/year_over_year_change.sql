-- uses: municipal_panel
WITH ranked AS (
    SELECT
        *, rank() OVER (PARTITION BY ano, serie, rede ORDER BY taxa_alfabetizacao DESC) AS posicao
    FROM municipal_panel
), year_before AS (
    SELECT
        ano + 1 AS ano, id_municipio, serie, rede,
        taxa_alfabetizacao AS taxa_anterior, posicao AS posicao_anterior
    FROM ranked
)
SELECT
    ano, id_municipio, serie, rede, taxa_alfabetizacao, taxa_anterior,
    round((taxa_alfabetizacao - taxa_anterior)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS variacao_pontos,
    posicao, posicao_anterior
FROM ranked LEFT JOIN year_before USING (ano, id_municipio, serie, rede)
