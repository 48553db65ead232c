WITH published AS (
    SELECT ano, id_municipio, serie, rede, list_value(*COLUMNS('^proporcao_aluno_nivel')) AS shares
    FROM indicador_municipio
    WHERE COLUMNS('^(ano|id_municipio|serie|rede|proporcao_aluno_nivel_.)$') IS NOT NULL
), kept AS (
    SELECT ano, id_municipio, serie, rede, max(shares) AS shares FROM published GROUP BY ALL
), levels AS (
    SELECT
        ano, id_municipio, serie, rede,
        nivel::INTEGER AS nivel,
        shares[nivel + 1] AS proporcao,
        list_sum(shares[1:nivel + 1]) AS acumulada
    FROM kept, range(9) numbers (nivel)
)
SELECT *, round(acumulada - acumulada_anterior, 6) AS variacao_pontos
FROM levels
LEFT JOIN (
    SELECT ano + 1 AS ano, id_municipio, serie, rede, nivel, acumulada AS acumulada_anterior
    FROM levels
) USING (ano, id_municipio, serie, rede, nivel)
