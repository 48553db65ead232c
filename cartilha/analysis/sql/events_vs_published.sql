-- uses: silver_latest_events, silver_municipality_indicator
WITH ranges AS (
    SELECT
        id_municipio, ano, taxa_alfabetizacao_evento, timestamp_evento,
        min(taxa_alfabetizacao) AS menor_publicada, max(taxa_alfabetizacao) AS maior_publicada
    FROM silver_latest_events JOIN silver_municipality_indicator USING (id_municipio, ano)
    WHERE taxa_alfabetizacao_evento IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(CASE
    WHEN taxa_alfabetizacao_evento < menor_publicada
    THEN taxa_alfabetizacao_evento - menor_publicada
    WHEN taxa_alfabetizacao_evento > maior_publicada
    THEN taxa_alfabetizacao_evento - maior_publicada
    ELSE 0
END::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS desvio_pontos
FROM ranges
