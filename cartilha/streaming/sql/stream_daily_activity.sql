-- uses: timed_events, territories
SELECT
    timestamp_evento::DATE AS dia, sigla_uf, count(*) AS eventos,
    avg(rate) AS taxa_media, min(rate) AS taxa_minima, max(rate) AS taxa_maxima
FROM (
    SELECT *, if(taxa_alfabetizacao BETWEEN 0 AND 100, taxa_alfabetizacao, NULL) AS rate
    FROM timed_events
    WHERE id_municipio IS NOT NULL AND timestamp_evento IS NOT NULL
)
LEFT JOIN territories USING (id_municipio)
GROUP BY ALL
