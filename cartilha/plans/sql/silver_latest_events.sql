-- uses: timed_events
SELECT DISTINCT ON (id_municipio, ano)
    id_municipio, ano, taxa_alfabetizacao AS taxa_alfabetizacao_evento, timestamp_evento
FROM timed_events
WHERE id_municipio IS NOT NULL
ORDER BY timestamp_evento DESC NULLS LAST, taxa_alfabetizacao DESC NULLS LAST
