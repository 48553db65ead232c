-- uses: timed_events
WITH readings AS (
    SELECT id_municipio, ano, timestamp_evento AS valido_de, max(taxa_alfabetizacao) AS rate
    FROM timed_events
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND timestamp_evento IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT *
    FROM readings
    WINDOW timeline AS (PARTITION BY id_municipio, ano ORDER BY valido_de)
    QUALIFY row_number() OVER timeline = 1 OR rate IS DISTINCT FROM lag(rate) OVER timeline
)
SELECT
    id_municipio, ano, row_number() OVER timeline AS versao, rate AS taxa_alfabetizacao,
    valido_de, lead(valido_de) OVER timeline AS valido_ate
FROM openings
WINDOW timeline AS (PARTITION BY id_municipio, ano ORDER BY valido_de)
