-- uses: timed_events
SELECT
    id_mensagem, id_municipio, ano, taxa_alfabetizacao, timestamp_evento,
    motivo IS NULL AS aceito, motivo
FROM (
    SELECT *, CASE
        WHEN NOT legivel THEN 'ilegivel'
        WHEN id_municipio IS NULL OR ano IS NULL THEN 'valores_ausentes'
        WHEN taxa_alfabetizacao IS NULL OR timestamp_evento IS NULL THEN 'valores_ausentes'
        WHEN NOT EXISTS (FROM diretorio_municipio known WHERE known.id_municipio = e.id_municipio)
        THEN 'chave_relacionamento'
        WHEN taxa_alfabetizacao NOT BETWEEN 0 AND 100 THEN 'consistencia'
    END AS motivo
    FROM timed_events e
)
