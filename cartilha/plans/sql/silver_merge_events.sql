-- uses: silver_integrated_indicator, silver_latest_events
SELECT integrated.* REPLACE (
    taxa_alfabetizacao_evento AS taxa_evento_recente,
    timestamp_evento AS timestamp_evento_recente
)
FROM silver_integrated_indicator integrated
LEFT JOIN silver_latest_events USING (id_municipio, ano)
