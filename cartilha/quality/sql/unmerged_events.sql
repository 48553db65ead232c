-- uses: silver_latest_events, silver_municipality_indicator, silver_municipality_dim
SELECT *, CASE
    WHEN ano IS NULL THEN 'sem_ano'
    WHEN id_municipio IN (SELECT id_municipio FROM silver_municipality_dim)
    THEN 'sem_resultado_publicado'
    ELSE 'municipio_desconhecido'
END AS motivo
FROM silver_latest_events ANTI JOIN silver_municipality_indicator USING (id_municipio, ano)
