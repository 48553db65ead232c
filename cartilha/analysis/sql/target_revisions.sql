-- uses: silver_municipality_targets
WITH vintages AS (
    SELECT id_municipio, lower(rede) AS rede, ano_meta, ano_base, max(meta_taxa) AS meta
    FROM silver_municipality_targets
    WHERE ano_base IS NOT NULL AND rede IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT
        id_municipio, rede, ano_meta, later.ano_base,
        max(earlier.ano_base) AS ano_base_anterior,
        later.meta,
        arg_max(earlier.meta, earlier.ano_base) AS meta_anterior
    FROM vintages later JOIN vintages earlier USING (id_municipio, rede, ano_meta)
    WHERE earlier.ano_base < later.ano_base
    GROUP BY ALL
)
SELECT *, round((meta - meta_anterior)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS revisao_pontos
FROM paired
WHERE meta <> meta_anterior
