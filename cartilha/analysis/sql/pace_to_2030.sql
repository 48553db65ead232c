-- uses: municipal_panel, targets_in_force
WITH series AS (
    SELECT
        id_municipio, serie, rede, lower(rede) AS network,
        count(*) AS anos,
        max(ano) AS ultimo_ano,
        arg_max(taxa_alfabetizacao, ano) AS ultima_taxa,
        if(count(*) > 1, regr_slope(taxa_alfabetizacao, ano - 2030), NULL) AS slope
    FROM municipal_panel
    WHERE ano < 2030 AND taxa_alfabetizacao BETWEEN 0 AND 100
    GROUP BY id_municipio, serie, rede
), aimed AS (
    SELECT
        *,
        (meta - ultima_taxa) / (2030 - ultimo_ano) AS needed,
        ultima_taxa + slope * (2030 - ultimo_ano) AS unlimited,
        CASE WHEN unlimited < 0 THEN 0 WHEN unlimited > 100 THEN 100 ELSE unlimited END AS projected
    FROM series JOIN targets_in_force USING (id_municipio, network)
    WHERE ano_meta = 2030
)
SELECT
    id_municipio, serie, rede, anos, ultimo_ano, ultima_taxa, meta AS meta_2030,
    round(slope::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ritmo_observado,
    round(needed::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS ritmo_necessario,
    round(projected::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS projecao_2030,
    projecao_2030 >= meta AS no_ritmo
FROM aimed
