-- uses: municipal_panel
SELECT
    ano, sigla_uf, serie, rede,
    count(*) AS municipios,
    count(*) FILTER (atingiu_meta) AS atingiram,
    100 * (atingiram / municipios) AS pct_atingiram,
    avg(meta - taxa_alfabetizacao) FILTER (NOT atingiu_meta) AS deficit_medio,
    min(gap_pontos) AS pior_gap
FROM municipal_panel
WHERE meta IS NOT NULL
GROUP BY ano, sigla_uf, serie, rede
