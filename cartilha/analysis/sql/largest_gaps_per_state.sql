-- uses: municipal_panel
SELECT
    ano, sigla_uf,
    row_number() OVER (
        PARTITION BY ano, sigla_uf ORDER BY gap_pontos, id_municipio, serie, rede
    )::INT AS posicao,
    id_municipio, nome_municipio, serie, rede, taxa_alfabetizacao, meta, gap_pontos
FROM municipal_panel
WHERE sigla_uf IS NOT NULL AND gap_pontos < 0
QUALIFY posicao <= 10
