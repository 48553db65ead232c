-- uses: scored_pupils
SELECT
    ano, id_municipio, id_escola,
    count(*) AS alunos_avaliados,
    count(*) FILTER (proficiencia < 743) AS abaixo_do_corte,
    avg(proficiencia) AS proficiencia_media,
    min(town_mean) AS media_municipio,
    count(*) OVER (PARTITION BY ano, id_municipio) AS escolas,
    rank() OVER (PARTITION BY ano, id_municipio ORDER BY avg(proficiencia) DESC) AS posicao
FROM scored_pupils
GROUP BY ano, id_municipio, id_escola
