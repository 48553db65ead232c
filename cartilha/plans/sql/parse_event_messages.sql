WITH bodies AS (
    SELECT *, CASE WHEN json_type(try_cast(dados AS JSON)) = 'OBJECT' THEN dados END AS body
    FROM mensagens_indicador
), fields AS (
    SELECT *, (body ->> 'ano') AS year_text, (body ->> 'taxa_alfabetizacao') AS rate_text
    FROM bodies
)
SELECT
    id_mensagem,
    (body ->> 'tipo_evento') AS tipo_evento,
    (body ->> 'id_municipio') AS id_municipio,
    CASE
        WHEN regexp_full_match(year_text, '[+-]?\d+') THEN try_cast(year_text AS BIGINT)
    END AS ano,
    CASE
        WHEN regexp_full_match(rate_text, '[-+.\deE]+') AND isfinite(try_cast(rate_text AS DOUBLE))
        THEN try_cast(rate_text AS DOUBLE)
    END AS taxa_alfabetizacao,
    (body ->> 'timestamp_evento') AS timestamp_evento,
    entregue_em AT TIME ZONE 'UTC' AS _consumido_ts,
    body IS NOT NULL AS legivel,
    CASE WHEN body IS NULL THEN dados END AS dados_ilegiveis
FROM fields
