SELECT
    id_mensagem,
    min(entregue_em) AT TIME ZONE 'UTC' AS primeira_entrega,
    max(entregue_em) AT TIME ZONE 'UTC' AS ultima_entrega,
    count(*) AS entregas,
    first(dados ORDER BY entregue_em) AS dados
FROM mensagens_indicador
GROUP BY id_mensagem
