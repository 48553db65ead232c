-- Dictionary entries keyed by [scope, column, code]; an entry without a code matches nothing.
SELECT CASE WHEN chave IS NOT NULL THEN [id_tabela, nome_coluna, chave] END AS code, valor AS label
FROM dicionario
