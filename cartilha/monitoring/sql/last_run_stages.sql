-- uses: numbered_last_run
SELECT * EXCLUDE (posicao) FROM numbered_last_run ORDER BY posicao
