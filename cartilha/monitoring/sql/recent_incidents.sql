-- uses: numbered_incidents
SELECT * EXCLUDE (posicao) FROM numbered_incidents ORDER BY posicao
