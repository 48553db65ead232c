-- uses: source_sizes
SELECT *, least(linhas, 50) AS linhas_amostra FROM source_sizes
