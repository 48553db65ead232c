-- uses: source_sizes
SELECT
    tabela,
    unnest([DATE '2026-06-29', DATE '2026-06-30']) AS dt,
    linhas AS linhas_arquivo,
    linhas AS linhas_bronze
FROM source_sizes
