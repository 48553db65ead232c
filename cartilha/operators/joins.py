"""Joins to dictionaries, dimensions and targets.

All are equi-joins. A side is broadcast only after a size check, either by Spark against its
broadcast threshold or here against an explicit limit. Otherwise, Spark shuffles both sides and
adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.text import as_text
from cartilha.session import materialize
from cartilha.sources import files

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 2**20
MAX_DICTIONARY_BYTES = 4 * 2**20

_SALTS = 32
_SIEVE_WORDS = 2**19


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count upper bound is within the limit."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a table aggregated by its join key so AQE can apply skew join optimisation.

    AQE splits a skewed join only if both sides come directly from the join's own shuffle. Without
    the rebalance, Spark would reuse the aggregation's partitioning instead.
    """
    return lookup.hint("rebalance")


def fits_broadcast(stored: DataFrame) -> bool:
    """Check a materialized table against the broadcast row and byte limits, sizing rows as text."""
    row_text = F.struct("*").cast("string")
    row_count, size_bytes = stored.agg(
        F.count("*"), F.sum(F.octet_length(row_text))
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table before a join, and broadcast it if it is small enough.

    Otherwise, Spark would only learn its size after starting to shuffle the other side.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if fits_broadcast(materialized)
        else prepare_for_skew_join(materialized)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Inner- or left-join a large DataFrame with skewed join keys to a narrow lookup table.

    The lookup is broadcast if it fits. Otherwise the join is salted: the lookup is replicated for
    each salt value, and each key's rows are distributed across the salts.
    """
    materialized = materialize(lookup)
    if fits_broadcast(materialized):
        return df.join(F.broadcast(materialized), list(on), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(_SALTS)))
    replicated_lookup = materialized.withColumn(
        "_salt", F.explode(F.lit(list(range(_SALTS))))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _is_small_on_disk(dictionary: DataFrame) -> bool:
    return 0 < files.input_bytes(dictionary) <= MAX_DICTIONARY_BYTES


def decode(
    df: DataFrame, dictionary: DataFrame, scope: str, columns: Sequence[str]
) -> DataFrame:
    """Replace codes with their labels from the dictionary entries for ``scope``.

    Codes without a label are preserved. A code with several entries produces one row per entry.
    """
    # Rows are heavily skewed to one code, so broadcast regardless of the session's threshold.
    if _is_small_on_disk(dictionary):
        dictionary = F.broadcast(dictionary)
    entries = dictionary.filter(F.col("id_tabela") == scope).select(
        "nome_coluna", as_text("chave").alias("_code"), F.col("valor").alias("_label")
    )
    decoded = df.withColumns({column: as_text(column) for column in columns})
    for column in columns:
        labels = entries.filter(F.col("nome_coluna") == column).drop("nome_coluna")
        decoded = decoded.join(labels.toDF(column, f"_label_{column}"), column, "left")
    label_cols = {column: F.coalesce(f"_label_{column}", column) for column in columns}
    return decoded.withColumns(label_cols).select(*df.columns)


def enrich(
    df: DataFrame, dimension: DataFrame, on: str, columns: Sequence[str]
) -> DataFrame:
    """Left-join ``columns`` from a dimension table. Unmatched rows get nulls."""
    return df.join(dimension.select(on, *columns), on, "left")


def attach_targets(
    results: DataFrame,
    targets: DataFrame,
    territory_col: str,
    how: str,
    network_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join targets on territory, year and network, adding ``ano_base`` and ``meta_taxa``.

    Network matching is case-insensitive. ``network_aliases`` maps network names in the results to
    the names used in the targets.
    """
    network_name = network_key = F.lower("rede")
    for result_name, target_name in (network_aliases or {}).items():
        network_key = F.when(
            network_name == result_name.lower(), target_name.lower()
        ).otherwise(network_key)
    yearly_targets = targets.select(
        territory_col,
        F.col("ano_meta").alias("ano"),
        network_name.alias("_rede"),
        "ano_base",
        "meta_taxa",
    )
    joined = results.withColumn("_rede", network_key).join(
        yearly_targets, [territory_col, "ano", "_rede"], how
    )
    return joined.select(*results.columns, "ano_base", "meta_taxa")


def find_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return the child rows whose key has no match in the parent table."""
    return child.join(parent.select(on), on, "left_anti")


def merge_update(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
    only_if_greater: bool = False,
) -> DataFrame:
    """Apply an update-only merge, setting target columns from the source row with the same key.

    ``assignments`` maps target columns to source columns, and source keys must be unique. Source
    nulls overwrite target values. No rows are inserted or deleted. With ``only_if_greater``, a row
    is updated only if its new values exceed the old ones, compared lexicographically in assignment
    order, so stale or replayed updates are no-ops.
    """
    new_values = F.struct(
        *[
            F.col(source_col).alias(target_col)
            for target_col, source_col in assignments.items()
        ]
    )
    joined = target.join(
        source.select(*on, new_values.alias("_update")), list(on), "left"
    )
    should_update: Column = F.isnotnull("_update")
    if only_if_greater:
        should_update &= F.col("_update") > F.struct(*assignments)
    updated_cols = {
        column: F.when(should_update, F.col("_update")[column]).otherwise(F.col(column))
        for column in assignments
    }
    return joined.withColumns(updated_cols).select(*target.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys_df`` and non-matches.

    The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, even for
    keys containing nulls, and the false positive rate is about 2% with three million keys.
    """
    word_index = F.pmod(F.xxhash64(*on), F.lit(_SIEVE_WORDS))
    one = F.lit(1).cast("bigint")
    bit_a, bit_b, bit_c = (
        F.call_function("shiftleft", one, F.hash(F.lit(seed), *on)) for seed in range(3)
    )
    bitmask = bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
