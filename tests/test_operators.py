from pyspark.sql import functions as F

from cartilha.operators.counts import find_changed_keys, duplicate_keys, summarise_table
from cartilha.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    decode,
    join_null_safe,
    merge_update,
    find_orphans,
)
from cartilha.operators.reshape import union_with_tag, unpivot_years, with_gap
from cartilha.operators.rows import (
    ascending,
    filter_to_max,
    first_per_key,
    latest_per_key,
    top_k,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    create_input_df,
    collect_rows,
    settings,
    table,
)


def test_decode_preserves_unknown_codes_and_fans_out_on_duplicate_entries(spark):
    entries = [
        ("a", "1", "One"),
        ("a", "2", "Two"),
        ("a", "2", "Two"),
        ("a", "3", None),
    ]
    entries += [("a", None, "Nothing"), ("b", "4", "Elsewhere")]
    dictionary_df = create_input_df(
        spark,
        "dicionario",
        *[
            {
                "id_tabela": table_id,
                "nome_coluna": "rede",
                "chave": code,
                "valor": label,
            }
            for table_id, code, label in entries
        ],
    )
    coded_df = table(spark, "n int, rede int", *[(n, n) for n in (1, 2, 3, 4, None)])
    assert_rows_equal(
        decode(coded_df, dictionary_df, "a", ["rede"]),
        [(1, "One"), (2, "Two"), (2, "Two"), (3, "3"), (4, "4"), (None, None)],
    )


def test_unpivot_drops_null_values(spark):
    df = table(
        spark, "id int, m_2024 double, m_2025 double", (1, 5.0, None), (2, None, None)
    )
    assert_rows_equal(
        unpivot_years(df, ["id"], ["m_2024", "m_2025"], "y", "v"), [(1, 2024, 5.0)]
    )


def test_with_gap_flags_missed_target_even_when_gap_rounds_to_zero(spark):
    rows = [(59.999, 60.0), (60.0, 60.0), (0.0, 0.125), (None, 1.0)]
    df = table(spark, "a double, t double", *rows)
    assert collect_rows(with_gap(df, "a", "t"), "gap_pontos", "atingiu_meta") == [
        (0.0, False),
        (0.0, True),
        (-0.13, False),
        (None, None),
    ]


def test_union_fills_missing_columns_with_null_and_preserves_duplicates(spark):
    dfs_by_tag = {
        "x": table(spark, "a int", (1,), (1,)),
        "y": table(spark, "b int, a int", (2, 3)),
    }
    assert_rows_equal(
        union_with_tag(dfs_by_tag), [("x", 1, None), ("x", 1, None), ("y", 3, 2)]
    )


def test_merge_updates_only_matched_rows_and_overwrites_with_null(spark):
    target = table(
        spark, "k int, v int", (1, 10), (1, 11), (2, 20), (3, 30), (None, 40)
    )
    source = table(spark, "k int, new int", (1, 5), (2, None), (9, 9), (None, 0))
    assert_rows_equal(
        merge_update(target, source, ["k"], {"v": "new"}),
        [(1, 5), (1, 5), (2, None), (3, 30), (None, 40)],
    )


def test_conditional_merge_skips_stale_updates(spark):
    schema = "k int, time int, v int"
    target = table(spark, schema, (1, 5, 50), (2, 5, 50), (3, 5, 50), (4, None, None))
    source = table(spark, schema, (1, 4, 99), (2, 6, None), (3, 5, 51), (4, None, 1))
    merged = merge_update(
        target, source, ["k"], {"time": "time", "v": "v"}, only_if_greater=True
    )
    assert_rows_equal(merged, [(1, 5, 50), (2, 6, None), (3, 5, 51), (4, None, 1)])


def test_find_orphans_preserves_duplicates(spark):
    child_df = table(spark, "k string", ("a",), ("a ",), ("a ",), (None,))
    parent_df = table(spark, "k string", ("a",), ("a",), (None,))
    assert_rows_equal(
        find_orphans(child_df, parent_df, "k"), [("a ",), ("a ",), (None,)]
    )


def test_null_safe_join_matches_null_keys(spark):
    left, right = (
        table(spark, f"k int, {name} int", (None, 1), (0, 2)) for name in "ab"
    )
    assert_rows_equal(
        join_null_safe(left, right, ["k"], "inner"), [(None, 1, 1), (0, 2, 2)]
    )


def test_broadcasts_only_within_row_threshold(spark):
    left, right = spark.range(10), spark.range(5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for row_count, expected in (
            (MAX_BROADCAST_ROWS, True),
            (MAX_BROADCAST_ROWS + 1, False),
        ):
            joined = left.join(broadcast_if_small(right, row_count), "id")
            assert ("Broadcast" in get_physical_plan(joined)) is expected


def test_latest_per_key_orders_nulls_last(spark):
    rows = [
        (1, 2, None),
        (1, 1, 9),
        (2, None, 3),
        (2, None, 4),
        (None, 1, 1),
        (None, None, 8),
    ]
    latest_df = latest_per_key(
        table(spark, "k int, time int, v int", *rows), ["k"], ["time", "v"]
    )
    assert_rows_equal(latest_df, [(1, 2, None), (2, None, 4), (None, 1, 1)])


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 2).alias("k"), "id")
    first_df = first_per_key(df, ["k"], [F.desc("id")])
    pre_shuffle_plan = get_physical_plan(first_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert_rows_equal(first_df, [(0, 98), (1, 99)])


def test_top_k_and_filter_to_max(spark):
    df = table(spark, "v int", (None,), (3,), (1,), (1,), (3,))
    assert collect_rows(top_k(df, ascending("v"), 2)) == [(1,), (1,)]
    assert collect_rows(top_k(df, ascending("v"), 2, distinct=True)) == [(1,), (3,)]
    assert collect_rows(filter_to_max(df, "v")) == [(3,), (3,)]


def test_duplicates_and_summaries_treat_nulls_as_equal(spark):
    df = table(spark, "k int, v int", (None, None), (None, None), (None, 1), (2, 2))
    assert_rows_equal(duplicate_keys(df, ["k"]), [(None, 3)])
    assert_rows_equal(summarise_table(df), [(4, 5)])
    assert_rows_equal(summarise_table(df, count_distinct_rows=True), [(4, 3, 5)])


def test_find_changed_keys_compares_rows_as_multisets(spark):
    schema = "k string, a int, b int"
    unchanged = [("same", 1, None), ("same", 1, None), ("same", 2, 2)]
    before = [
        ("gone", 1, 1),
        ("copies", 1, 1),
        ("copies", 1, 1),
        ("copies", 2, 2),
        (None, 1, None),
    ]
    after = [
        ("new", 1, 1),
        ("copies", 1, 1),
        ("copies", 2, 2),
        ("copies", 2, 2),
        (None, None, 1),
    ]
    old_df = table(spark, schema, *unchanged, *before)
    new_df = table(spark, schema, *after, *unchanged)
    assert_rows_equal(
        find_changed_keys(old_df, new_df, ["k"]),
        [
            ("gone", "removido", 1, 0),
            ("new", "incluido", 0, 1),
            ("copies", "alterado", 3, 3),
            (None, "alterado", 1, 1),
        ],
    )
