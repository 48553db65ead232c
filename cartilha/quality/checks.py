"""Six types of data quality check, and evaluation of the rules built from them."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import OK
from cartilha.operators.counts import duplicate_keys, total
from cartilha.operators.joins import find_orphans
from cartilha.operators.reshape import union_by_name
from cartilha.plans.catalog import TableProvider


def _identity(table: DataFrame) -> DataFrame:
    return table


@dataclass(frozen=True)
class Check:
    """A count over rows derived from the input tables, and its inclusive passing range."""

    inputs: tuple[str, ...]
    rows: Callable[..., DataFrame] = _identity
    count: Callable[[], Column] = partial(F.count, "*")
    passing: tuple[int, int] = (0, 0)


@dataclass(frozen=True)
class Rule:
    """A check with the metadata and severity used to log its result."""

    number: int
    kind: str
    subject: str
    severity: str
    description: str
    check: Check


def check_unique(table: str, keys: Sequence[str]) -> Check:
    """Build a check that counts duplicate keys."""
    return Check((table,), rows=partial(duplicate_keys, keys=keys))


def check_not_null(table: str, columns: Sequence[str]) -> Check:
    """Build a check that counts rows with a null in any of ``columns``."""
    return Check(
        (table,), count=lambda: F.count_if(reduce(or_, map(F.isnull, columns)))
    )


def check_reference(child: str, parent: str, key: str) -> Check:
    """Build a check that counts orphaned child rows. Each distinct key is looked up once."""

    def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        return find_orphans(child_df.groupBy(key).count(), parent_df, key)

    return Check((child, parent), rows=find_orphan_keys, count=partial(total, "count"))


def check_range(table: str, column: str, low: float, high: float) -> Check:
    """Build a check that counts values outside an inclusive range. Nulls pass."""
    return Check((table,), count=lambda: F.count_if(~F.col(column).between(low, high)))


def check_cardinality(table: str, column: str, low: int, high: int) -> Check:
    """Counts a column's distinct values exactly, and passes when the count is within a range."""
    return Check((table,), count=lambda: F.count_distinct(column), passing=(low, high))


def check_reconciles(
    results: str, municipalities: str, state_results: str, tolerance: float
) -> Check:
    """Build a check that counts state rates more than ``tolerance`` from their municipal mean."""
    find_divergences = partial(diverging_state_rates, tolerance=tolerance)
    return Check((results, municipalities, state_results), rows=find_divergences)


def diverging_state_rates(
    results: DataFrame,
    municipalities: DataFrame,
    state_results: DataFrame,
    tolerance: float,
) -> DataFrame:
    """Return state results more than ``tolerance`` points from their unweighted municipal mean."""
    keys = ["sigla_uf", "ano", "serie", "rede"]
    municipal_means = (
        results.join(municipalities, "id_municipio")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("resultados"),
            F.avg("taxa_alfabetizacao").alias("media_municipal"),
        )
    )
    state_rates = state_results.select(
        *keys, F.col("taxa_alfabetizacao").alias("taxa_uf")
    )
    return (
        municipal_means.join(state_rates, keys)
        .withColumn("diferenca", F.col("media_municipal") - F.col("taxa_uf"))
        .filter(F.abs("diferenca") > tolerance)
    )


def evaluate_rules(tables: TableProvider, rules: Iterable[Rule]) -> DataFrame:
    """Return one result per rule, even on empty tables. Rules over the same rows share one scan."""
    rules_by_source = defaultdict(list)
    for rule in rules:
        rules_by_source[rule.check.rows, rule.check.inputs].append(rule)
    return union_by_name(
        _aggregate_check_results(transform(*map(tables.read, inputs)), rule_group)
        for (transform, inputs), rule_group in rules_by_source.items()
    )


def _aggregate_check_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    result_structs = []
    for rule in rules:
        count = rule.check.count()
        status = F.when(count.between(*rule.check.passing), OK).otherwise(rule.severity)
        result_structs.append(
            F.struct(
                F.lit(rule.number).alias("numero"),
                F.lit(rule.kind).alias("regra"),
                F.lit(rule.subject).alias("tabela"),
                status.alias("status"),
                count.alias("registros_afetados"),
                F.lit(rule.description).alias("detalhe"),
            )
        )
    return df.agg(F.array(*result_structs).alias("verdicts")).select(
        F.inline("verdicts")
    )
