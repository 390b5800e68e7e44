"""Declarative data quality checks, evaluated in a single query.

Each relation is scanned once, regardless of the number of checks. Every row emits at most one value
per check. The values are counted in a single aggregation, and failures are derived from the counts.
Foreign key checks need no join, because the parent relation emits its values to the same check.
Duplicate values are partially aggregated before the shuffle, so skewed keys add no extra cost.

Relations derived from one another row by row share a scan. Their checks on the same expression form
a pool, in which each value is emitted once with a bitmask. The bitmask has one bit position (lane)
per check and marks the checks that the value applies to.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import pass_or_fail, sum_columns
from starmart.functions.text import sql_string
from starmart.operators.frames import union_all

RelationResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A single assertion about a relation. Create checks with this module's factory functions.

    ``value`` is a SQL expression that returns the string to check for a row, or null to skip it.
    A value is a violation if it occurs in at least ``min_rows`` rows, unless ``parent_value`` also
    produces it on the ``parent`` relation. Each violating value counts as one failure, or as one
    failure per row if ``counts_rows`` is set.
    """

    relation: str
    name: str
    subject: str
    value: str
    min_rows: int = 1
    counts_rows: bool = False
    parent: str | None = None
    parent_value: str | None = None


class Derivation(NamedTuple):
    """A one-to-one transformation of the ``source`` rows matching ``keeps`` into ``relation``.

    ``derive(df, *passthrough_cols)`` must return at least the relation's columns and the
    passthrough columns.
    """

    relation: str
    source: str
    keeps: Column
    derive: Callable[..., DataFrame]


class _CheckInput(NamedTuple):
    pool: int
    lane: int
    from_parent: bool
    value: str


def not_null(relation: str, *subjects: str) -> list[Check]:
    """Check that each column or SQL expression is non-null. Each null row is a failure."""
    return [
        Check(
            relation,
            "not_null",
            subject,
            _flag_sql(f"({subject}) IS NULL"),
            counts_rows=True,
        )
        for subject in subjects
    ]


def unique(relation: str, *subjects: str) -> list[Check]:
    """Check that each column or SQL expression is unique. Each duplicated non-null value fails."""
    return [
        Check(relation, "unique", subject, _cast_to_string(subject), min_rows=2)
        for subject in subjects
    ]


def unique_combination(relation: str, *columns: str) -> list[Check]:
    """Check that a composite key is unique. Each duplicated key fails; nulls compare equal."""
    composite_key = f"to_json(array({', '.join(map(_cast_to_string, columns))}))"
    return [
        Check(
            relation, "unique_combination", ",".join(columns), composite_key, min_rows=2
        )
    ]


def accepted_values(
    relation: str, subject: str, accepted: Iterable[str]
) -> list[Check]:
    """Check that non-null values are in ``accepted``. Each distinct invalid value is a failure."""
    value = _cast_to_string(subject)
    invalid_value = (
        f"if({value} NOT IN ({', '.join(map(sql_string, accepted))}), {value}, NULL)"
    )
    return [Check(relation, "accepted_values", subject, invalid_value)]


def relationships(
    relation: str, subject: str, parent: str, parent_col: str
) -> list[Check]:
    """Check a foreign key. Each row whose non-null value is not in the parent column fails."""
    parent_args = {"parent": parent, "parent_value": _cast_to_string(parent_col)}
    return [
        Check(
            relation,
            "relationships",
            subject,
            _cast_to_string(subject),
            counts_rows=True,
            **parent_args,
        )
    ]


def holds(relation: str, condition: str) -> list[Check]:
    """Check a SQL condition. Each row where it is false or null is a failure."""
    value = _flag_sql(f"({condition}) IS NOT TRUE")
    return [Check(relation, "holds", condition, value, counts_rows=True)]


def run_checks(
    resolve: RelationResolver, checks: Sequence[Check], chain: Sequence[Derivation] = ()
) -> DataFrame:
    """Return one result row per check: ``relation, check_name, subject, failures, status``.

    ``resolve`` maps a relation name to its DataFrame. Each step in ``chain`` must use the previous
    step's relation as its source.
    """
    violations = _find_violations(resolve, checks, chain)
    weight = f"if({_select_by_check_id(check.counts_rows for check in checks)}, row_count, 1)"
    check_ids = violations.sparkSession.range(len(checks), numPartitions=1)
    failures = violations.selectExpr("check_id", f"{weight} AS failures").union(
        check_ids.selectExpr("CAST(id AS INT)", "0L")
    )
    report = _with_check_metadata(
        failures.groupBy("check_id").agg(*sum_columns("failures")), checks
    )
    return report.withColumn("status", pass_or_fail(F.col("failures") == 0))


def find_failing_values(
    resolve: RelationResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return the failing values as ``relation, check_name, subject, value, row_count``."""
    return _with_check_metadata(_find_violations(resolve, checks, ()), checks)


def _find_violations(
    resolve: RelationResolver, checks: Sequence[Check], chain: Sequence[Derivation]
) -> DataFrame:
    if not checks:
        raise ValueError("there are no checks to run")
    checked_relations = {check.relation for check in checks}
    chain = list(dropwhile(lambda step: step.source not in checked_relations, chain))
    chained = {name for step in chain for name in (step.source, step.relation)}

    pools = defaultdict(list)
    inputs = defaultdict(list)
    for check_id, check in enumerate(checks):
        pool = pools[
            check.value if check.relation in chained and not check.parent else check_id
        ]
        pool.append(check_id)
        inputs[check.relation].append(
            _CheckInput(pool[0], len(pool) - 1, False, check.value)
        )
        if check.parent:
            inputs[check.parent].append(
                _CheckInput(check_id, 0, True, check.parent_value)
            )
    scans = [
        _explode_check_inputs(resolve(name), items)
        for name, items in inputs.items()
        if name not in chained
    ]
    if chain:
        scans.append(
            _explode_check_inputs(
                *_apply_derivations(resolve(chain[0].source), chain, inputs)
            )
        )

    num_lanes = max(map(len, pools.values()))
    lane_counts = (f"count_if(lanes & {1 << lane} > 0)" for lane in range(num_lanes))
    # Pad all pools to the same size. Unused lanes have a zero count, so they produce no violations.
    pools_by_id = {pool[0]: pool for pool in pools.values()}
    padded = (
        _array_sql((pools_by_id.get(i, [i]) * num_lanes)[:num_lanes])
        for i in range(len(checks))
    )
    return (
        union_all(scans)
        .groupBy("check_id", "value")
        .agg(
            F.expr(f"{_array_sql(lane_counts)} AS counts"),
            F.expr("max(from_parent) AS in_parent"),
        )
        .filter("NOT in_parent")
        .selectExpr(
            "check_id", "value", "posexplode_outer(counts) AS (lane, row_count)"
        )
        .selectExpr(
            f"{_select_by_check_id(padded)}[lane] AS check_id", "value", "row_count"
        )
        .filter(
            f"row_count >= {_select_by_check_id(check.min_rows for check in checks)}"
        )
    )


def _apply_derivations(
    df: DataFrame, chain: Sequence[Derivation], inputs: dict[str, list[_CheckInput]]
) -> tuple[DataFrame, list[_CheckInput]]:
    """Apply the chain to every row, passing each relation's check values through as columns."""
    df, passthrough = df.withColumn("is_kept", F.lit(True)), []
    for step in (None, *chain):
        if step is not None:
            df = df.withColumn("is_kept", F.col("is_kept") & step.keeps)
            df = step.derive(df, "is_kept", *(item.value for item in passthrough))
        step_inputs = inputs.get(step.relation if step else chain[0].source, [])
        aliased = {
            f"offer_{i}": item for i, item in enumerate(step_inputs, len(passthrough))
        }
        values = (
            f"if(is_kept, {item.value}, NULL) AS {name}"
            for name, item in aliased.items()
        )
        df = df.selectExpr("*", *values)
        passthrough += [item._replace(value=name) for name, item in aliased.items()]
    return df, passthrough


def _explode_check_inputs(df: DataFrame, inputs: list[_CheckInput]) -> DataFrame:
    values, bitmask = [], "1"
    for slot, item in enumerate(inputs):
        peers = [
            p
            for p in inputs
            if (p.pool, p.from_parent) == (item.pool, item.from_parent)
        ]
        matches = [f"{item.value} <=> {peer.value}" for peer in peers]
        values.append(
            f"if({' OR '.join(['false', *matches[: item.lane]])}, NULL, {item.value})"
        )
        if len(peers) > 1:
            bits = (
                f"if({condition}, {1 << lane}, 0)"
                for lane, condition in enumerate(matches)
            )
            bitmask = f"if(slot = {slot}, {' + '.join(bits)}, {bitmask})"
    return (
        df.selectExpr("*", f"posexplode({_array_sql(values)}) AS (slot, offered)")
        .filter("offered IS NOT NULL")
        .selectExpr(
            f"{_array_sql(item.pool for item in inputs)}[slot] AS check_id",
            f"{_array_sql(item.from_parent for item in inputs)}[slot] AS from_parent",
            f"{bitmask} AS lanes",
            "offered AS value",
        )
    )


def _with_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    fields_by_column = {
        "relation": "relation",
        "check_name": "name",
        "subject": "subject",
    }
    lookups = (
        f"{_select_by_check_id(sql_string(getattr(check, field)) for check in checks)} AS {column}"
        for column, field in fields_by_column.items()
    )
    return df.selectExpr(*lookups, "*").drop("check_id")


def _select_by_check_id(literals: Iterable) -> str:
    return f"{_array_sql(literals)}[check_id]"


def _array_sql(expressions: Iterable) -> str:
    return f"array({', '.join(map(str, expressions))})"


def _cast_to_string(expression: str) -> str:
    return f"CAST({expression} AS STRING)"


def _flag_sql(condition: str) -> str:
    return f"if({condition}, '', NULL)"
