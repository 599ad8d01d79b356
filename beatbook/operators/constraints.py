"""Table constraints as jobs. Some list the violations, and those named ``require_*`` raise an error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, lit, shiftright, when

from beatbook.errors import ConstraintViolationError
from beatbook.functions.measures import true_condition_names
from beatbook.operators.joins import union_all

_MAX_VIOLATION_EXAMPLES = 5


def find_primary_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key values with their ``row_count``, where the ``problem`` is a ``null_key`` or a ``duplicate``."""
    problem = when(expr(_any_null_sql(key)), "null_key").when(
        col("row_count") > 1, "duplicate"
    )
    counted = rows.groupBy(*key).agg(expr("count(*) AS row_count"))
    return counted.withColumn("problem", problem).filter("problem IS NOT NULL")


def find_incomplete_rows(rows: DataFrame, mandatory: Sequence[str]) -> DataFrame:
    """The rows with a null in any mandatory column."""
    return rows.filter(_any_null_sql(mandatory))


def find_missing_values(
    rows: DataFrame, identity: Sequence[str], mandatory: Sequence[str]
) -> DataFrame:
    """One row per null in a mandatory column: the row's ``identity`` columns and the ``column_name``."""
    missing = true_condition_names({name: isnull(name) for name in mandatory})
    return find_incomplete_rows(rows, mandatory).select(
        *identity, explode(missing).alias("column_name")
    )


def find_length_violations(
    rows: DataFrame, identity: Sequence[str], widths: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """One row per text that is longer than a layer allows. ``widths`` gives each layer's limits by column.

    Returns ``layer``, the ``identity`` columns, ``column_name``, ``max_width`` and ``value_length``. All layers
    are checked in one pass.
    """
    limits = [
        (layer, name, width)
        for layer, columns in widths.items()
        for name, width in columns.items()
    ]
    measured = ", ".join(
        f"'{layer}', '{name}', {width}, length(`{name}`)"
        for layer, name, width in limits
    )
    return (
        rows.filter(
            " OR ".join(f"length(`{name}`) > {width}" for _, name, width in limits)
        )
        .selectExpr(
            *identity,
            f"stack({len(limits)}, {measured}) AS (layer, column_name, max_width, value_length)",
        )
        .filter("value_length > max_width")
        .select("layer", *identity, "column_name", "max_width", "value_length")
    )


def dangling_keys(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct ``foreign_key, value`` pairs that lead to no parent row, nulls among them.

    ``parents`` maps each foreign key column to a one-column table of the values that it may take. The rows are
    read once, and their values are grouped together with the parents', so that no parent is broadcast.
    """
    used = rows.unpivot([], list(parents), "foreign_key", "value")
    known = union_all(
        [
            keys.toDF("value").withColumn("foreign_key", lit(name))
            for name, keys in parents.items()
        ]
    )
    values = union_all([used, known.dropna().withColumn("is_known", lit(True))])
    if dict(values.dtypes)["value"] != "bigint":
        return (
            values.groupBy(*used.columns)
            .agg(expr("count(is_known) AS n"))
            .filter("n = 0")
            .drop("n")
        )
    # Surrogate keys come in runs, so 64 of them share one row, as the bits of a word. Null has a word to itself.
    bit = "shiftleft(1L, int(nvl(value, 0) & 63))"
    words = values.groupBy("foreign_key", expr("shiftright(value, 6) AS word")).agg(
        expr(f"bit_or({bit}) & ~bit_or(if(is_known, {bit}, 0L)) AS lacking")
    )
    places = "explode(filter(sequence(0, 63), n -> bit_get(lacking, n) = 1)) AS place"
    lacking = words.filter("lacking != 0").selectExpr("foreign_key", "word", places)
    return lacking.selectExpr("foreign_key", "shiftleft(word, 6) + place AS value")


def raise_on_violations(table: str, problem: str, violations: DataFrame) -> None:
    """Raise :class:`ConstraintViolation`, with examples, if there are any violations."""
    # A sorted limit looks at all partitions in one stage, where a plain limit would try a few at a time.
    examples = [
        row.asDict()
        for row in violations.orderBy(*violations.columns).take(_MAX_VIOLATION_EXAMPLES)
    ]
    if examples:
        raise ConstraintViolationError(
            f"Refused to publish {table}: {problem}, such as {examples}"
        )


def require_unique(table: str, rows: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`ConstraintViolation` if two rows share a key. Nulls count as equal.

    Where the key ends in an id, ids are first counted as the bits of 64-bit words, so that runs shuffle few rows.
    """
    *others, last = key
    if dict(rows.dtypes).get(last) == "bigint":
        words = rows.groupBy(*others, shiftright(last, 6))
        different = f"coalesce(bit_count(bit_or(shiftleft(1L, int(`{last}` & 63)))), 1)"
        if (
            not words.agg(expr(f"count(*) > {different} AS _repeats"))
            .filter("_repeats")
            .count()
        ):
            return
    raise_on_violations(
        table, "a key is repeated", rows.groupBy(*key).count().filter("count > 1")
    )


def validate_keys_and_not_null(
    table: str, rows: DataFrame, surrogate_key: str | None, mandatory: Sequence[str]
) -> tuple[int, int]:
    """Raise :class:`ConstraintViolation` for a repeated or null surrogate key, or a null in a mandatory column.

    Returns the number of rows and the greatest key. Keys come in long runs, so they are counted in bitmaps, and
    about one bit per row is shuffled.
    """
    key = f"`{surrogate_key}`" if surrogate_key else "0L"
    blocks = rows.groupBy(expr(f"bitmap_bucket_number({key})")).agg(
        expr("count(*) AS total"),
        expr(f"bitmap_count(bitmap_construct_agg(bitmap_bit_position({key}))) AS keys"),
        expr(f"count_if({key} IS NULL OR {_any_null_sql(mandatory)}) AS incomplete"),
        expr(f"max({key}) AS greatest"),
    )
    figures = blocks.selectExpr(
        "sum(total)", "sum(keys)", "sum(incomplete)", "max(greatest)"
    ).first()
    total, keys, incomplete, greatest = (figure or 0 for figure in figures)
    if incomplete:
        required = [*filter(None, [surrogate_key]), *mandatory]
        raise_on_violations(
            table,
            f"{incomplete} rows lack a mandatory value",
            find_incomplete_rows(rows.select(*required), required),
        )
    if surrogate_key and keys != total:
        require_unique(table, rows, [surrogate_key])
    return total, greatest


def _any_null_sql(columns: Sequence[str]) -> str:
    return " OR ".join(f"`{name}` IS NULL" for name in columns) or "false"
