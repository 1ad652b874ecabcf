"""Row quality rules for raw order extract rows.

Raw rows carry one untrimmed string cell per required column plus the cells
beyond the file header (``extra_cells``).  Validation is a single projection
of built-in expressions; duplicate detection is one partially aggregated
count per (extract, order id) joined back to the rows.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_iso_date
from shelfwise.functions.numbers import digit_translation, parse_integer, parse_money
from shelfwise.functions.text import cell_text, is_untrimmed, strip_cell, trim_characters
from shelfwise.schema import FACT_COLUMNS, INTEGER_COLUMNS, KEY_TEXT_COLUMNS, MONEY_COLUMNS, REQUIRED_COLUMNS

DUPLICATE_CODE = "duplicate_order_id"


def _code(condition: Column, code: str) -> Column:
    return F.when(condition, F.lit(code))


def _number_code(field: str, well_formed: Column, negative: Column, value: Column) -> Column:
    return F.when(negative, F.lit(f"negative_{field}")).when(
        ~well_formed | value.isNull(), F.lit(f"invalid_{field}")
    )


def parse_rows(rows: DataFrame, keep: tuple[str, ...] = ("extract_id", "row_no")) -> DataFrame:
    """Trim and parse every cell and list the failed rules, in the fixed order.

    Returns the ``keep`` columns, the trimmed text keys, the parsed date,
    integer and money values (null where invalid), ``extra_cells`` and
    ``reasons``: an array of codes without the in-file duplicate rule, which
    needs the whole file.

    The work is staged in three projections (trim, parse, judge) so every
    cell is trimmed and parsed once and each generated method stays small.
    """
    trimmed_cols, parsed_cols, reasons = _parsing_stages(rows.sparkSession.sparkContext)
    parsed = rows.select(*keep, *trimmed_cols, "extra_cells").select(*keep, *parsed_cols, "extra_cells")
    values = KEY_TEXT_COLUMNS + ["order_date"] + INTEGER_COLUMNS + MONEY_COLUMNS
    return parsed.select(*keep, *values, "extra_cells", reasons.alias("reasons"))


@lru_cache(maxsize=1)
def _parsing_stages(context: SparkContext) -> tuple[list[Column], list[Column], Column]:
    """Columns that trim, parse and judge the cells; putting them together takes half a second, so a session does it once."""
    trimmed_cols = [cell_text(c).alias(c) for c in REQUIRED_COLUMNS]
    parsed_cols = [F.col(c) for c in KEY_TEXT_COLUMNS]
    parsed_cols.append(parse_iso_date(F.col("order_date")).alias("order_date"))
    for c in INTEGER_COLUMNS:
        value, well_formed, negative = parse_integer(F.col(c))
        parsed_cols += [value.alias(c), well_formed.alias(f"__ok_{c}"), negative.alias(f"__neg_{c}")]
    for c in MONEY_COLUMNS:
        value, well_formed, negative = parse_money(F.col(c))
        parsed_cols += [value.alias(c), well_formed.alias(f"__ok_{c}"), negative.alias(f"__neg_{c}")]

    rules = [_code(F.coalesce(F.size("extra_cells"), F.lit(0)) > 0, "malformed_row")]
    rules += [_code(F.col(c) == "", f"missing_{c}") for c in KEY_TEXT_COLUMNS]
    rules.append(_code(F.col("order_date").isNull(), "invalid_order_date"))
    for c in INTEGER_COLUMNS + MONEY_COLUMNS:
        rules.append(_number_code(c, F.col(f"__ok_{c}"), F.col(f"__neg_{c}"), F.col(c)))
    return trimmed_cols, parsed_cols, F.array_compact(F.array(*rules))


def row_validation(rows: DataFrame) -> DataFrame:
    """Per raw row: its trimmed order id and the codes of every failed rule."""
    return parse_rows(rows).select("extract_id", "row_no", "order_id", "reasons")


def duplicate_order_ids(rows: DataFrame) -> DataFrame:
    """Trimmed, non-empty order ids seen in two or more rows of one extract."""
    ids = rows.select("extract_id", cell_text("order_id").alias("order_id")).where(F.col("order_id") != "")
    return (
        ids.groupBy("extract_id", "order_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def with_duplicate_rule(parsed: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Append ``duplicate_order_id`` to every row whose id repeats in its extract.

    The repeated-id table has one row per (extract, id), so the join is
    many-to-one; adaptive execution splits a hot id's partition if needed.
    Blank ids never repeat: their row number keeps them from all meeting in one task.
    """
    spread = F.when(F.col("order_id") == "", F.col("row_no")).otherwise(0)
    flagged = duplicates.select("extract_id", "order_id", F.lit(0).alias("__spread"), F.lit(True).alias("__dup"))
    joined = parsed.withColumn("__spread", spread).join(flagged, ["extract_id", "order_id", "__spread"], "left")
    reasons = F.when(F.col("__dup"), F.array_append("reasons", F.lit(DUPLICATE_CODE))).otherwise(F.col("reasons"))
    return joined.withColumn("reasons", reasons).drop("__dup", "__spread")


def classify_rows(rows: DataFrame) -> DataFrame:
    """Parse rows and apply every rule, the in-file duplicate rule included."""
    parsed = parse_rows(rows)
    return with_duplicate_rule(parsed, duplicate_order_ids(rows))


def duplicate_row_classification(rows: DataFrame) -> DataFrame:
    """For each repeated id of an extract: how many distinct row contents it has.

    Contents are the eleven trimmed cells plus the extra cells, null equal to
    null.  One version means harmless copies; more means conflicting rows.
    Contents are compared by their SHA-256, so that whole rows are not shuffled.
    """
    content = F.to_json(F.struct(*[strip_cell(c).alias(c) for c in REQUIRED_COLUMNS], F.col("extra_cells")))
    versions = (
        rows.select("extract_id", cell_text("order_id").alias("order_id"), F.unhex(F.sha2(content, 256)).alias("__c"))
        .where(F.col("order_id") != "")
        .groupBy("extract_id", "order_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("__c").alias("distinct_versions"))
        .where(F.col("occurrences") >= 2)
    )
    kind = F.when(F.col("distinct_versions") == 1, F.lit("identical")).otherwise(F.lit("conflicting"))
    return versions.select("extract_id", "order_id", "occurrences", "distinct_versions", kind.alias("kind"))


def fact_integrity_check(facts: DataFrame) -> DataFrame:
    """One row of contract checks over a fact table."""
    any_null = F.lit(False)
    for c in FACT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    negative = F.lit(False)
    for c in INTEGER_COLUMNS + MONEY_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    untrimmed = F.lit(False)
    for c in KEY_TEXT_COLUMNS:
        untrimmed = untrimmed | F.coalesce((F.col(c) == "") | is_untrimmed(c), F.lit(False))
    bad_batch = ~F.coalesce(F.col("batch_id").rlike(r"^[0-9a-f]{16}\z"), F.lit(False))
    return facts.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_ids"),
        F.count_if(any_null).cast("long").alias("null_rows"),
        F.count_if(negative).cast("long").alias("negative_rows"),
        F.count_if(untrimmed).cast("long").alias("blank_or_untrimmed_rows"),
        F.count_if(bad_batch).cast("long").alias("bad_batch_rows"),
    )


# DuckDB statements of the same views, over tables registered under their names.
def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_TRIM = _sql_text(trim_characters())

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT extract_id, trim(coalesce(order_id, ''), {_TRIM}) AS order_id, count(*)::BIGINT AS occurrences
FROM order_extract_rows
WHERE trim(coalesce(order_id, ''), {_TRIM}) <> ''
GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_ROW_CLASSIFICATION_SQL = f"""
SELECT extract_id, order_id, count(*)::BIGINT AS occurrences, count(DISTINCT content)::BIGINT AS distinct_versions,
       CASE WHEN count(DISTINCT content) = 1 THEN 'identical' ELSE 'conflicting' END AS kind
FROM (SELECT extract_id, trim(coalesce(order_id, ''), {_TRIM}) AS order_id,
             ({", ".join(f"trim({c}, {_TRIM})" for c in REQUIRED_COLUMNS)}, extra_cells) AS content
      FROM order_extract_rows)
WHERE order_id <> ''
GROUP BY extract_id, order_id HAVING count(*) >= 2
"""

FACT_INTEGRITY_CHECK_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT order_id))::BIGINT AS duplicate_ids,
       count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in FACT_COLUMNS)})::BIGINT AS null_rows,
       count(*) FILTER (WHERE {" OR ".join(f"coalesce({c} < 0, false)" for c in INTEGER_COLUMNS + MONEY_COLUMNS)})::BIGINT
           AS negative_rows,
       count(*) FILTER (WHERE {" OR ".join(f"coalesce({c} = '' OR trim({c}, {_TRIM}) <> {c}, false)" for c in KEY_TEXT_COLUMNS)})::BIGINT
           AS blank_or_untrimmed_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(batch_id, '[0-9a-f]{{16}}'), false))::BIGINT AS bad_batch_rows
FROM order_facts
"""


def validated_rows_cte() -> str:
    """CTEs ``trimmed``, ``parsed`` and ``validated``: trimmed cells, typed values and rule codes."""
    source, target = digit_translation()
    cells = {c: f"trim(coalesce({c}, ''), {_TRIM})" for c in REQUIRED_COLUMNS}
    for c in MONEY_COLUMNS:
        cells[c] = f"replace(translate({cells[c]}, {_sql_text(source)}, {_sql_text(target)}), '_', '')"
    trimmed = ",\n               ".join(f"{cell} AS {c}" for c, cell in cells.items())
    digits = ",\n               ".join(
        f"replace(translate({c}, {_sql_text(source)}, {_sql_text(target)}), '_', '') AS {c}_digits, "
        f"regexp_full_match(translate({c}, {_sql_text(source)}, {_sql_text(target)}), '[+-]?[0-9]+(_[0-9]+)*') AS {c}_ok"
        for c in INTEGER_COLUMNS
    )
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    date_ok = (
        "regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(order_date, 1, 4) <> '0000'"
        " AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL"
    )
    codes = ["CASE WHEN len(coalesce(extra_cells, [])) > 0 THEN 'malformed_row' END"]
    codes += [f"CASE WHEN {c} = '' THEN 'missing_{c}' END" for c in KEY_TEXT_COLUMNS]
    codes.append(f"CASE WHEN NOT ({date_ok}) THEN 'invalid_order_date' END")
    for c in INTEGER_COLUMNS:
        codes.append(
            f"CASE WHEN {c}_ok AND regexp_full_match({c}_digits, '-0*[1-9][0-9]*') THEN 'negative_{c}' "
            f"WHEN NOT {c}_ok OR try_cast({c}_digits AS INTEGER) IS NULL THEN 'invalid_{c}' END"
        )
    for c in MONEY_COLUMNS:
        numeric = f"regexp_full_match({c}, '{number}')"
        infinite = f"regexp_full_match(lower({c}), '[+-]?(inf|infinity)')"
        mantissa = f"regexp_extract({c}, '^[+-]?([0-9.]*)', 1)"
        codes.append(
            f"CASE WHEN starts_with({c}, '-') AND ({infinite} OR ({numeric} AND regexp_matches({mantissa}, '[1-9]'))) "
            f"THEN 'negative_{c}' WHEN NOT {numeric} OR try_cast({c} AS DECIMAL(12,2)) IS NULL THEN 'invalid_{c}' END"
        )
    checks = ",\n        ".join(codes)
    typed = ", ".join(
        [f"{c}" for c in KEY_TEXT_COLUMNS]
        + [f"CASE WHEN {date_ok} THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date_value"]
        + [f"try_cast({c}_digits AS INTEGER) AS {c}_value" for c in INTEGER_COLUMNS]
        + [f"try_cast({c} AS DECIMAL(12,2)) AS {c}_value" for c in MONEY_COLUMNS]
    )
    return f"""
trimmed AS (
    SELECT extract_id, row_no, extra_cells,
               {trimmed}
    FROM order_extract_rows
), parsed AS (
    SELECT *,
               {digits}
    FROM trimmed
), validated AS (
    SELECT extract_id, row_no, {typed},
           list_filter([
        {checks}
           ], lambda x: x IS NOT NULL) AS reasons
    FROM parsed
)"""


LOADABLE_ROWS_CTE = f"""
pending AS (
    SELECT * FROM order_extracts e
    WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.extract_id = e.extract_id AND r.status = 'committed')
), loadable AS (
    SELECT extract_id, substr(checksum, 1, 16) AS batch_id FROM pending
    WHERE len(list_filter([{", ".join(f"'{c}'" for c in REQUIRED_COLUMNS)}], lambda x: NOT list_contains(header, x))) = 0
), repeated AS (
    SELECT extract_id, order_id FROM validated WHERE order_id <> '' GROUP BY ALL HAVING count(*) >= 2
), judged AS (
    SELECT v.*, l.batch_id,
           CASE WHEN r.order_id IS NOT NULL THEN list_append(v.reasons, 'duplicate_order_id') ELSE v.reasons END AS all_reasons
    FROM validated v JOIN loadable l USING (extract_id)
    LEFT JOIN repeated r ON r.extract_id = v.extract_id AND r.order_id = v.order_id
)"""

ROW_VALIDATION_SQL = f"WITH {validated_rows_cte()}\nSELECT extract_id, row_no, order_id, reasons FROM validated"

REJECTED_ORDER_ROWS_SQL = f"""WITH {validated_rows_cte()}, {LOADABLE_ROWS_CTE}
SELECT extract_id, row_no, batch_id, order_id, array_to_string(all_reasons, ',') AS reasons
FROM judged WHERE len(all_reasons) > 0
"""

ACCEPTED_ORDER_ROWS_SQL = f"""WITH {validated_rows_cte()}, {LOADABLE_ROWS_CTE}
SELECT extract_id, row_no, batch_id, order_id, order_date_value AS order_date, store_id, product_id, category,
       quantity_value AS quantity, unit_price_value AS unit_price, unit_cost_value AS unit_cost,
       inventory_on_hand_value AS inventory_on_hand, reorder_level_value AS reorder_level,
       fulfillment_days_value AS fulfillment_days
FROM judged WHERE len(all_reasons) = 0
"""
