"""Raw export rows to the typed staging table and the quarantine.

Every raw row is parsed once in a narrow projection (no shuffle).  The six
hard checks then route it to exactly one of the two outputs: staged rows,
or rejected rows carrying every failure message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.operators.indexing import with_sequential_id
from spendlake.schema import EXPORT_COLUMNS, STAGING_COLUMNS, TRIMMED_TEXT_COLUMNS

# Hard checks in message order: column, whether null fails, message prefix.
HARD_CHECKS: list[tuple[str, bool, str]] = [
    ("creation_date", True, "creation_date unparseable:"),
    ("purchase_date", False, "purchase_date unparseable:"),
    ("calcard", True, "calcard not in {YES,NO}:"),
    ("quantity", False, "quantity unparseable:"),
    ("unit_price", False, "unit_price unparseable:"),
    ("total_price", False, "total_price unparseable:"),
]

REJECTED_FLAG = "_is_rejected"
REASON = "_reject_reason"
ROW_DIGEST = "_row_digest"
# The largest method, in bytes, that the JVM's just-in-time compiler accepts.
COMPILED_METHOD_BYTES = 8000
CHECK_FAILED = "_failed_"
REPAIRED = "_repaired_"


def repair_inputs() -> dict[str, Column]:
    """Text repaired for mojibake, and the value each repair starts from."""
    return {
        "supplier_name": C.strip_spaces("supplier_name"),
        "item_name": F.col("item_name"),
        "item_description": F.col("item_description"),
        "commodity_title": C.strip_spaces("commodity_title"),
    }


def with_repaired_text(raw: DataFrame) -> DataFrame:
    """Add ``_repaired_<col>`` for the four repaired text columns."""
    inputs = repair_inputs()
    start = raw.withColumns({REPAIRED + c: x for c, x in inputs.items()})
    return C.with_mojibake_repaired(start, [REPAIRED + c for c in inputs])


def row_digest(cols: list[str]) -> Column:
    """SHA-256 of the verbatim values of ``cols`` (null and '' kept apart).

    The JSON form names every present field and omits nulls, so two rows
    share a digest exactly when every value is equal, null equal to null.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))


def parsed_values() -> dict[str, Column]:
    """Typed staging columns computed from the raw export columns."""
    out: dict[str, Column] = {
        "creation_date": C.parse_us_date("creation_date"),
        "purchase_date": C.parse_us_date("purchase_date"),
        "calcard": C.parse_yes_no("calcard"),
        "quantity": C.parse_decimal_text("quantity"),
        "unit_price": C.parse_money("unit_price"),
        "total_price": C.parse_money("total_price"),
        "supplier_name": F.col(REPAIRED + "supplier_name"),
        "commodity_title": F.col(REPAIRED + "commodity_title"),
        "item_name": C.collapse_whitespace(F.col(REPAIRED + "item_name")),
        "item_description": C.collapse_whitespace(F.col(REPAIRED + "item_description")),
        "supplier_zip_code_raw": C.strip_spaces("supplier_zip_code"),
        "supplier_zip5": C.zip5("supplier_zip_code"),
        "is_foreign_zip": C.is_foreign_zip("supplier_zip_code"),
    }
    for c in TRIMMED_TEXT_COLUMNS:
        out[c] = C.strip_spaces(c)
    out["classification_codes_raw"] = out.pop("classification_codes")
    out.update(C.location_parts("location"))
    return out


def parse_export(raw: DataFrame, keep_digest: bool = True, extra: dict[str, Column] | None = None) -> DataFrame:
    """Parse raw rows into staging columns plus the routing columns.

    Returns every staging column, ``_is_rejected``, ``_reject_reason``, one
    ``_failed_<column>`` flag per hard check and, when ``keep_digest``, the
    digest of the 32 verbatim export columns used to find exact copies.
    ``extra`` adds further columns computed from the raw row.

    The parse has too many expressions for one generated method: the JVM
    would interpret it for every row.  The session is therefore set to split
    generated methods of that size.
    """
    raw.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)
    extra = extra or {}
    values = parsed_values()
    check_cols = [c for c, _, _ in HARD_CHECKS]
    select = [F.col("raw_row_id")]
    select += [values[c].alias(c) for c in STAGING_COLUMNS if c != "raw_row_id"]
    select += [F.col(c).alias(f"_raw_{c}") for c in check_cols]
    if keep_digest:
        select.append(row_digest(EXPORT_COLUMNS).alias(ROW_DIGEST))
    select += [v.alias(k) for k, v in extra.items()]
    parsed = with_repaired_text(raw).select(*select)

    failed: dict[str, Column] = {}
    for c, null_fails, _ in HARD_CHECKS:
        if null_fails:
            failed[c] = F.col(c).isNull()
        else:
            failed[c] = F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()
    messages = [
        F.when(failed[c], F.concat(F.lit(prefix + " "), F.coalesce(F.col(f"_raw_{c}"), F.lit("<null>"))))
        for c, _, prefix in HARD_CHECKS
    ]
    any_failed = failed[check_cols[0]]
    for c in check_cols[1:]:
        any_failed = any_failed | failed[c]
    return parsed.select(
        *[F.col(c) for c in STAGING_COLUMNS],
        *([F.col(ROW_DIGEST)] if keep_digest else []),
        *[F.col(k) for k in extra],
        *[failed[c].alias(CHECK_FAILED + c) for c in check_cols],
        any_failed.alias(REJECTED_FLAG),
        F.concat_ws("; ", *messages).alias(REASON),
    )


def accepted_rows(parsed: DataFrame, keep_digest: bool = False) -> DataFrame:
    """The staging table: typed columns of rows that pass every check."""
    cols = list(STAGING_COLUMNS) + ([ROW_DIGEST] if keep_digest else [])
    return parsed.filter(~F.col(REJECTED_FLAG)).select(*cols)


def rejected_rows(parsed: DataFrame, with_id: bool = True) -> DataFrame:
    """The quarantine table: ``id``, ``raw_row_id``, ``reason``, ``rejected_at``.

    ``id`` numbers rejected rows from 1 in ``raw_row_id`` order without a
    single-task window (see ``with_sequential_id``).
    """
    rejected = parsed.filter(F.col(REJECTED_FLAG)).select(
        "raw_row_id", F.col(REASON).alias("reason"), F.current_timestamp().alias("rejected_at")
    )
    if not with_id:
        return rejected
    return with_sequential_id(rejected, "raw_row_id", "id").select(
        "id", "raw_row_id", "reason", "rejected_at"
    )


def stage_purchase_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (staged, rejected); each raw row lands in one."""
    parsed = parse_export(raw, keep_digest=False)
    return accepted_rows(parsed), rejected_rows(parsed)
