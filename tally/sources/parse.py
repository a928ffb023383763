"""Parsers from raw text lines to typed rows.

Three line layouts exist:

* rating lines, ``user,item,rating[,ignored...]``;
* packed lines, any number of ``user,item,rating`` triples joined by commas;
* interaction lines, ``user<TAB>item[<TAB>ignored...]`` with the user kept as text.

Every parser is a projection over the line table (no shuffle) and classifies each line
as valid or malformed with a reason, so jobs can either flag, drop or quarantine bad
lines. All checks are JVM-side expressions; nothing leaves the executors' codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import is_decimal_or_nan, is_long_text, trim_blanks

LINE_COLUMNS = ["line_id", "source", "line_no", "line"]


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's name, or null when every check passes."""
    expr = None
    for ok, name in reversed(checks):
        expr = F.when(~ok, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


# A whole valid rating line: integer, integer, decimal or NaN, each padded by spaces or
# tabs, then optionally a comma and anything else. (?s) lets '.' match CR as well.
RATING_LINE_PATTERN = (
    r"(?s)\A[ \t]*[+-]?[0-9]+[ \t]*,[ \t]*[+-]?[0-9]+[ \t]*,"
    r"[ \t]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)[ \t]*(,.*)?\z"
)


def _rating_fields(line: Column) -> tuple[Column, Column, Column]:
    parts = F.split(line, ",", 4)
    return trim_blanks(F.get(parts, 0)), trim_blanks(F.get(parts, 1)), trim_blanks(F.get(parts, 2))


def _rating_reason(line: Column) -> Column:
    """Why a rating line is malformed (evaluated for malformed lines only)."""
    parts = F.split(line, ",", -1)
    f_user, f_item, f_rating = (trim_blanks(F.get(parts, k)) for k in range(3))
    reason = _reason(
        [
            (F.size(parts) >= 3, "too_few_fields"),
            (is_long_text(f_user), "bad_user"),
            (is_long_text(f_item), "bad_item"),
            (is_decimal_or_nan(f_rating), "bad_rating"),
        ]
    )
    return F.when(trim_blanks(line) == "", F.lit("empty")).otherwise(F.coalesce(reason, F.lit("bad_line")))


def _typed_ratings(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Line columns plus the typed fields (null when malformed) and ``valid``.

    Validity is one pattern match over the whole line plus the 64-bit range check of
    the two integers, so the common case costs a single regular expression.
    """
    line = F.col("line")
    f_user, f_item, f_rating = _rating_fields(line)
    user, item = f_user.try_cast("long"), f_item.try_cast("long")
    valid = line.rlike(RATING_LINE_PATTERN) & user.isNotNull() & item.isNotNull()
    parsed = F.when(valid, F.struct(user.alias("user_id"), item.alias("item_id"), f_rating.try_cast("double").alias("rating")))
    return lines.select(*keep, parsed.alias("p")).select(
        *keep,
        F.col("p").isNotNull().alias("valid"),
        F.col("p.user_id").alias("user_id"),
        F.col("p.item_id").alias("item_id"),
        F.col("p.rating").alias("rating"),
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse comma-separated rating lines and mark each one valid or malformed.

    Fields 0, 1 and 2 are trimmed of spaces and tabs; later fields are ignored. The user
    and item must be 64-bit integers with an optional sign and the rating a decimal or
    'NaN'. Output keeps the line columns and adds ``valid``, ``reason`` (null when
    valid) and the typed ``user_id``, ``item_id`` and ``rating`` (null when malformed).
    """
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    typed = _typed_ratings(lines, keep)
    reason = F.when(~F.col("valid"), _rating_reason(F.col("line")))
    return typed.select(*keep, "valid", reason.alias("reason"), "user_id", "item_id", "rating")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """One row per line: line_id, valid, and the typed fields of valid lines."""
    return classify_rating_lines(lines).select("line_id", "valid", "user_id", "item_id", "rating")


def _fail_on_malformed(typed: DataFrame) -> DataFrame:
    """Raise on the first malformed line (inside the filter, so pruning cannot drop it)."""
    stop = F.raise_error(F.concat(F.lit("malformed line "), F.col("line_id").cast("string")))
    return typed.where(F.when(F.col("valid"), F.lit(True)).otherwise(stop.cast("boolean")))


def valid_ratings(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed rows of the valid rating lines: line_id, user_id, item_id, rating.

    ``on_error="drop"`` skips malformed lines; ``"fail"`` stops the job at the first one.
    """
    keep = [c for c in ("line_id", "line") if c in lines.columns]
    typed = _typed_ratings(lines.select(*keep), keep)
    typed = _fail_on_malformed(typed) if on_error == "fail" else typed.where("valid")
    return typed.select("line_id", "user_id", "item_id", "rating")


def rating_quarantine(lines: DataFrame) -> DataFrame:
    """The malformed rating lines with their position and reason."""
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    return classify_rating_lines(lines).where(~F.col("valid")).select(*keep, "reason")


def _packed_fields(line: Column) -> Column:
    """Non-empty runs between commas, each trimmed of spaces and tabs."""
    return F.transform(F.regexp_extract_all(line, F.lit("[^,]+"), 0), lambda x: trim_blanks(x))


def classify_packed_lines(lines: DataFrame) -> DataFrame:
    """Mark each packed line valid or malformed and keep its trimmed fields.

    A line is valid when its field count is a multiple of three and every user and item
    is a 64-bit integer and every rating a decimal or 'NaN'. Empty lines are valid and
    hold no triple.
    """
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    return _judge_fields(lines.select(*keep, _packed_fields(F.col("line")).alias("fields")))


def classify_landed_lines(lines: DataFrame) -> DataFrame:
    """Mark lines of mixed layouts valid or malformed, like :func:`classify_packed_lines`.

    ``layout`` tells how to read a line: ``comma`` or ``tab`` (one rating, later fields
    ignored) or ``packed``.
    """
    first_three = lambda sep: F.transform(F.slice(F.split("line", sep, 4), 1, 3), lambda x: trim_blanks(x))
    fields = F.when(F.col("layout") == "packed", _packed_fields(F.col("line"))).when(F.col("layout") == "tab", first_three("\t")).otherwise(first_three(","))
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    return _judge_fields(lines.select(*keep, fields.alias("fields")))


def _judge_fields(staged: DataFrame) -> DataFrame:
    """Adds reason and valid to lines whose ``fields`` should be whole triples."""
    n = F.size("fields")
    field_ok = F.forall(
        F.transform(
            "fields",
            lambda x, i: F.when(i % 3 == 2, is_decimal_or_nan(x)).otherwise(is_long_text(x)),
        ),
        lambda ok: ok,
    )
    reason = F.when(n % 3 != 0, F.lit("partial_triple")).when(~field_ok, F.lit("bad_field"))
    return staged.select("*", reason.alias("reason"), reason.isNull().alias("valid"))


def explode_packed(classified: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per triple of each valid classified packed line.

    Output: the line's ``keys``, pos (0-based triple index), user_id, item_id, rating, and the three
    trimmed field texts as ``user_text``, ``item_text``, ``rating_text``.
    """
    triples = F.transform(
        F.sequence(F.lit(0), (F.size("fields") / 3).cast("int") - 1),
        lambda k: F.struct(
            k.alias("pos"),
            F.get(F.col("fields"), k * 3).alias("user_text"),
            F.get(F.col("fields"), k * 3 + 1).alias("item_text"),
            F.get(F.col("fields"), k * 3 + 2).alias("rating_text"),
        ),
    )
    return (
        classified.where(F.col("valid") & (F.size("fields") > 0))
        .select(*keys, F.explode(triples).alias("t"))
        .select(
            *keys,
            F.col("t.pos").alias("pos"),
            F.col("t.user_text").try_cast("long").alias("user_id"),
            F.col("t.item_text").try_cast("long").alias("item_id"),
            F.col("t.rating_text").try_cast("double").alias("rating"),
            F.col("t.user_text").alias("user_text"),
            F.col("t.item_text").alias("item_text"),
            F.col("t.rating_text").alias("rating_text"),
        )
    )


def parse_packed_ratings(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One row per triple of each valid packed line: line_id, pos, user_id, item_id, rating.

    ``on_error="drop"`` skips malformed lines; ``"fail"`` stops the job at the first one.
    """
    classified = classify_packed_lines(lines)
    if on_error == "fail":
        classified = _fail_on_malformed(classified)
    return explode_packed(classified).select("line_id", "pos", "user_id", "item_id", "rating")


def packed_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed packed lines, whole, with a reason."""
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    return classify_packed_lines(lines).where(~F.col("valid")).select(*keep, "reason")


def classify_interaction_lines(lines: DataFrame) -> DataFrame:
    """Split interaction lines at tabs and mark each valid or malformed.

    Valid lines have at least two fields and a second field that, trimmed of spaces,
    is a 64-bit integer. The user is the first field as exact text.
    """
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    parts = F.split(F.col("line"), "\t", -1)
    item_text = trim_blanks(F.get(parts, 1), " ")
    reason = F.when(F.size(parts) < 2, F.lit("too_few_fields")).when(
        ~is_long_text(item_text), F.lit("bad_item")
    )
    staged = lines.select(*keep, F.get(parts, 0).alias("_u"), item_text.alias("_i"), reason.alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        *keep,
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("_u")).alias("user_id"),
        F.when(valid, F.col("_i").try_cast("long")).alias("item_id"),
    )


def parse_interactions(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One row per valid interaction line: line_id, user_id (text), item_id.

    ``on_error="drop"`` skips malformed lines; ``"fail"`` stops the job at the first one.
    """
    classified = classify_interaction_lines(lines)
    classified = _fail_on_malformed(classified) if on_error == "fail" else classified.where("valid")
    return classified.select("line_id", "user_id", "item_id")


def interaction_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed interaction lines with a reason."""
    keep = [c for c in LINE_COLUMNS if c in lines.columns]
    return classify_interaction_lines(lines).where(~F.col("valid")).select(*keep, "reason")


# Seconds from the epoch that still fit into a timestamp's microseconds.
LATEST_SECOND = (2**63 - 1) // 1_000_000


def timed_interactions(lines: DataFrame) -> DataFrame:
    """Interaction lines that carry stars and an epoch: line_id, user_id, item_id, stars, rated_at.

    A line counts when it has at least four tab-separated fields and the item, stars and
    epoch seconds are integers after trimming spaces. ``rated_at`` is null for an epoch
    beyond what a timestamp can hold.
    """
    parts = F.split(F.col("line"), "\t", -1)
    item_t = trim_blanks(F.get(parts, 1), " ")
    stars_t = trim_blanks(F.get(parts, 2), " ")
    epoch_t = trim_blanks(F.get(parts, 3), " ")
    epoch = epoch_t.try_cast("long")
    ok = (F.size(parts) >= 4) & is_long_text(item_t) & is_long_text(stars_t) & is_long_text(epoch_t)
    return lines.where(ok).select(
        "line_id",
        F.get(parts, 0).alias("user_id"),
        item_t.try_cast("long").alias("item_id"),
        stars_t.try_cast("long").alias("stars"),
        F.when(epoch.between(-LATEST_SECOND, LATEST_SECOND), F.timestamp_seconds(epoch)).alias("rated_at"),
    )
