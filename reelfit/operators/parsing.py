"""Parse raw text lines into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.texts import FIELD_SEPARATOR, split_fixed, whole_number
from reelfit.sources.tables import RATING_COLUMNS

_INTEGER_PATTERN = r" *-?[0-9]+ *"
_DECIMAL_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"
_RATING_LINE_PATTERN = (
    r"\A"
    + FIELD_SEPARATOR.join(
        [_INTEGER_PATTERN, _INTEGER_PATTERN, _DECIMAL_PATTERN, _INTEGER_PATTERN]
    )
    + r"\z"
)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse `user_id::item_id::rating::ts` lines, adding `status` and the four rating columns.

    `status` is 'blank', 'field_count', 'bad_number' or 'ok', and the values are null unless it is
    'ok'. Numbers must use ASCII digits; ratings are not validated against a scale.
    """
    line = F.col("raw_line")
    typed_fields = [
        _extract_field(F.col("_checked"), position).try_cast(
            "double" if name == "rating" else "long"
        )
        for position, name in enumerate(RATING_COLUMNS, start=1)
    ]
    validated = lines.withColumn(
        "_checked", F.when(line.rlike(_RATING_LINE_PATTERN), line)
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-evaluate the regex.
    parsed = validated.select(
        *lines.columns,
        F.inline(F.array(F.struct(*typed_fields))).alias(*RATING_COLUMNS),
    )
    is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS))
    status = (
        F.when(is_valid, "ok")
        .when(F.trim(line) == "", "blank")
        .when(
            F.size(F.split(line, FIELD_SEPARATOR)) != len(RATING_COLUMNS), "field_count"
        )
        .otherwise("bad_number")
    )
    values = [F.when(is_valid, F.col(name)).alias(name) for name in RATING_COLUMNS]
    return parsed.select(*lines.columns, status.alias("status"), *values)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse `item_id::title::genres` lines, adding `status`, `item_id`, `title` and `genres`.

    Text fields are left unchanged. `status` is 'blank', 'bad_id' or 'ok'; `item_id` is null unless
    it is 'ok'.
    """
    line = F.col("raw_line")
    item_id, title, genres = split_fixed(line, 3)
    fields = lines.withColumns({"_id": item_id, "title": title, "genres": genres})
    parsed = fields.withColumn(
        "item_id", F.explode(F.array(whole_number(F.col("_id"))))
    )
    status = (
        F.when(F.col("item_id").isNotNull(), "ok")
        .when(F.trim(line) == "", "blank")
        .otherwise("bad_id")
    )
    return parsed.select(
        *lines.columns, status.alias("status"), "item_id", "title", "genres"
    )


def _extract_field(line: Column, position: int) -> Column:
    return F.substring_index(
        F.substring_index(line, FIELD_SEPARATOR, position), FIELD_SEPARATOR, -1
    )
