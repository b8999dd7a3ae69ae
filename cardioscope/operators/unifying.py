"""One row per record from several versions, with answers in standard spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioscope.functions.columns import usable
from cardioscope.schema import ANSWER_FIELDS, STANDARD_ANSWERS, TEXT_ANSWERS

#: Every character that Unicode counts as white space.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def standard_answer(name: str) -> Column:
    """The standard spelling of a text answer, whatever its case and outer white space; null if it has none.

    Nearly all answers are in standard spelling already and are not folded again.
    """
    spellings = F.create_map(*(F.lit(x) for answer in STANDARD_ANSWERS[name] for x in (answer.lower(), answer)))
    folded = spellings[F.lower(F.btrim(name, F.lit(WHITE_SPACE)))]
    return F.when(F.col(name).isin(*STANDARD_ANSWERS[name]), F.col(name)).otherwise(folded)


def latest_versions(rows: DataFrame, order: list[str], key: str = "record_id") -> DataFrame:
    """The last row of each key by ``order``, nulls lowest; rows without a key are left out."""
    others = [name for name in rows.columns if name != key]
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("last"))
            .select(key, *(F.col(f"last.{name}").alias(name) for name in others)))


def with_standard_answers(rows: DataFrame) -> DataFrame:
    """Text answers in standard spelling or null, numbers as they are or null for NaN."""
    return rows.withColumns({name: usable(name) if numeric else standard_answer(name) for _, name, numeric in ANSWER_FIELDS})


def unknown_answers(rows: DataFrame) -> DataFrame:
    """(column, value, n) of the text answers that have no standard spelling."""
    cells = F.array(*(F.struct(F.lit(name).alias("column"), F.when(standard_answer(name).isNull(), F.col(name)).alias("value"))
                      for name in TEXT_ANSWERS))
    return (rows.select(F.inline(cells)).where("value is not null")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
