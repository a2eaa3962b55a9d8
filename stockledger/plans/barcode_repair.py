"""Finds the master barcode that an unmatched barcode probably means.

A right check digit leaves just one digit for any place.  So an unmatched barcode can
only have become wrong, by one digit, from a few master barcodes, which are written out
and looked up in an equi-join.  The master barcodes themselves stay one row each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Repairs in the order in which they are preferred.
REPAIRS = ("space", "check_digit", "changed", "missing", "extra")


def _weighted_sum(text: Column) -> Column:
    """The sum of 13 digits, every second one times three, which ends in 0 if the last digit is right."""
    digits = [F.substring(text, i, 1).try_cast("int") for i in range(1, 14)]
    return sum((digit * (1 + 2 * (i % 2)) for i, digit in enumerate(digits)), F.lit(0))


def is_ean13(text: Column) -> Column:
    """Whether a text is 13 digits, the last of which is the check digit of the others."""
    return text.rlike(r"\A[0-9]{13}\z") & (_weighted_sum(text) % 10 == 0)


def _completed(text: Column, replaced: int, first: int = 1) -> Column:
    """The sound barcodes that one digit makes of the text, at each place from ``first`` to the 13th in turn.

    The digit is put in there, or takes the place of one if ``replaced`` is 1.
    """
    def at(place: Column) -> Column:
        before = F.substring(text, F.lit(1), place - 1)
        after = F.substring(text, place + replaced, F.length(text))
        rest = _weighted_sum(F.concat(before, F.lit("0"), after))
        # Three times seven ends in 1, so seven undoes the weight of three.
        digit = F.pmod(-rest * F.when(place % 2 == 1, 1).otherwise(7), F.lit(10))
        return F.concat(before, digit.cast("string"), after)

    return F.transform(F.sequence(F.lit(first), F.lit(13)), at)


def _shortened(text: Column, length: int) -> Column:
    """The text without each of its characters in turn."""
    return F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def barcode_repairs(items: DataFrame, movements: DataFrame, costs: DataFrame) -> DataFrame:
    """Pairs of an unmatched barcode and a master barcode that one simple repair turns into it.

    Unmatched are the barcodes scanned at tills or named by cost revisions that no
    item has exactly.  Each pair comes with the first of :data:`REPAIRS` that applies
    and with the number of rows that carry the unmatched barcode.
    """
    master = items.where(F.col("barcode").isNotNull()).select("barcode").distinct()
    rows = ["movement_rows", "revision_rows"]
    seen = [table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("barcode"))
            .agg(F.count(F.lit(1)).alias(count))
            for table, column, count in zip((movements, costs), ("scanned_barcode", "barcode"), rows)]
    unmatched = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                        [*seen, master.withColumn("known", F.lit(True))])
                 .groupBy("barcode").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows),
                                         F.max("known").alias("known"))
                 .where(F.col("known").isNull()))
    text = F.trim("barcode")
    digits = text.rlike(r"\A[0-9]+\z")
    none = F.array().cast("array<string>")

    def of_length(length: int, meant: Column) -> Column:
        return F.when(digits & (F.length(text) == length), meant).otherwise(none)

    meant = {"space": F.array(text),
             "check_digit": of_length(12, _completed(text, 0, first=13)),
             "changed": of_length(13, _completed(text, 1)),
             "missing": of_length(12, _completed(text, 0)),
             "extra": of_length(14, F.filter(_shortened(text, 14), is_ean13))}

    def ranked(name: str) -> Column:
        return F.transform(meant[name], lambda key: F.struct(
            F.lit(REPAIRS.index(name)).alias("repair"), key.alias("text")))

    guesses = F.concat(*map(ranked, REPAIRS))
    given = unmatched.select("barcode", *rows, F.explode(F.array_distinct(guesses)).alias("_g")).select(
        "barcode", *rows, "_g.*")
    # Spark's size estimate doesn't know of the rows that explode adds, so it may not choose to broadcast them.
    pairs = (given.hint("merge").join(master.select(text.alias("text"), F.col("barcode").alias("master_barcode")), "text")
             .groupBy("barcode", "master_barcode", *rows).agg(F.min("repair").alias("repair")))
    names = F.array(*(F.lit(name) for name in REPAIRS))
    return pairs.select("barcode", "master_barcode", F.get(names, F.col("repair")).alias("repair"), *rows)
