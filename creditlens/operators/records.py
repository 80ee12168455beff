"""Type the text fields of transaction records and name what is wrong with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schemas

NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
NUMERIC = [f for f in schemas.TRANSACTIONS.fields if not isinstance(f.dataType, T.StringType)]


def _number(field: T.StructField) -> Column:
    """The number a text field holds, or null: no suffixes, separators, names or spaces, which a plain cast would take."""
    text = F.col(field.name)
    return F.when(text.rlike(NUMBER), text.try_cast(field.dataType))


def typed_records(records: DataFrame) -> DataFrame:
    """Text records -> typed columns, ``problem`` and ``record``.

    ``problem`` is ``malformed_record`` where the reader found a wrong number of
    fields (``record`` is set), ``bad_number`` where a numeric field is neither
    empty nor a number of its type, else null.
    """
    bad = reduce(lambda a, b: a | b, [F.col(f.name).isNotNull() & (F.col(f.name) != "") & _number(f).isNull() for f in NUMERIC])
    problem = F.when(F.col("record").isNotNull(), "malformed_record").when(bad, "bad_number")
    typed = [_number(f).alias(f.name) if f in NUMERIC else F.col(f.name) for f in schemas.TRANSACTIONS.fields]
    return records.select(*typed, problem.alias("problem"), record_text().alias("record"))


def record_text() -> Column:
    """The raw text of a record: as the reader kept it, or written anew from its fields."""
    fields = F.struct(*schemas.TRANSACTIONS.fieldNames())
    options = {"escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.coalesce(F.col("record"), F.to_csv(fields, options))
