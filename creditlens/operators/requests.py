"""Parse and validate raw JSON scoring requests into typed feature rows.

A body must be a JSON object. Each feature must be present and be a JSON
number, or a string holding a decimal number, with a finite value; the
threshold may be absent (0.5) but otherwise follows the same rule and must lie
in [0, 1]. Everything runs as built-in JSON and string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.schemas import REQUEST_FEATURES

# A decimal number: optional minus sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DEFAULT_THRESHOLD = 0.5
FIELDS = [*REQUEST_FEATURES, "threshold"]
_AS_TEXT = ", ".join(f"`{f}` string" for f in FIELDS)
# JSON as the standard has it: double quotes and finite numbers only.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of body"


def _one_object(body: Column) -> Column:
    """Whether ``body`` is exactly one well-formed JSON object.

    JSON readers stop after the first value. Reading the body as the first of
    two array elements makes anything that follows it an error.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    whole = (F.size(both) == 2) & F.get(both, 1).eqNullSafe(F.lit(_END))
    return F.coalesce(whole, F.lit(False)) & F.json_object_keys(body).isNotNull()


def _number(text: Column) -> Column:
    """The finite double ``text`` spells, else null."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``, ``failed_fields`` and the four parsed values (null on invalid rows).

    ``failed_fields`` is ['body'] alone for a null, malformed or non-object
    body, else the failing fields in request order, threshold last.
    """
    keys = F.json_object_keys(F.col(body))
    # Every field read as text: numbers keep their digits, objects and arrays
    # become JSON text, and later duplicates of a key win.
    parsed = F.from_json(F.col(body), _AS_TEXT, _STRICT)
    staged = requests.withColumn("_keys", keys).withColumn("_p", parsed)
    present = {f: F.array_contains(F.col("_keys"), F.lit(f)) for f in FIELDS}
    values = {f: _number(F.col(f"_p.{f}")) for f in FIELDS}
    ok = {f: present[f] & values[f].isNotNull() for f in REQUEST_FEATURES}
    ok["threshold"] = ~present["threshold"] | F.coalesce(values["threshold"].between(0.0, 1.0), F.lit(False))
    object_ok = _one_object(F.col(body))
    failed = F.when(~object_ok, F.array(F.lit("body"))).otherwise(
        F.filter(F.array(*[F.when(~ok[f], F.lit(f)) for f in FIELDS]), lambda x: x.isNotNull())
    )
    staged = staged.withColumn("failed_fields", failed).withColumn("valid", F.size("failed_fields") == 0)
    threshold = F.when(present["threshold"], values["threshold"]).otherwise(F.lit(DEFAULT_THRESHOLD))
    typed = [F.when(F.col("valid"), values[f]).alias(f) for f in REQUEST_FEATURES]
    return staged.select(
        *[c for c in requests.columns],
        "valid",
        "failed_fields",
        *typed,
        F.when(F.col("valid"), threshold).alias("threshold"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: redelivered copies are identical rows."""
    return requests.distinct()
