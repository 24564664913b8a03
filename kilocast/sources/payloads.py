"""Parse JSON scoring requests into typed sales rows using only Spark's JSON functions.

A payload is either row-oriented (an array of objects, one per record) or columnar (an object of
equal-length arrays, one per column, with optional scalar metadata fields). Values are parsed as
variants to distinguish numbers from strings and JSON nulls from missing keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.logic import all_of, any_of
from kilocast.functions.parsing import iso_date
from kilocast.operators.skew import repartition_for_compute
from kilocast.schema import CODES, DATE, FILE_HEADERS, WEIGHT
from kilocast.session import configured
from kilocast.storage.scratch import materialize

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORDS_SCHEMA = (
    "array<struct<"
    + ", ".join(f"`{key}`: variant" for key in FILE_HEADERS.values())
    + ">>"
)
_COLUMNAR_SCHEMA = "map<string, variant>"
_NUMERIC_COLUMNS = (*CODES, WEIGHT)
# Without this setting, Spark drops any value containing an object with duplicate keys.
_ALLOW_DUPLICATE_KEYS_CONFIG = {"spark.sql.variant.allowDuplicateKeys": "true"}


@dataclass(frozen=True)
class ParsedRequests:
    """Deduplicated requests with their ``status``, ``record_count`` and records or invalid payload.

    The status is the first match among ``bad_json``, ``bad_shape``, ``missing_column``,
    ``bad_value`` (a code or weight that is neither numeric nor null) and ``ok``.
    """

    parsed: DataFrame

    @classmethod
    def parse(cls, requests: DataFrame) -> ParsedRequests:
        """Deduplicate by ``request_id``, parse each ``payload`` and materialize the result."""
        deduplicated = requests.dropDuplicates(["request_id"])
        with configured(requests.sparkSession, _ALLOW_DUPLICATE_KEYS_CONFIG):
            return cls(
                materialize(
                    _parse_requests(repartition_for_compute(deduplicated, "request_id"))
                )
            )

    @property
    def report(self) -> DataFrame:
        """The status and record count of each request."""
        return self.parsed.select("request_id", "status", "record_count")

    @property
    def rejected(self) -> DataFrame:
        """The requests that failed validation, with their status and payload."""
        return self.parsed.filter(F.col("status") != "ok").select(
            "request_id", "status", "payload"
        )

    @property
    def records(self) -> DataFrame:
        """The records of all valid requests, numbered from 1 in payload order."""
        exploded = self.parsed.select("request_id", F.posexplode("records"))
        record_no = (F.col("pos") + 1).cast("bigint").alias("record_no")
        return exploded.select("request_id", record_no, "col.*")


def _parse_requests(requests: DataFrame) -> DataFrame:
    payload = F.col("payload")
    records = F.col("records")
    record_count = F.col("record_count")
    is_json = F.col("_is_json")
    is_array, is_object = (
        is_json & payload.rlike(pattern) for pattern in (r"^\s*\[", r"^\s*\{")
    )
    status = (
        F.when(~is_json, "bad_json")
        .when(record_count.isNull(), "bad_shape")
        .when(~_has_every_key(records), "missing_column")
        .when(F.exists(records, _has_bad_value), "bad_value")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    object_count = F.when(F.forall("_rows", F.isnotnull), F.array_size("_rows"))
    return (
        requests.withColumn("_is_json", _is_one_json_value(payload))
        .withColumn(
            "_rows",
            F.when(
                is_array, F.from_json(payload, _RECORDS_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn(
            "_columns",
            F.when(
                is_object, F.from_json(payload, _COLUMNAR_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("_columns", _deduplicate_keys(F.col("_columns")))
        .withColumn(
            "record_count",
            F.coalesce(object_count, _common_array_length(F.col("_columns"))),
        )
        .withColumn("records", F.coalesce("_rows", _zip_columns(F.col("_columns"))))
        .withColumn("status", status)
        .select(
            "request_id",
            "status",
            record_count.cast("bigint"),
            F.when(is_ok, F.transform(records, _cast_record)).alias("records"),
            F.when(~is_ok, payload).alias("payload"),
        )
    )


def _is_one_json_value(payload: Column) -> Column:
    """Check that the payload is exactly one JSON value with no trailing content.

    Spark stops parsing after the first value, so the payload is wrapped in an array with a sentinel
    that must parse as the second element. The sentinel is the payload's own hash, which the payload
    cannot contain.
    """
    sentinel = F.md5(payload)
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), sentinel, F.lit('"]'))
    second_element = F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return F.coalesce(second_element == sentinel, F.lit(False))


def _deduplicate_keys(fields: Column) -> Column:
    reversed_entries = F.reverse(F.map_entries(fields))
    keys = F.reverse(F.map_keys(fields))
    last_entries = F.filter(
        reversed_entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
    )
    has_duplicates = F.array_size(F.array_distinct(keys)) < F.array_size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(fields)


def _try_cast_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _common_array_length(fields: Column) -> Column:
    """Return the common length of an object's arrays, or 0 for ``{}``.

    The result is null if the lengths differ or any remaining field is not scalar metadata.
    """

    def is_column(key: Column, value: Column) -> Column:
        is_nested = (
            _try_cast_array(value).isNotNull()
            | value.try_cast(_COLUMNAR_SCHEMA).isNotNull()
        )
        return key.isin(*FILE_HEADERS.values()) | is_nested

    columns = F.map_values(F.map_filter(fields, is_column))
    lengths = F.array_distinct(
        F.transform(columns, lambda value: F.array_size(_try_cast_array(value)))
    )
    return F.when(F.size(fields) == 0, 0).when(
        F.array_size(lengths) == 1, F.get(lengths, 0)
    )


def _zip_columns(columns: Column) -> Column:
    return F.arrays_zip(
        *(_try_cast_array(columns[key]) for key in FILE_HEADERS.values())
    ).cast(_RECORDS_SCHEMA)


def _has_every_key(records: Column) -> Column:
    presence_checks = (
        F.exists(records[key], F.isnotnull) for key in FILE_HEADERS.values()
    )
    return F.coalesce(all_of(presence_checks), F.lit(False))


def _has_bad_value(record: Column) -> Column:
    dtypes = (
        F.schema_of_variant(record[FILE_HEADERS[name]]) for name in _NUMERIC_COLUMNS
    )
    return any_of(~dtype.rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)") for dtype in dtypes)


def _cast_record(record: Column) -> Column:
    return F.struct(
        iso_date(record[FILE_HEADERS[DATE]].try_cast("string")).alias(DATE),
        *(
            record[FILE_HEADERS[name]].try_cast("double").alias(name)
            for name in _NUMERIC_COLUMNS
        ),
    )
