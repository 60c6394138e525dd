"""Strict decoding of JSON documents `{"title": ..., "body": ...}`.

Acceptance rule: the text, apart from JSON white space (space, tab, CR, LF)
around it, is exactly one JSON value of the expected kind (an object for an
import line, an array of objects for a pushed payload). In each object,
`title` and `body` must be strings when present, a missing one becomes "",
other keys are ignored, and neither key may occur twice.

The work stays in the JVM with Spark's VARIANT functions:

* ``try_parse_json`` stops after the first value and ignores what follows,
  so the text is parsed twice inside two wrappers, ``[`` text ``]`` and
  ``{"k":`` text ``}``. Trailing text that starts with ``]`` breaks the
  second, text that starts with ``}`` breaks the first, a ``,`` makes the
  array longer than one element, and anything else breaks both; so both
  parse and the array has one element exactly when the text is one value;
* ``schema_of_variant`` gives the JSON type of the value and of each field;
* ``json_object_keys`` lists top-level keys with repeats, for the
  duplicate-key rule.

Spark's JSON parser rejects every object that repeats *any* key. Such text
may still be a valid document (a repeated unknown key is allowed), so those
rows alone, a small minority, are decided by a short Python helper applied
with a vectorized pandas UDF.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_OBJECT = "not_object"
DUPLICATE_FIELD = "duplicate_field"
BAD_TYPE = "bad_type"
NOT_ARRAY = "not_array"
BAD_ELEMENT = "bad_element"

DOC_KEYS = ("title", "body")


# -- JVM side --------------------------------------------------------------


def _single_value(text: Column) -> tuple[Column, Column]:
    """(parsed, value): whether text is exactly one JSON value, and it."""
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    obj = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    items = F.try_variant_get(arr, "$", "array<variant>")
    parsed = arr.isNotNull() & obj.isNotNull() & (F.size(items) == 1)
    return F.coalesce(parsed, F.lit(False)), F.try_element_at(items, F.lit(1))


# An escaped surrogate, which stands for a character only next to its other half.
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_HALF = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"


def _half_character(text: Column) -> Column:
    """Whether a JSON text escapes half of a surrogate pair, which is no
    character and cannot be stored."""
    plain = F.replace(text, F.lit("\\\\"), F.lit("__"))  # an escaped backslash starts no escape
    return F.coalesce(F.regexp_replace(plain, _PAIR, "").rlike(_HALF), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT<"), F.lit(False))


def _fields_ok(v: Column) -> Column:
    """title and body are strings or absent."""
    ok = F.lit(True)
    for k in DOC_KEYS:
        t = _kind(F.try_variant_get(v, f"$.{k}", "variant"))
        ok = ok & (t.isNull() | (t == F.lit("STRING")))
    return ok


def _field(v: Column, k: str) -> Column:
    return F.coalesce(F.try_variant_get(v, f"$.{k}", "string"), F.lit(""))


def _repeats_doc_key(keys: Column) -> Column:
    rep = F.lit(False)
    for k in DOC_KEYS:
        rep = rep | (F.size(F.filter(keys, lambda x: x == F.lit(k))) > 1)
    return F.coalesce(rep, F.lit(False))


# -- Python helper for texts with repeated keys ----------------------------


class _Obj(list):
    """A JSON object kept as its list of (key, value) pairs."""


def _no_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_WS = re.compile(r"[ \t\r\n]*")


def _one_value(text: str):
    """The single JSON value of a text, or raise ValueError."""
    if re.search(_HALF, re.sub(_PAIR, "", text.replace("\\\\", "__"))):
        raise ValueError("half a surrogate pair")
    decoder = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_no_constant)
    start = _WS.match(text).end()
    value, end = decoder.raw_decode(text, start)
    if _WS.match(text, end).end() != len(text):
        raise ValueError("trailing text")
    return value


def _check_object(value) -> tuple[str | None, str, str]:
    """(reason, title, body) of one decoded element."""
    if not isinstance(value, _Obj):
        return NOT_OBJECT, "", ""
    found: dict[str, list] = {k: [] for k in DOC_KEYS}
    for k, v in value:
        if k in found:
            found[k].append(v)
    if any(len(v) > 1 for v in found.values()):
        return DUPLICATE_FIELD, "", ""
    out = []
    for k in DOC_KEYS:
        if not found[k]:
            out.append("")
        elif isinstance(found[k][0], str):
            out.append(found[k][0])
        else:
            return BAD_TYPE, "", ""
    return None, out[0], out[1]


def classify_line(text: str) -> tuple[str | None, str, str]:
    """(reason, title, body) of one import line; reason None when accepted."""
    try:
        value = _one_value(text)
    except ValueError:
        return NOT_OBJECT, "", ""
    return _check_object(value)


def classify_payload(text: str) -> tuple[str | None, list[tuple[str, str]]]:
    """(reason, [(title, body), ...]) of one pushed payload."""
    try:
        value = _one_value(text)
    except ValueError:
        return NOT_ARRAY, []
    if not isinstance(value, list) or isinstance(value, _Obj):
        return NOT_ARRAY, []
    docs = []
    for element in value:
        reason, title, body = _check_object(element)
        if reason is not None:
            return BAD_ELEMENT, []
        docs.append((title, body))
    return None, docs


# The helper travels with the UDF, so Python workers need no copy of this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_RESULT = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

PAYLOAD_RESULT = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField(
            "docs",
            T.ArrayType(T.StructType([T.StructField("title", T.StringType()), T.StructField("body", T.StringType())])),
        ),
    ]
)


@F.pandas_udf(LINE_RESULT)
def _classify_lines(texts: pd.Series) -> pd.DataFrame:
    rows = [classify_line(t) for t in texts]
    return pd.DataFrame(rows, columns=["reason", "title", "body"])


@F.pandas_udf(PAYLOAD_RESULT)
def _classify_payloads(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for t in texts:
        reason, docs = classify_payload(t)
        rows.append((reason, [{"title": a, "body": b} for a, b in docs]))
    return pd.DataFrame(rows, columns=["reason", "docs"])


# -- DataFrame operators ---------------------------------------------------


def decode_lines(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Add reason (null when accepted), title and body to each line."""
    text = F.col(text_col)
    parsed, value = _single_value(text)
    keys = F.json_object_keys(text)
    staged = df.withColumn("_parsed", parsed).withColumn("_value", value).withColumn("_keys", keys)
    jvm = staged.filter(F.col("_parsed") | F.col("_keys").isNull())
    py = staged.filter(~F.col("_parsed") & F.col("_keys").isNotNull())
    v = F.col("_value")
    reason = (
        F.when(~F.col("_parsed") | ~_is_object(v) | _half_character(text), F.lit(NOT_OBJECT))
        .when(_repeats_doc_key(F.col("_keys")), F.lit(DUPLICATE_FIELD))
        .when(~_fields_ok(v), F.lit(BAD_TYPE))
    )
    accepted = reason.isNull()
    jvm_out = jvm.select(
        *df.columns,
        reason.alias("reason"),
        F.when(accepted, _field(v, "title")).alias("title"),
        F.when(accepted, _field(v, "body")).alias("body"),
    )
    py_out = py.withColumn("_r", _classify_lines(text)).select(
        *df.columns,
        F.col("_r.reason").alias("reason"),
        F.when(F.col("_r.reason").isNull(), F.col("_r.title")).alias("title"),
        F.when(F.col("_r.reason").isNull(), F.col("_r.body")).alias("body"),
    )
    return jvm_out.unionByName(py_out)


def decode_payloads(df: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add reason (null when accepted) and docs, an array of (title, body)
    structs in element order, to each pushed payload."""
    text = F.col(text_col)
    parsed, value = _single_value(text)
    lenient = F.json_array_length(text)
    staged = df.withColumn("_parsed", parsed).withColumn("_value", value).withColumn("_len", lenient)
    jvm = staged.filter(F.col("_parsed") | F.col("_len").isNull())
    py = staged.filter(~F.col("_parsed") & F.col("_len").isNotNull())
    v = F.col("_value")
    elems = F.try_variant_get(v, "$", "array<variant>")
    is_array = F.coalesce(_kind(v).startswith("ARRAY<"), F.lit(False))
    good = F.forall(elems, lambda e: _is_object(e) & _fields_ok(e))
    reason = F.when(~F.col("_parsed") | ~is_array | _half_character(text), F.lit(NOT_ARRAY)).when(
        ~F.coalesce(good, F.lit(False)), F.lit(BAD_ELEMENT)
    )
    docs = F.transform(elems, lambda e: F.struct(_field(e, "title").alias("title"), _field(e, "body").alias("body")))
    jvm_out = jvm.select(*df.columns, reason.alias("reason"), F.when(reason.isNull(), docs).alias("docs"))
    py_out = py.withColumn("_r", _classify_payloads(text)).select(
        *df.columns, F.col("_r.reason").alias("reason"), F.when(F.col("_r.reason").isNull(), F.col("_r.docs")).alias("docs")
    )
    return jvm_out.unionByName(py_out)
