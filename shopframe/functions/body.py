"""Reading JSON request bodies.

Bodies are parsed once into a VARIANT column; fields are read with
``try_variant_get`` so a wrong type gives NULL instead of failing the job.
A missing field is SQL NULL, while an explicit JSON null is a variant null;
the helpers below tell them apart where the rules need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when it does not parse."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def _path(name: str) -> str:
    return "$." + name if name.replace("_", "").isalnum() else "$['" + name + "']"


def raw(v: Column, name: str) -> Column:
    """The field as a VARIANT (SQL NULL when missing, variant null for JSON null)."""
    return F.try_variant_get(v, _path(name), "variant")


def get(v: Column, name: str, type_: str) -> Column:
    """The field cast to ``type_``; NULL when missing, null or not castable."""
    return F.try_variant_get(v, _path(name), type_)


def has(v: Column, name: str) -> Column:
    """True when the object carries the field, even with a JSON null value."""
    return raw(v, name).isNotNull()


def is_null(v: Column, name: str) -> Column:
    """True when the field is missing or JSON null."""
    f = raw(v, name)
    return f.isNull() | F.is_variant_null(f)


def kind(v: Column) -> Column:
    """The variant's type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def field_kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(raw(v, name))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def falsy(v: Column, name: str) -> Column:
    """JavaScript falsiness: missing, null, false, 0 or the empty string."""
    f = raw(v, name)
    k = F.schema_of_variant(f)
    is_number = k.startswith("BIGINT") | k.startswith("INT") | k.startswith("DECIMAL") | k.startswith("DOUBLE") | k.startswith("FLOAT")
    return (
        f.isNull()
        | F.is_variant_null(f)
        | ((k == "STRING") & (F.try_variant_get(f, "$", "string") == ""))
        | (is_number & (F.try_variant_get(f, "$", "double") == 0))
        | ((k == "BOOLEAN") & (~F.coalesce(F.try_variant_get(f, "$", "boolean"), F.lit(True))))
    )


def whole_document(text: Column | str) -> Column:
    """The text's JSON value as a VARIANT; NULL unless the text is exactly one document.

    The parser stops after the first complete value. So the text is parsed as the first item of an array
    whose second item is a digest of the text: anything left over or missing moves or loses the digest.
    """
    t = F.col(text) if isinstance(text, str) else text
    seal = F.sha2(t, 256)
    both = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), seal, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == seal, F.try_variant_get(both, "$[0]", "variant"))


def body_is_object(body: Column | str) -> Column:
    """True when the text is exactly one JSON object; white space around it is ignored."""
    return is_object(whole_document(body))


def body_ok(body: Column | str) -> Column:
    """A body is acceptable when absent or one JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return b.isNull() | body_is_object(b)


def document_kind(text: Column | str) -> Column:
    """Classify JSON text: object, array, scalar (JSON null included),
    missing (SQL NULL) or invalid. White space around the document is ignored."""
    t = F.col(text) if isinstance(text, str) else text
    k = kind(whole_document(t))
    return (F.when(t.isNull(), "missing").when(k.isNull(), "invalid").when(k.startswith("OBJECT"), "object")
            .when(k.startswith("ARRAY"), "array").otherwise("scalar"))
