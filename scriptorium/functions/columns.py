"""Column expressions used across the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """Empty string means missing: map '' to NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def first_nonblank(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor empty."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def xml_escape(c: Column) -> Column:
    """Escape text for XML element content and attribute values.

    Line breaks become character references, so the text stays on one line;
    characters that XML can't hold are left out.
    """
    c = F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "")
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(F.replace(c, F.lit("\n"), F.lit("&#10;")), F.lit("\r"), F.lit("&#13;"))
    return F.replace(c, F.lit('"'), F.lit("&quot;"))


def xml_unescape_named(c: Column) -> Column:
    """Decode the five predefined XML entities once ('&amp;' last)."""
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def subfield_text(subfields: Column, sep: str = " ") -> Column:
    """Values of a subfield array joined by ``sep`` (codes left out)."""
    return F.array_join(F.transform(subfields, lambda s: s["value"]), sep)


def dollar_text(subfields: Column) -> Column:
    """'$' + code + value for each subfield, concatenated in order."""
    return F.array_join(
        F.transform(subfields, lambda s: F.concat(F.lit("$"), s["code"], s["value"])), "")


def first_subfield(subfields: Column, code: str) -> Column:
    """Value of the first subfield with ``code`` (NULL if none)."""
    return F.get(F.filter(subfields, lambda s: s["code"] == F.lit(code)), 0)["value"]


def drop_codes(subfields: Column, codes: list[str]) -> Column:
    """Remove every subfield whose code is in ``codes``, keeping order."""
    return F.filter(subfields, lambda s: ~s["code"].isin(*codes))


def name_key(c: Column) -> Column:
    """Normalised search key: non-word characters (Unicode classes) to spaces,
    lower case, runs of spaces collapsed, trimmed."""
    spaced = F.regexp_replace(c, r"(?U)\W", " ")
    return F.trim(F.regexp_replace(F.lower(spaced), r" +", " "))


def marc_field(tag, ind1=None, ind2=None, data=None, subfields=None) -> Column:
    """Build a FIELD struct from column expressions (missing parts NULL)."""
    def lit_or(x, typ):
        if x is None:
            return F.lit(None).cast(typ)
        return x if isinstance(x, Column) else F.lit(x)
    return F.struct(
        lit_or(tag, "string").alias("tag"),
        lit_or(ind1, "string").alias("ind1"),
        lit_or(ind2, "string").alias("ind2"),
        lit_or(data, "string").alias("data"),
        lit_or(subfields, "array<struct<code:string,value:string>>").alias("subfields"),
    )


def subfield_array(*pairs: tuple[str, Column | str]) -> Column:
    """Literal subfield array from (code, value) pairs."""
    return F.array(*[
        F.struct(F.lit(code).alias("code"),
                 (v if isinstance(v, Column) else F.lit(v)).alias("value"))
        for code, v in pairs
    ])
