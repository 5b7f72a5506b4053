"""Nested types shared by the record, authority and citation jobs."""

from pyspark.sql import types as T

SUBFIELD = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("value", T.StringType()),
])
SUBFIELDS = T.ArrayType(SUBFIELD)

# One MARC field: control fields carry ``data``; data fields carry
# indicators and ordered, repeatable subfields.
FIELD = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("ind1", T.StringType()),
    T.StructField("ind2", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("subfields", SUBFIELDS),
])
FIELDS = T.ArrayType(FIELD)

FIELD_DDL = ("struct<tag:string,ind1:string,ind2:string,data:string,"
             "subfields:array<struct<code:string,value:string>>>")
FIELDS_DDL = f"array<{FIELD_DDL}>"
SUBFIELDS_DDL = "array<struct<code:string,value:string>>"
