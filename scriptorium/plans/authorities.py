"""Authority-file jobs over the field-per-row catalogue export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.columns import first_subfield, name_key
from scriptorium.operators import authorities as A
from scriptorium.operators import records as R
from scriptorium.operators.spelling import close_headings
from scriptorium.plans.catalog import AGENCY, STRUCTURED_ROWS_CTE
from scriptorium.session import materialize
from scriptorium.sources.sinks import write_marcxml
from scriptorium.sources.tables import load_table

# Clock of the authority records' 005 and 008 fields.
AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# The authority file whose headings are classification numbers.
NUMBER_FILE = "153"


def structured_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = R.check_export_columns(load_table(spark, tables_dir, "field_rows"))
    return R.structure_fields(R.resolve_field_rows(rows))


def _candidates(spark, tables_dir) -> DataFrame:
    return A.authority_candidates(structured_rows(spark, tables_dir))


def heading_spelling_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings of one authority file that a single typing error may part, with their uses."""
    heading = name_key(first_subfield(F.col("subfields"), "a"))
    headings = (_candidates(spark, tables_dir).filter(f"auth_tag <> '{NUMBER_FILE}'").select("auth_tag", heading.alias("heading"))
                .filter("heading <> ''").groupBy("auth_tag", "heading").agg(F.count("*").alias("uses")))
    return close_headings(materialize(headings), "auth_tag", "heading", "uses")


def authority_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heading-bearing data fields routed to their authority file."""
    return _candidates(spark, tables_dir).drop("control_number")


def dedupe_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate per (file, fingerprint): last subfields, first position."""
    return A.dedupe_by_fingerprint(_candidates(spark, tables_dir))


def dedupe_by_heading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest heading per file and leading-two-subfield name."""
    return A.dedupe_by_heading(A.dedupe_by_fingerprint(_candidates(spark, tables_dir)))


def clean_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings without foreign subfields, with heading indicators."""
    return A.clean_headings(A.dedupe_by_heading(A.dedupe_by_fingerprint(_candidates(spark, tables_dir))))


def expand_dewey_captions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned headings with Dewey captions split into $j and $h."""
    return A.authority_pipeline(structured_rows(spark, tables_dir))


def authority_records(field_rows: DataFrame, as_of: dt.datetime = AS_OF,
                      agency: str = AGENCY) -> DataFrame:
    """Authority records of every heading surviving the dedupe and cleaning steps."""
    structured = R.structure_fields(R.resolve_field_rows(R.check_export_columns(field_rows)))
    return A.build_authority_records(A.authority_pipeline(structured),
                                     F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"), agency)


def build_authority_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MARC authority records built from the cleaned headings."""
    return authority_records(load_table(spark, tables_dir, "field_rows"))


def catalog_authority_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated authority records of the whole export (see ``export_authorities``)."""
    return authority_records(load_table(spark, tables_dir, "field_rows"))


def export_authorities(spark: SparkSession, tables_dir: str, out_dir: str,
                       as_of: dt.datetime = AS_OF, agency: str = AGENCY) -> None:
    """Write seven MARCXML authority collections, ``auth_tag=<tag>/``, in ord order."""
    records = authority_records(load_table(spark, tables_dir, "field_rows"), as_of, agency)
    write_marcxml(records, out_dir, "auth_tag", "ord", A.AUTHORITY_TAGS)


def heading_usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field rows and distinct records using each (file, fingerprint) heading."""
    return (_candidates(spark, tables_dir)
            .groupBy("auth_tag", "fingerprint")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("control_number").alias("records")))


def approx_heading_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fingerprints per authority file, estimated with HyperLogLog++.

    A relative standard deviation of 0.5 % keeps the estimate well inside a
    5 % error; the sketch is a fixed-size partial aggregate per partition.
    """
    return (_candidates(spark, tables_dir)
            .groupBy("auth_tag")
            .agg(F.approx_count_distinct("fingerprint", 0.005).cast("double").alias("headings_estimate")))


def subject_heading_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k topical headings (650/654 $a) used by the most records.

    The per-heading count is a two-level distinct aggregate; the top k are
    taken with a bounded per-partition heap (TakeOrderedAndProject).
    """
    rows = structured_rows(spark, tables_dir).filter(F.col("tag").isin("650", "654"))
    heading = F.trim(first_subfield(F.col("subfields"), "a"))
    counts = (rows.select("control_number", heading.alias("heading"))
              .filter(F.col("heading").isNotNull())
              .groupBy("heading")
              .agg(F.countDistinct("control_number").alias("records")))
    top = counts.orderBy(F.col("records").desc(), F.col("heading").asc()).limit(k)
    # The window below sees only the k rows kept by the limit.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("records").desc(), F.col("heading").asc())))
    return ranked.select(F.col("rank").cast("int"), "heading", "records")


def authority_heading_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headings of one authority file that read the same once normalised
    (values only, lower case, non-word characters as spaces) but have
    different fingerprints: candidates for merging.

    auth_tag, name, headings (distinct fingerprints), fingerprints (sorted).
    """
    return A.heading_variants(A.dedupe_by_fingerprint(_candidates(spark, tables_dir)))


# --- DuckDB reference SQL ------------------------------------------------------

CANDIDATES_CTE = STRUCTURED_ROWS_CTE + r""",
routed AS (
  SELECT *, CASE WHEN tag IN ('100', '700') THEN '100'
                 WHEN tag IN ('110', '710', '852') THEN '110'
                 WHEN tag = '111' THEN '111'
                 WHEN tag IN ('130', '240', '730', '830') THEN '130'
                 WHEN tag IN ('650', '654') THEN '150'
                 WHEN tag = '751' THEN '151'
                 WHEN tag = '082' THEN '153' END AS auth_tag
  FROM structured WHERE kind = 'data'
),
candidates AS (
  SELECT row_ord AS ord, tag AS source_tag, auth_tag,
         md5(array_to_string(list_sort(list_concat(
             list_transform(subfields, lambda s: trim(s.code)),
             list_transform(subfields, lambda s: trim(s.value)))), '')) AS fingerprint,
         CASE WHEN auth_tag = '130' THEN list_filter(subfields, lambda s: s.code NOT IN ('v', 'n'))
              ELSE subfields END AS subfields,
         control_number
  FROM routed WHERE auth_tag IS NOT NULL
),
by_fingerprint AS (
  SELECT auth_tag, fingerprint, min(ord) AS ord, arg_max(subfields, ord) AS subfields
  FROM candidates GROUP BY auth_tag, fingerprint
),
named AS (
  SELECT auth_tag, fingerprint, ord, s4 AS subfields,
         coalesce(array_to_string(list_transform(s4[1:2], lambda s: s.code || s.value), ''), '') AS name
  FROM (SELECT *, list_filter(subfields, lambda s: s.code != '4') AS s4 FROM by_fingerprint)
),
by_heading AS (
  SELECT auth_tag, arg_min(fingerprint, ord) AS fingerprint, min(ord) AS ord,
         arg_min(subfields, ord) AS subfields
  FROM named GROUP BY auth_tag, name
),
cleaned AS (
  SELECT auth_tag, fingerprint, ord, ' ' AS ind1,
         CASE WHEN auth_tag = '130' THEN '0' ELSE ' ' END AS ind2,
         CASE WHEN auth_tag = '110' THEN list_filter(subfields, lambda s: s.code NOT IN ('4', 'e', 'n', 'j'))
              WHEN auth_tag = '130' THEN list_filter(subfields, lambda s: s.code NOT IN ('v', 'n'))
              WHEN auth_tag IN ('150', '151') THEN list_filter(subfields, lambda s: s.code != '2')
              WHEN auth_tag = '153' THEN list_filter(subfields, lambda s: s.code NOT IN ('2', 'q'))
              ELSE subfields END AS subfields
  FROM by_heading
),
expanded AS (
  SELECT auth_tag, fingerprint, ord, ind1, ind2,
         CASE WHEN auth_tag = '153' AND caption IS NOT NULL THEN list_concat(
                list_filter(subfields, lambda s: s.code != '9'),
                list_transform(list_reverse(string_split(caption, '. ')),
                               lambda p, i: {'code': CASE WHEN i = 1 THEN 'j' ELSE 'h' END, 'value': p}))
              ELSE subfields END AS subfields
  FROM (SELECT *, list_filter(subfields, lambda s: s.code = '9')[1].value AS caption FROM cleaned)
)"""

AUTHORITY_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE} SELECT ord, source_tag, auth_tag, fingerprint, subfields FROM candidates"
DEDUPE_BY_FINGERPRINT_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM by_fingerprint"
DEDUPE_BY_HEADING_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM by_heading"
CLEAN_HEADINGS_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM cleaned"
EXPAND_DEWEY_CAPTIONS_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM expanded"

AUTHORITY_RECORDS_SQL = f"""WITH {CANDIDATES_CTE},
ids AS (
  SELECT *, md5(auth_tag || coalesce(array_to_string(
                list_transform(subfields, lambda s: '$' || s.code || s.value), ''), '')) AS record_id
  FROM expanded
)
SELECT auth_tag, record_id, ord,
       CASE WHEN auth_tag = '153' THEN '00000nw  a2200000n  4500' ELSE '00000nz  a2200000n  4500' END AS leader,
       list_concat(
         [{{'tag': '003', 'ind1': NULL, 'ind2': NULL, 'data': 'XX-ZzLIB', 'subfields': NULL}},
          {{'tag': '005', 'ind1': NULL, 'ind2': NULL, 'data': '20250101000000.0', 'subfields': NULL}},
          {{'tag': '008', 'ind1': NULL, 'ind2': NULL,
            'data': '250101' || CASE WHEN auth_tag = '153' THEN 'aaaaaaba'
                                     WHEN auth_tag = '150' THEN ' ||a|||||a||          ||a|||||| d'
                                     ELSE ' ||a||||a|||          ||a|||||| d' END,
            'subfields': NULL}}],
         CASE WHEN auth_tag = '153' THEN
           [{{'tag': '084', 'ind1': '0', 'ind2': ' ', 'data': NULL,
              'subfields': [{{'code': 'a', 'value': 'ddc'}}, {{'code': 'c', 'value': 'WebDewey'}},
                            {{'code': 'q', 'value': 'XX-ZzLIB'}}, {{'code': 'e', 'value': 'ita'}}]}}]
         ELSE [] END,
         [{{'tag': '040', 'ind1': ' ', 'ind2': ' ', 'data': NULL,
            'subfields': [{{'code': 'a', 'value': 'XX-ZzLIB'}}, {{'code': 'b', 'value': 'ita'}},
                          {{'code': 'c', 'value': 'XX-ZzLIB'}}, {{'code': 'e', 'value': 'reicat'}}]}},
          {{'tag': auth_tag, 'ind1': ind1, 'ind2': ind2, 'data': NULL, 'subfields': subfields}},
          {{'tag': '001', 'ind1': NULL, 'ind2': NULL, 'data': record_id, 'subfields': NULL}}]) AS fields
FROM ids"""

HEADING_USAGE_COUNTS_SQL = f"""WITH {CANDIDATES_CTE}
SELECT auth_tag, fingerprint, count(*)::BIGINT AS rows, count(DISTINCT control_number)::BIGINT AS records
FROM candidates GROUP BY auth_tag, fingerprint"""

SUBJECT_HEADING_TOP_K_SQL = f"""WITH {STRUCTURED_ROWS_CTE},
heads AS (
  SELECT control_number, trim(list_filter(subfields, lambda s: s.code = 'a')[1].value) AS heading
  FROM structured WHERE tag IN ('650', '654')
),
counts AS (
  SELECT heading, count(DISTINCT control_number)::BIGINT AS records
  FROM heads WHERE heading IS NOT NULL GROUP BY heading
)
SELECT (row_number() OVER (ORDER BY records DESC, heading))::INT AS rank, heading, records
FROM counts ORDER BY records DESC, heading LIMIT 20"""

# Exact distinct counts: the estimates must lie within 5 % of these.
HEADING_CARDINALITY_EXACT_SQL = f"""WITH {CANDIDATES_CTE}
SELECT auth_tag, count(DISTINCT fingerprint)::DOUBLE AS headings_estimate FROM candidates GROUP BY auth_tag"""

AUTHORITY_HEADING_VARIANTS_SQL = f"""WITH {CANDIDATES_CTE},
named_heads AS (
  SELECT auth_tag, fingerprint,
         trim(regexp_replace(lower(regexp_replace(
             array_to_string(list_transform(subfields, lambda s: s.value), ' '),
             '[^\\p{{L}}\\p{{N}}_]', ' ', 'g')), ' +', ' ', 'g')) AS name
  FROM by_fingerprint
)
SELECT auth_tag, name, count(*)::BIGINT AS headings, list_sort(list(fingerprint)) AS fingerprints
FROM named_heads WHERE name != '' GROUP BY auth_tag, name HAVING count(*) > 1"""
