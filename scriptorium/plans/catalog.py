"""Bibliographic record jobs over the field-per-row catalogue export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.columns import first_subfield, subfield_text
from scriptorium.operators import records as R
from scriptorium.operators.record_parts import record_parts
from scriptorium.operators.graph import follow_parents
from scriptorium.sources.sinks import write_marcxml_parts, write_report
from scriptorium.sources.tables import load_table

AGENCY = "XX-ZzLIB"


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_field_rows(R.check_export_columns(load_table(spark, tables_dir, "field_rows")))


def _assembled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    resolved = _resolved(spark, tables_dir)
    return R.assemble_with_class(resolved), resolved


def resolve_field_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective tag, content and indicators of every kept export row."""
    return _resolved(spark, tables_dir)


def structure_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved row as a leader, control field or data field."""
    return R.structure_fields(_resolved(spark, tables_dir))


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per accepted control number, fields in export order."""
    assembled, _ = _assembled(spark, tables_dir)
    return R.assemble_records(assembled)


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component, host or standalone for every accepted record."""
    assembled, _ = _assembled(spark, tables_dir)
    return R.classify_records(assembled)


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing uniform title / subject warnings and rejected control numbers."""
    return R.audit_records(R.record_flags(_resolved(spark, tables_dir)))


def _normalised_view(spark, tables_dir, fn) -> DataFrame:
    assembled, _ = _assembled(spark, tables_dir)
    return fn(R.assemble_records(assembled)).select("control_number", "leader", "fields")


def normalize_licence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with the standard licence field (music recordings excepted)."""
    return _normalised_view(spark, tables_dir, R.normalize_licence)


def normalize_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with free-access 506 fields replaced by the standard field."""
    return _normalised_view(spark, tables_dir, R.normalize_access)


def normalize_reproduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with the agency code set on electronic-reproduction notes."""
    return _normalised_view(spark, tables_dir, lambda r: R.normalize_reproduction(r, AGENCY))


def catalog_records(field_rows: DataFrame, agency: str = AGENCY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalised classified records, audit rows and resolved rows from an export."""
    resolved = R.resolve_field_rows(R.check_export_columns(field_rows))
    assembled = R.assemble_with_class(resolved)
    accepted = assembled.filter("has_001").select(
        "control_number", "class", "record_id", "leader", "fields")
    records = R.normalize_record_fields(accepted, agency)
    return records, R.audit_records(R.record_flags(resolved)), resolved


def catalog_marcxml_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised, classified bibliographic records ready for MARCXML export."""
    records, _, _ = catalog_records(load_table(spark, tables_dir, "field_rows"))
    return records


def export_catalog(spark: SparkSession, tables_dir: str, out_dir: str, agency: str = AGENCY) -> None:
    """Write one MARCXML collection per record class plus the audit reports.

    ``out_dir/records/class=<class>/`` holds each collection (part files in
    name order), ``out_dir/warnings`` the audit warnings and
    ``out_dir/rejected`` the control numbers rejected at assembly.
    """
    resolved = R.resolve_field_rows(R.check_export_columns(load_table(spark, tables_dir, "field_rows")))
    audit = R.audit_records(R.record_flags(resolved))
    write_marcxml_parts(record_parts(resolved, agency), f"{out_dir}/records", "class")
    write_report(audit.filter("issue != 'rejected'"), f"{out_dir}/warnings", "tsv",
                 order_by=["control_number", "issue"])
    write_report(audit.filter("issue = 'rejected'").select("control_number"),
                 f"{out_dir}/rejected", "tsv", order_by=["control_number"])


def catalog_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per class with warning counts, plus rejected control numbers."""
    return R.quality_summary(R.record_flags(_resolved(spark, tables_dir)))


def record_sizes(resolved: DataFrame) -> DataFrame:
    """control_number, class, n: fields per accepted record after normalisation.

    Counted from per-record aggregates instead of assembled field arrays:
    one 001 is kept, every 540 is dropped and the licence field added
    unless the leader marks music, and qualifying 506 fields collapse to
    one.
    """
    tag = F.col("tag")
    level = F.coalesce(F.col("level"), F.lit(""))
    is_host = level.contains("Host")
    open_506 = (tag == "506") & F.coalesce(
        subfield_text(R.parse_subfields(F.col("content"))).contains(R.OPEN_ACCESS_PHRASE), F.lit(False))
    agg = (resolved.filter(F.col("control_number").isNotNull())
           .groupBy("control_number")
           .agg(F.count(F.when(tag.isNotNull() & (tag != "LDR"), 1)).alias("rows"),
                F.count(F.when(tag == "001", 1)).alias("n001"),
                F.count(F.when(tag == "540", 1)).alias("n540"),
                F.count(F.when(tag == "506", 1)).alias("n506"),
                F.bool_or(open_506).alias("open"),
                F.max_by("content", F.when(tag == "LDR", F.col("row_ord"))).alias("leader"),
                F.bool_or(~is_host & level.contains("Component")).alias("any_component"),
                F.bool_or(is_host).alias("any_host")))
    music = F.coalesce(F.substring("leader", 7, 1) == "j", F.lit(False))
    n = (F.col("rows") - (F.col("n001") - 1) - F.col("n540") + F.when(music, 0).otherwise(1)
         - F.when(F.col("open"), F.col("n506") - 1).otherwise(0))
    return agg.filter(F.col("n001") > 0).select(
        "control_number", R.record_class(F.col("any_component"), F.col("any_host")).alias("class"),
        n.cast("long").alias("n"))


def record_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of fields per record for each class.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    shuffle carries one small sketch per class and partition.
    """
    sizes = record_sizes(_resolved(spark, tables_dir))
    q = (sizes.groupBy("class")
         .agg(F.count(F.lit(1)).alias("records"),
              F.percentile_approx("n", [0.5, 0.9, 0.99], 10000).alias("q")))
    return q.select("class", "records",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"))


def _first_value(tag: str, code: str) -> F.Column:
    """Per record (inside an aggregation): the first ``code`` value of the
    first ``tag`` row, by export order, that has one."""
    value = first_subfield(R.parse_subfields(F.col("content")), code)
    hit = (F.col("tag") == tag) & value.isNotNull()
    return F.min_by(F.when(hit, value), F.when(hit, F.col("row_ord")))


def title_keys(resolved: DataFrame) -> DataFrame:
    """control_number, key: normalised first 245 $a, '|', trimmed first 260 $c,
    for accepted records having both."""
    agg = (resolved.filter(F.col("control_number").isNotNull() & F.col("tag").isin("245", "260", "001"))
           .groupBy("control_number")
           .agg(_first_value("245", "a").alias("title"), _first_value("260", "c").alias("year"),
                F.bool_or(F.col("tag") == "001").alias("has_001")))
    norm = F.trim(F.regexp_replace(F.regexp_replace(F.lower("title"), r"[^\p{L}\p{Nd}]", " "), " +", " "))
    return (agg.filter(F.col("has_001") & F.col("title").isNotNull() & F.col("year").isNotNull())
            .select("control_number", F.concat(norm, F.lit("|"), F.trim("year")).alias("key")))


def duplicate_title_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more records with the same normalised title and year."""
    return (title_keys(_resolved(spark, tables_dir)).groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.array_sort(F.collect_list("control_number")).alias("control_numbers"))
            .filter("records >= 2"))


def host_links(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted control numbers, links): a record's parent is the first $w
    of its first 773 field carrying one, when that names another accepted
    record."""
    accepted = (resolved.filter(F.col("control_number").isNotNull() & (F.col("tag") == "001"))
                .select("control_number").distinct())
    firsts = (resolved.filter(F.col("control_number").isNotNull() & (F.col("tag") == "773"))
              .groupBy("control_number").agg(_first_value("773", "w").alias("parent"))
              .filter(F.col("parent").isNotNull() & (F.col("parent") != F.col("control_number"))))
    links = (firsts.join(accepted, "control_number", "left_semi")
             .join(accepted.select(F.col("control_number").alias("parent")), "parent", "left_semi"))
    return accepted, links


def host_component_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top host and depth of every record, following 773 $w host links."""
    accepted, links = host_links(_resolved(spark, tables_dir))
    return follow_parents(accepted, links, "control_number", "parent")


# --- DuckDB reference SQL, used by the tests to check the jobs above --------

RESOLVED_ROWS_CTE = r"""
resolved AS (
  SELECT row_ord,
         nullif(NumeroDiControllo, '') AS control_number,
         nullif(LivelloBibliografico, '') AS level,
         coalesce(nullif(CodiceCampo, ''), nullif(CodiceCampoOriginale, '')) AS tag,
         CASE WHEN coalesce(nullif(CodiceCampo, ''), nullif(CodiceCampoOriginale, ''))
                   IN ('LDR', '001', '003', '005', '007', '008')
              THEN replace(CASE WHEN Sottocampi IS NULL OR Sottocampi = '' THEN SottocampiOriginali
                                ELSE Sottocampi END, '\', ' ')
              ELSE CASE WHEN Sottocampi IS NULL OR Sottocampi = '' THEN SottocampiOriginali
                        ELSE Sottocampi END END AS content,
         coalesce(nullif(replace(CASE WHEN Indicatore1 IS NULL OR Indicatore1 = ''
                   THEN Indicatore1Originale ELSE Indicatore1 END, '\', ' '), ''), ' ') AS ind1,
         coalesce(nullif(replace(CASE WHEN Indicatore2 IS NULL OR Indicatore2 = ''
                   THEN Indicatore2Originale ELSE Indicatore2 END, '\', ' '), ''), ' ') AS ind2
  FROM field_rows
  WHERE Escludere IS DISTINCT FROM '1'
)"""

RESOLVED_FIELD_ROWS_SQL = f"WITH {RESOLVED_ROWS_CTE} SELECT * FROM resolved"

STRUCTURED_ROWS_CTE = RESOLVED_ROWS_CTE + r""",
structured AS (
  SELECT row_ord, control_number, tag,
         CASE WHEN tag = 'LDR' THEN 'leader'
              WHEN tag IN ('001', '003', '005', '007', '008') THEN 'control'
              ELSE 'data' END AS kind,
         ind1, ind2,
         CASE WHEN tag = 'LDR' OR tag IN ('001', '003', '005', '007', '008') THEN content END AS data,
         CASE WHEN NOT (tag = 'LDR' OR tag IN ('001', '003', '005', '007', '008')) THEN
           list_transform(
             string_split(regexp_replace(coalesce(content, ''), '\$([a-z0-9])', chr(1) || '\1', 'g'), chr(1))[2:],
             lambda p: {'code': substr(p, 1, 1), 'value': substr(p, 2)})
         END AS subfields
  FROM resolved WHERE tag IS NOT NULL
)"""


RECORD_FLAGS_CTE = RESOLVED_ROWS_CTE + r""",
flags AS (
  SELECT control_number,
         coalesce(bool_or(tag = '001'), false) AS has_001,
         CASE WHEN bool_or(coalesce(level, '') NOT LIKE '%Host%' AND coalesce(level, '') LIKE '%Component%')
                   THEN 'component'
              WHEN bool_or(coalesce(level, '') LIKE '%Host%') THEN 'host'
              ELSE 'standalone' END AS class,
         NOT coalesce(bool_or(tag IN ('130', '240')), false) AS no_uniform_title,
         NOT coalesce(bool_or(tag IN ('654', '690', '854')), false) AS no_subject
  FROM resolved WHERE control_number IS NOT NULL GROUP BY control_number
)"""

RECORD_CLASSES_SQL = f"WITH {RECORD_FLAGS_CTE} SELECT control_number, class FROM flags WHERE has_001"

AUDIT_ISSUES_SQL = f"""WITH {RECORD_FLAGS_CTE}
SELECT control_number, 'no_uniform_title' AS issue FROM flags
 WHERE has_001 AND class != 'component' AND no_uniform_title
UNION ALL
SELECT control_number, 'no_subject' FROM flags WHERE has_001 AND class != 'component' AND no_subject
UNION ALL
SELECT control_number, 'rejected' FROM flags WHERE NOT has_001
UNION ALL
SELECT DISTINCT NULL, 'rejected' FROM resolved WHERE control_number IS NULL"""

QUALITY_SUMMARY_SQL = f"""WITH {RECORD_FLAGS_CTE}
SELECT class, count(*)::BIGINT AS records,
       sum(CASE WHEN class != 'component' AND no_uniform_title THEN 1 ELSE 0 END)::BIGINT AS no_uniform_title,
       sum(CASE WHEN class != 'component' AND no_subject THEN 1 ELSE 0 END)::BIGINT AS no_subject
FROM flags WHERE has_001 GROUP BY class
UNION ALL
SELECT 'rejected', count(*)::BIGINT, 0::BIGINT, 0::BIGINT FROM (
  SELECT control_number FROM flags WHERE NOT has_001
  UNION ALL SELECT DISTINCT NULL FROM resolved WHERE control_number IS NULL) r
HAVING count(*) > 0"""

STRUCTURED_FIELDS_SQL = """WITH {cte}
SELECT row_ord, control_number, tag, kind, ind1, ind2, data, subfields FROM structured"""

ASSEMBLED_CTE = """{cte},
numbered AS (
  SELECT *, max(CASE WHEN tag = '001' THEN row_ord END) OVER (PARTITION BY control_number) AS last_001
  FROM structured WHERE control_number IS NOT NULL
),
assembled AS (
  SELECT control_number,
         arg_max(data, row_ord) FILTER (WHERE tag = '001') AS record_id,
         arg_max(data, row_ord) FILTER (WHERE kind = 'leader') AS leader,
         coalesce(list({{'tag': tag,
                         'ind1': CASE WHEN kind = 'data' THEN ind1 END,
                         'ind2': CASE WHEN kind = 'data' THEN ind2 END,
                         'data': data, 'subfields': subfields}} ORDER BY row_ord)
                  FILTER (WHERE kind != 'leader' AND (tag != '001' OR row_ord = last_001)), []) AS fields
  FROM numbered GROUP BY control_number
  HAVING count(*) FILTER (WHERE tag = '001') > 0
),
licensed AS (
  SELECT control_number, record_id, leader,
         CASE WHEN substr(leader, 7, 1) = 'j' THEN list_filter(fields, lambda f: f.tag != '540')
              ELSE list_concat(list_filter(fields, lambda f: f.tag != '540'),
                   [{{'tag': '540', 'ind1': ' ', 'ind2': ' ', 'data': NULL, 'subfields': [
                      {{'code': 'a', 'value': 'Creative Commons Attribution ShareAlike 4.0'}},
                      {{'code': 'f', 'value': 'CC BY-SA 4.0'}}, {{'code': '2', 'value': 'cc'}},
                      {{'code': 'u', 'value': 'https://creativecommons.org/licenses/by-sa/4.0'}}]}}]) END AS fields
  FROM assembled
),
opened AS (
  SELECT control_number, record_id, leader,
         CASE WHEN len(list_filter(fields, lambda f: f.tag = '506' AND contains(
                     array_to_string(list_transform(f.subfields, lambda s: s.value), ' '),
                     'Opera liberamente accessibile'))) > 0
              THEN list_concat(list_filter(fields, lambda f: f.tag != '506'),
                   [{{'tag': '506', 'ind1': '0', 'ind2': ' ', 'data': NULL, 'subfields': [
                      {{'code': 'a', 'value': 'No restrictions on access copy.'}},
                      {{'code': 'f', 'value': 'Unrestricted online access'}},
                      {{'code': '2', 'value': 'star'}}]}}])
              ELSE fields END AS fields
  FROM licensed
),
reproduced AS (
  SELECT control_number, record_id, leader,
         list_transform(fields, lambda f: CASE
           WHEN f.tag = '533' AND contains(array_to_string(list_transform(f.subfields, lambda s: s.value), ' '),
                                           'Electronic reproduction')
           THEN {{'tag': f.tag, 'ind1': f.ind1, 'ind2': f.ind2, 'data': f.data,
                  'subfields': list_concat(
                     list_filter(f.subfields, lambda s, i: i != coalesce(
                         list_position(list_transform(f.subfields, lambda x: x.code), 'c'), 0)),
                     [{{'code': 'c', 'value': 'XX-ZzLIB'}}])}}
           ELSE f END) AS fields
  FROM opened
)"""


def _sql(template: str) -> str:
    """Insert the structured-rows CTE; doubled braces in templates are literal braces."""
    return template.replace("{{", "{").replace("}}", "}").replace("{cte}", STRUCTURED_ROWS_CTE)


STRUCTURED_FIELDS_SQL = _sql(STRUCTURED_FIELDS_SQL)
ASSEMBLED_RECORDS_SQL = _sql("WITH " + ASSEMBLED_CTE + " SELECT control_number, record_id, leader, fields FROM assembled")
NORMALIZED_LICENCE_SQL = _sql("WITH " + ASSEMBLED_CTE + " SELECT control_number, leader, fields FROM licensed")
NORMALIZED_ACCESS_SQL = _sql("WITH " + ASSEMBLED_CTE.replace("FROM licensed\n),\nreproduced", "FROM assembled\n),\nreproduced")
                             + " SELECT control_number, leader, fields FROM opened")
NORMALIZED_REPRODUCTION_SQL = _sql("WITH " + ASSEMBLED_CTE.replace("FROM opened\n)", "FROM assembled\n)")
                                   + " SELECT control_number, leader, fields FROM reproduced")
CATALOG_EXPORT_SQL = _sql("WITH " + ASSEMBLED_CTE + """,
classes AS (""" + RECORD_FLAGS_CTE.split("flags AS (", 1)[1].rsplit(")", 1)[0] + """)
SELECT r.control_number, c.class, r.record_id, r.leader, r.fields
FROM reproduced r JOIN classes c USING (control_number)""")

DUPLICATE_TITLE_GROUPS_SQL = _sql("WITH " + ASSEMBLED_CTE + r""",
keyed AS (
  SELECT control_number,
         list_filter(list_transform(list_filter(fields, lambda f: f.tag = '245'),
                     lambda f: list_filter(f.subfields, lambda s: s.code = 'a')[1].value), lambda v: v IS NOT NULL)[1] AS title,
         list_filter(list_transform(list_filter(fields, lambda f: f.tag = '260'),
                     lambda f: list_filter(f.subfields, lambda s: s.code = 'c')[1].value), lambda v: v IS NOT NULL)[1] AS year
  FROM assembled
)
SELECT trim(regexp_replace(regexp_replace(lower(title), '[^\p{L}\p{Nd}]', ' ', 'g'), ' +', ' ', 'g')) || '|' || trim(year) AS key,
       count(*)::BIGINT AS records, list_sort(list(control_number)) AS control_numbers
FROM keyed WHERE title IS NOT NULL AND year IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2""")
