"""Every writer produces readable documents and reports."""

import csv
import glob
import io
import json
import os
import xml.etree.ElementTree as ET

import pytest

from scriptorium.plans import (authorities, catalog, citations, linking, media, pages,
                               publishers)


def parts(folder):
    files = sorted(p for p in glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8", newline="").read() for p in files)


def tsv_rows(folder, sep="\t"):
    text = parts(folder)
    return list(csv.reader(io.StringIO(text), delimiter=sep))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path)


def test_catalog_export(spark, sf001, out):
    catalog.export_catalog(spark, sf001, out)
    n = 0
    for d in glob.glob(os.path.join(out, "records", "class=*")):
        root = ET.fromstring(parts(d))
        n += len(root)
    assert n == catalog.catalog_marcxml_export(spark, sf001).count()
    warnings = tsv_rows(os.path.join(out, "warnings"))
    assert warnings[0] == ["control_number", "issue"] and len(warnings) > 1
    assert tsv_rows(os.path.join(out, "rejected"))[0] == ["control_number"]


def test_authority_export(spark, sf001, out):
    authorities.export_authorities(spark, sf001, out)
    tags = sorted(os.path.basename(d).split("=")[1] for d in glob.glob(os.path.join(out, "auth_tag=*")))
    assert set(tags) <= {"100", "110", "111", "130", "150", "151", "153"} and tags
    total = sum(len(ET.fromstring(parts(os.path.join(out, f"auth_tag={t}")))) for t in tags)
    assert total == authorities.catalog_authority_export(spark, sf001).count()


def test_tables_and_documents(spark, sf001, out):
    linking.write_author_authority_fill(spark, sf001, os.path.join(out, "authors"))
    rows = tsv_rows(os.path.join(out, "authors"))
    assert rows[0] == ["ID", "CERLid", "CERLnames", "VIAF"]
    assert len(rows) - 1 == linking.author_authority_fill(spark, sf001).count()
    publishers.write_publisher_map(spark, sf001, os.path.join(out, "map"))
    entries = [json.loads(line) for line in parts(os.path.join(out, "map")).splitlines()]
    assert len(entries) == publishers.publisher_map_export(spark, sf001).count()
    assert all(isinstance(e["produzione"], list) for e in entries)
    pages.write_work_list(spark, sf001, os.path.join(out, "work"))
    assert len(tsv_rows(os.path.join(out, "work"))) - 1 == pages.work_list_report(spark, sf001).count()
    citations.write_citations(spark, sf001, os.path.join(out, "cite"))
    text = parts(os.path.join(out, "cite"))
    assert text.count("{{Cite") == citations.render_citations(spark, sf001).count()
    assert "}}\r\n\r\n{{" in text


def test_small_writers(spark, sf001, out):
    linking.write_author_biography_fill(spark, sf001, os.path.join(out, "bio"))
    assert tsv_rows(os.path.join(out, "bio"))[0] == ["ID", "DBIid", "DBInames"]
    pages.write_holdings(spark, sf001, os.path.join(out, "hold"))
    assert len(tsv_rows(os.path.join(out, "hold"))) - 1 == pages.holdings_export(spark, sf001).count()
    pages.write_manuscript_list(spark, sf001, os.path.join(out, "ms"))
    assert tsv_rows(os.path.join(out, "ms"))[0] == ["n", "location", "shelfmark", "flag"]
    citations.write_pnx_quarantine(spark, sf001, os.path.join(out, "q"))
    assert len(tsv_rows(os.path.join(out, "q"))) - 1 == citations.pnx_quarantine(spark, sf001).count()
    media.write_upload_manifest(spark, sf001, os.path.join(out, "m"))
    lines = parts(os.path.join(out, "m")).splitlines()
    assert len(lines) == media.media_upload_manifest(spark, sf001).count()


def test_collections_hold_one_record_per_line(spark, out):
    from scriptorium.sources.sinks import write_marcxml
    # Made-up record with a line break and a control character in a value.
    rows = [("a", 1, None, [("200", "1", " ", None, [("a", "two\nlines\x02 & more")])])]
    records = spark.createDataFrame(rows, "tag string, ord int, leader string, fields array<struct<tag:string,"
                                    "ind1:string,ind2:string,data:string,subfields:array<struct<code:string,value:string>>>>")
    write_marcxml(records, os.path.join(out, "c"), "tag", "ord", ["a", "b"])
    lines = parts(os.path.join(out, "c", "tag=a")).splitlines()
    assert len(lines) == 4 and "two&#10;lines &amp; more" in lines[2]
    assert parts(os.path.join(out, "c", "tag=b")).splitlines() == lines[:2] + lines[3:]
