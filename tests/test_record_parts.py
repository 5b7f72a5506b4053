"""Records in parts hold what the assembled records hold."""

import glob
import xml.etree.ElementTree as ET
from itertools import groupby

import pytest

from scriptorium.operators import records as R
from scriptorium.operators.record_parts import record_parts
from scriptorium.plans import catalog
from scriptorium.sources.sinks import write_marcxml, write_marcxml_parts
from scriptorium.sources.tables import load_table


@pytest.mark.parametrize("part_rows", [3, 10_000])
def test_parts_make_up_the_records(spark, odd, part_rows):
    parts = record_parts(R.resolve_field_rows(load_table(spark, odd, "field_rows")), catalog.AGENCY, part_rows)
    rows = parts.orderBy("control_number", "part").collect()
    assert max(len(r.fields) for r in rows) <= part_rows + 2  # two fields may be added
    got = {}
    for number, own in groupby(rows, lambda r: r.control_number):
        own = list(own)
        assert [r.starts for r in own] == [True] + [False] * (len(own) - 1) and [r.ends for r in own][::-1] == [True] + [False] * (len(own) - 1)
        got[number] = (own[0]["class"], own[0].leader, [f for r in own for f in r.fields])
    want = {r.control_number: (r["class"], r.leader, r.fields) for r in catalog.catalog_marcxml_export(spark, odd).collect()}
    assert got == want


def _collection(path):
    """The records of a collection as plain lists; white space between elements doesn't count."""
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*")))
    return [[(e.tag, e.attrib, e.text, [(s.attrib, s.text) for s in e]) for e in record] for record in ET.fromstring(text)]


def test_written_parts_are_one_collection(spark, odd, tmp_path):
    resolved = R.resolve_field_rows(load_table(spark, odd, "field_rows"))
    write_marcxml_parts(record_parts(resolved, catalog.AGENCY, 5), str(tmp_path / "parts"), "class")
    write_marcxml(catalog.catalog_marcxml_export(spark, odd), str(tmp_path / "whole"), "class", "control_number")
    for kind in ("standalone", "host", "component"):
        assert _collection(tmp_path / "parts" / f"class={kind}") == _collection(tmp_path / "whole" / f"class={kind}")
