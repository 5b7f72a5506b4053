"""Citing, linking, comparing and reconciling catalogue records (all records are made up for the tests)."""

import pytest

from scriptorium.operators import collection as C
from scriptorium.plans import collection
from scriptorium.schemas import FIELDS_DDL


def field(tag, *subfields):
    return (tag, " ", " ", None, list(subfields))


def records(spark, *rows):
    return spark.createDataFrame(
        [(n, kind, n, leader, fields) for n, kind, leader, fields in rows],
        f"control_number string, class string, record_id string, leader string, fields {FIELDS_DDL}")


def test_citations_credit_everyone_and_name_the_host(spark):
    people = [field("100", ("a", "Rossi, Ada")), field("700", ("a", "Bo, Lia"), ("4", "edt")),
              field("700", ("a", "Neri, Ugo"), ("4", "trl")), field("700", ("a", "Omero")),
              field("700", ("a", "Left Out"), ("4", "ctb"))]
    imprint = field("260", ("a", "Milano"), ("b", "Prova"), ("c", "1901"))
    title, host = field("245", ("a", "Saggio")), field("773", ("t", "Rivista"))
    got = {r.control_number: r.wikitext.split("\r\n") for r in C.cite_records(records(
        spark, ("1", "standalone", None, people + [imprint, title, host]), ("2", "component", None, people + [title, host]),
        ("3", "host", None, []))).collect()}
    assert got["1"] == ["{{Cite book", "| publisher = Prova", "| last = Rossi", "| first = Ada", "| coauthors = Omero",
                        "| others = Lia Bo (ed.), Ugo Neri (trans.)", "| title = Saggio", "| location = Milano",
                        "| date = 1901", "}}"]
    assert got["2"] == ["{{Cite journal", "| last = Rossi", "| first = Ada",
                        "| coauthors = Omero, Lia Bo (ed.), Ugo Neri (trans.)", "| title = Saggio",
                        "| journal = Rivista", "}}"]
    assert got["3"] == ["{{Cite book", "}}"]


def test_only_unambiguous_names_are_linked_and_once(spark):
    index = spark.createDataFrame([("rossi ada", 1, "A1"), ("rossi ada", 2, "A1"), ("bo lia", 1, "B1"), ("bo lia", 1, "B2")],
                                  "key string, rank int, authority_id string")
    before = records(spark, ("1", "host", None, [field("100", ("a", "Rossi, Ada")), field("700", ("a", "Bo, Lia")),
                                                 field("700", ("b", "no name")), field("245", ("a", "Rossi, Ada"))]))
    candidates = C.name_candidates(before, index)
    once = C.add_authority_ids(before, candidates)
    fields = once.first().fields
    assert [[tuple(s) for s in f.subfields] for f in fields] == [
        [("a", "Rossi, Ada"), ("0", "A1")], [("a", "Bo, Lia")], [("b", "no name")], [("a", "Rossi, Ada")]]
    assert C.add_authority_ids(once, candidates).collect() == once.collect()


def test_changes_name_the_tags_that_differ(spark):
    a, b, c = field("100", ("a", "x")), field("245", ("a", "y")), field("245", ("a", "z"))
    before = records(spark, ("1", "host", "L", [a, b, c]), ("2", "host", "L", [a]), ("3", "host", "L", [a, b]),
                     ("4", "host", "L", [a]))
    after = records(spark, ("1", "host", "L", [a, c, b]), ("3", "host", "L", [b, a]), ("4", "host", "M", [a, b]),
                    ("5", "host", "L", [a]))
    got = {r.control_number: (r.status, r.tags) for r in C.compare_records(before, after).collect()}
    assert got == {"1": ("changed", ["245"]), "2": ("withdrawn", None), "4": ("changed", ["245", "LDR"]), "5": ("new", None)}


def test_objects_are_found_in_all_three_places(spark):
    resolved = spark.createDataFrame([
        ("n1", "001", "n1"), ("n1", "856", "$uhttp://x.example/v?pid=PD1&a=b$uhttp://x.example/?q=1&pid=PD2#p"),
        ("n1", "856", "$uhttp://x.example/v?pid=PD1"), ("n2", "856", "$uhttp://x.example/v?pid=PD9")],
        "control_number string, tag string, content string")
    files = spark.createDataFrame([("objects/PD1/mets.xml",), ("objects/PD1/img/1.jpg",), ("objects/PD3/img/mets.xml",),
                                   ("objects/PD4/",), ("objects/PDx/1",)], "path string")
    pages = spark.createDataFrame([("PD2",), ("ix1",)], "id string")
    got = sorted(tuple(r) for r in C.reconcile_objects(resolved, files, pages).collect())
    assert got == [("PD1", 1, False, True, 1), ("PD2", 1, True, False, 0), ("PD3", 0, False, False, 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_cover_the_catalogue(spark, request, tables):
    tdir = request.getfixturevalue(tables)
    from scriptorium.plans.catalog import catalog_marcxml_export
    n = catalog_marcxml_export(spark, tdir).count()
    assert collection.catalog_citation_export(spark, tdir).count() == n
    assert collection.catalog_name_linking(spark, tdir).count() == n
    changes = {r.status: r["count"] for r in collection.catalog_changes_export(spark, tdir).groupBy("status").count().collect()}
    assert changes.get("changed", 0) + changes.get("new", 0) <= n
    assert collection.digital_collection_reconciliation(spark, tdir).filter("catalogue_records is null or files is null").isEmpty()
