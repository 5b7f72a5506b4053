"""Dump files read by byte ranges equal the same files read whole."""

import contextlib
import os
import re
import urllib.parse

import pytest

from scriptorium.sources import dump_files, stored
from scriptorium.sources.tables import load_table


@contextlib.contextmanager
def small_ranges(spark):
    """Ranges of 150 bytes: smaller than a record."""
    sizes = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _write(folder, files):
    for name, content in files:
        os.makedirs(os.path.dirname(folder / name), exist_ok=True)
        (folder / name).write_bytes(content)


def _rows(df, folder):
    """Rows with the file's name in place of its address."""
    clean = lambda file: os.path.relpath(urllib.parse.unquote(re.sub("^file:/+", "/", file)), folder) if ":" in file else file
    return sorted((clean(r.file), *tuple(r)[1:]) for r in df.collect())


@pytest.mark.parametrize("prefix, whole, ranged", [
    ("dumps/unimarc/", stored.read_marc_binary, dump_files.read_marc_files),
    ("dumps/marcxml/", stored.read_marcxml, dump_files.read_marcxml_files)])
def test_ranges_give_the_records_of_whole_files(spark, odd, tmp_path, prefix, whole, ranged):
    files = load_table(spark, odd, "stored_files").filter(f"startswith(path, '{prefix}')").dropDuplicates(["path"]).limit(3)
    kept = [(r.path, bytes(r.content)[:6000]) for r in files.collect()]  # each file's last record is cut
    _write(tmp_path, kept)
    same = spark.createDataFrame(kept, "path string, content binary")
    want, want_aside = (_rows(part, tmp_path) for part in whole(same, prefix))
    with small_ranges(spark):
        records, aside = (_rows(part, tmp_path) for part in ranged(spark, f"{tmp_path}/{prefix}"))
        assert spark.read.text(f"{tmp_path}/{prefix}").rdd.getNumPartitions() > 20
    assert records == want and len(records) > 10
    if prefix == "dumps/unimarc/":
        assert aside == want_aside


def test_marcxml_forms(spark, tmp_path):
    # Made-up records: prefixes, attributes, a broken record and one that names the tag in its text.
    body = '<m:controlfield tag="001">{}</m:controlfield>'.format
    _write(tmp_path, [("a.xml", (
        f'<m:collection xmlns:m="u"><m:record>{body(1)}</m:record>\n<m:record type="B">{body("2 &gt; è")}</m:record>'
        f"<record><leader></record><m:record>{body('record>')}</m:record><m:record>{body(5)}</m:record></m:collection>").encode())])
    with small_ranges(spark):
        records, aside = dump_files.read_marcxml_files(spark, str(tmp_path))
        assert [(r.record_ord, r.record_id) for r in records.orderBy("record_ord").collect()] == [(1, "1"), (2, "2 > è"), (5, "5")]
        assert [r.record_ord for r in aside.orderBy("record_ord").collect()] == [3, 4]
