"""Upload file names, routes and archive descriptions on small rows."""

from pyspark.sql import functions as F


def test_file_names(spark):
    from scriptorium.operators.media import archive_filename, book_filename, photo_filename
    df = spark.createDataFrame([("Rossi, Anna : ed.", "Vite <de'> [santi]? | {x}", "1650", "0001.jpg", "Roma", "P1"),
                                (None, "T" * 300, "1700", "0002.jpg", None, "P2")],
                               "a string, t string, y string, b string, p string, pid string")
    rows = df.select(book_filename(F.col("a"), F.col("t"), F.col("y"), F.col("b")).alias("book"),
                     photo_filename(F.lit("Studio"), F.col("t"), F.col("p"), F.col("y"), F.col("pid")).alias("photo"),
                     archive_filename(F.col("a"), F.col("t"), F.col("y")).alias("arch")).collect()
    assert rows[0].book == "Rossi - Vite de' santi  x, 1650 - 0001.jpg"
    assert rows[0].photo == "Studio - Vite de' santi  x (Roma, 1650) - P1"
    assert rows[0].arch == "Rossi - Vite de' santi?  x, 1650"
    assert rows[1].book == "T" * 300 + ", 1700 - 0002.jpg"
    assert rows[1].arch.startswith("AAVV - TTT")


def test_routes(spark):
    from scriptorium.operators.media import route
    req = spark.createDataFrame([("P1",), ("P2",), ("P3",), (None,)], "pid string")
    meta = spark.createDataFrame([("P1", "A title", True), ("P2", " ", False)],
                                 "pid string, title string, in_archive boolean")
    got = {r.pid: (r.route, r.warning) for r in route(req, meta).collect()}
    assert got == {"P1": ("archive", None), "P2": ("upload", "empty title"), "P3": ("missing_metadata", None)}


def test_archive_rewrite(spark):
    from scriptorium.operators.media import rewrite_archive_description
    text = "{{Book\n|Author=Verdi, Giuseppe (1813-1901)\n|Title=X\n|Source={{IA|abc}}\n}}\n"
    df = spark.createDataFrame([(text, "PD1")], "d string, pid string")
    out = df.select(rewrite_archive_description(F.col("d"), F.col("pid"))).first()[0]
    assert "|Author=Giuseppe Verdi\n" in out
    assert "{{IA|abc}} PD1" in out
    assert out.endswith("[[Category:Giuseppe Verdi]]\n")


def test_archive_rewrite_keeps_special_characters(spark):
    from scriptorium.operators.media import rewrite_archive_description
    df = spark.createDataFrame([("{{IA|x1}}\n|Author=Ka$ha, Ugo\n", "P$1")], "d string, p string")
    text = df.select(rewrite_archive_description(F.col("d"), F.col("p"))).first()[0]
    assert "|Author=Ugo Ka$ha" in text and "{{IA|x1}} P$1" in text


def test_photo_and_book_uploads(spark):
    from scriptorium.operators.media import upload_manifest
    # Made-up metadata: a photograph (leader type k) taken elsewhere than where it was published, and a book.
    meta = spark.createDataFrame([
        ("P1", "Ponte", "Ponte", "ita", "Ada Neri", "Milano", "Studio", "1990", ["Ponti"], ["Architettura", "Fiumi"], "1965", "Pavia",
         "stampa", "10 cm", ["Nota"], "00000nkm  2200000", False),
        ("P2", "Vite", "Vite dei santi", "lat", "Rossi, Anna", "Roma", "Orsa", "1650", [], ["Santi"], None, None, None, None, [], "00000nam  2200000", False)],
        "pid string, title string, full_title string, language string, author string, place string, publisher string, year string, "
        "subjects array<string>, subject_tree array<string>, fixed_year string, geographic_name string, medium string, dimensions string, "
        "notes array<string>, leader string, in_archive boolean")
    requests = spark.createDataFrame([("r", 1, "P1", "f1", "primo"), ("r", 2, "P2", "f2", None)], "file string, line int, pid string, fid string, note string")
    resolved = spark.createDataFrame([("r", 1, "P1", "a/1.jpg", "exact"), ("r", 2, "P2", "b/2.jpg", "exact")],
                                     "file string, line int, pid string, resolved string, status string")
    photo, book = upload_manifest(resolved, requests, meta, "Studio Blu").orderBy("line").collect()
    assert photo.filename == "Studio Blu - Ponte (Pavia, 1965) - P1" and photo.kind == "photo"
    assert "|depicted place=Pavia\n|date=1965\n" in photo.description
    assert photo.description.endswith("}}\n[[Category:Ponti]]\n[[Category:Architettura]]\n[[Category:Fiumi]]")
    assert book.filename == "Rossi - Vite, 1650 - 2.jpg" and book.description.endswith("}}\n[[Category:Santi]]")
    assert "|City=Roma\n|Language=lat\n|Description=\n|Source=P2\n" in book.description
