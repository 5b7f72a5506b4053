"""Revision and publisher jobs against DuckDB reference SQL, plus small cases."""

import datetime as dt

import pytest


REV_SCHEMA = ("site string, title string, page_ord long, revid long, ts timestamp, user string, "
              "userhidden boolean, sha1 string, size long")


def _rev(revid, minute, user, sha1, size, hidden=False, page=1):
    return ("https://a.example.org", "P", page, revid, dt.datetime(2020, 1, 1, 0, minute), user,
            hidden, sha1, size)


def test_geocode_default_point(spark):
    from scriptorium.operators.publishers import geocode
    pubs = spark.createDataFrame([(1, "Tip. Nessuno", "Via Roma 1", "20100", "Milano")],
                                 "row_ord long, Editore string, Indirizzo string, CAP string, Comune string")
    gaz = spark.createDataFrame([("Via Roma, 20100, Milano", 0.0, 45.0)],
                                "address string, longitude double, latitude double")
    r = geocode(pubs, gaz).collect()[0]
    assert (r.longitude, r.latitude, r.source) == (9.2, 45.4, "default")
