"""Loading a school directory: which schools are loaded, and which school a property gets."""

from __future__ import annotations

from hearthline import jobs
from hearthline.plans import schools
from hearthline.sources.tables import read_table

DIRECTORY = "school_id long, school_name string, district_name string, school_level string, rating decimal(3,1), address string, zip_code string"


def test_directory_rules(spark):
    # Made-up schools: one without a loaded ZIP code, one entered twice, two in one ZIP code.
    rows = [(1, "Oak", "East", "High", None, None, "00001"), (2, "Elm", "East", "High", None, None, "00002"),
            (3, "Ash", "West", "Middle", None, "2 Ash St", "00002"), (4, "Oak", "West", "High", None, None, "00003"),
            (5, "Fir", "North", "High", None, None, "99999")]
    directory = spark.createDataFrame(rows, DIRECTORY)
    zips = spark.createDataFrame([("00001",), ("00002",), ("00003",), ("00004",)], "zip_code string")
    homes = spark.createDataFrame([("a", "00001"), ("b", "00002"), ("c", "00003"), ("d", "00004")], "address string, zip_code string")
    tables = schools.load_directory(directory, zips, homes)
    assert sorted(r[0] for r in tables["school_districts"].collect()) == ["East", "North", "West"]
    assert sorted(r.school_id for r in tables["schools"].collect()) == [1, 2, 3]
    links = {r.address: r.school_name for r in tables["property_schools"].collect()}
    assert links == {"a": "Oak", "b": "Elm", "c": "Oak", "d": "Oak"}
    again = schools.load_directory(directory, zips, homes, tables)
    assert all(sorted(again[name].collect(), key=str) == sorted(tables[name].select(again[name].columns).collect(), key=str) for name in tables)
    # The directory's first school has no loaded ZIP code, so there is no fallback.
    fewer = schools.load_directory(directory, zips.filter("zip_code > '00001'"), homes)
    links = {r.address: r.school_name for r in fewer["property_schools"].collect()}
    assert links == {"b": "Elm", "c": "Oak"}


def test_seeded_load_links_every_property(spark, sf0001, tmp_path):
    root = str(tmp_path / "schools")
    first = sorted(jobs.load_schools_seeded(spark, sf0001, root).collect(), key=str)
    directory = {r.school_id: r for r in read_table(spark, sf0001, "school_directory").collect()}
    zips = {r.zip_code for r in jobs.load_zip_codes(spark, sf0001).collect()}
    loaded = {}
    for school in sorted((s for s in directory.values() if s.zip_code in zips), key=lambda s: s.school_id):
        loaded.setdefault(school.school_name, school)
    by_zip, counts = {}, dict.fromkeys(loaded, 0)
    for school in loaded.values():
        by_zip.setdefault(school.zip_code, school.school_name)
    start = directory[min(directory)]
    fallback = start.school_name if start in loaded.values() else None
    for home in jobs.load_properties(spark, sf0001).select("zip_code").collect():
        if name := by_zip.get(home.zip_code, fallback):
            counts[name] += 1
    assert {r.school_name: r.linked_properties for r in first} == counts and sum(counts.values()) > 0
    assert sorted(jobs.load_schools_seeded(spark, sf0001, root).collect(), key=str) == first
