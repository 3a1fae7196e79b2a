"""Schools and districts from a school directory, and the school of each property.

The directory has (school_id, school_name, district_name, school_level, rating,
address, zip_code). Stored rows are kept as they are: loading again only adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.operators.merge import insert_missing

SCHOOL_COLUMNS = ("school_id", "school_name", "district_name", "school_level", "rating", "address", "zip_code")


def load_directory(directory: DataFrame, zips: DataFrame, properties: DataFrame,
                   stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The tables school_districts, schools and property_schools, with what ``stored`` lacks added.

    A school is loaded if its ZIP code is; of several with one name, the one
    with the lowest id. A property gets the school with the lowest id in its
    ZIP code, else the directory's first school if that was loaded.
    """
    directory = directory.select(*SCHOOL_COLUMNS)
    districts = directory.select("district_name").distinct()
    loadable = directory.join(zips.select("zip_code").distinct(), "zip_code", "left_semi").select(*SCHOOL_COLUMNS)
    known = stored["schools"] if stored else loadable.limit(0)
    schools = insert_missing(known, loadable, ["school_name"], "school_id").drop("is_new")
    links = property_schools(properties, schools, directory)
    if stored:
        districts = stored["school_districts"].select("district_name").union(districts).distinct()
        linked = stored["property_schools"]
        links = linked.unionByName(links.join(linked, ["address", "zip_code"], "left_anti"))
    return {"school_districts": districts, "schools": schools, "property_schools": links}


def property_schools(properties: DataFrame, schools: DataFrame, directory: DataFrame) -> DataFrame:
    """(address, zip_code, school_name) of each property that has a school."""
    nearest = schools.groupBy("zip_code").agg(F.min_by("school_name", "school_id").alias("school_name"))
    first_id = directory.agg(F.min("school_id")).first()[0]
    fallback = schools.filter(F.col("school_id") == F.lit(first_id)).select("school_name").first()
    return (properties.select("address", "zip_code").join(nearest, "zip_code", "left")
            .select("address", "zip_code", F.coalesce("school_name", F.lit(fallback and fallback[0]).cast("string")).alias("school_name"))
            .filter("school_name IS NOT NULL"))


def linked_schools(schools: DataFrame, links: DataFrame) -> DataFrame:
    """Each loaded school with the number of properties linked to it."""
    linked = links.groupBy("school_name").agg(F.count(F.lit(1)).alias("linked_properties"))
    return schools.join(linked, "school_name", "left").select(
        "school_name", "district_name", "school_level", "rating", "address", "zip_code",
        F.coalesce("linked_properties", F.lit(0)).cast("long").alias("linked_properties"))
