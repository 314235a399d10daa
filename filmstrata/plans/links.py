"""Bridge table linking films to their genres, countries and languages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import quoted_names
from filmstrata.plans.silver import is_film, get_latest_rows
from filmstrata.schemas import LIST_FIELDS


def film_list_texts(bronze: DataFrame) -> DataFrame:
    """Unpivot each film's three raw list columns into (id, list_name, text) rows."""
    return (
        get_latest_rows(bronze)
        .filter(is_film())
        .unpivot("id", list(LIST_FIELDS), "list_name", "text")
    )


def build_name_bridge_table(bronze: DataFrame) -> DataFrame:
    """Return one row per film and non-empty list item, with its 1-based position.

    Names are parsed from the raw text to preserve the apostrophes and commas that silver's list parsing drops.
    """
    items = F.posexplode(quoted_names(F.col("text"))).alias("index", "name")
    return (
        film_list_texts(bronze)
        .select("id", "list_name", items)
        .filter(F.col("name") != "")
        .select("id", "list_name", (F.col("index") + 1).alias("position"), "name")
    )
