"""Silver layer: one typed and normalised row per film."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.casts import normalise_text, to_flag, to_int, to_iso_date
from filmstrata.functions.lists import split_list_text
from filmstrata.functions.money import film_profit_percentage
from filmstrata.functions.times import month_name
from filmstrata.operators.latest import latest_per_key
from filmstrata.plans.ledger import RunLedger
from filmstrata.schemas import BRONZE_COLUMNS, SILVER_RENAMES
from filmstrata.sources import folders
from filmstrata.sources.tables import input_path, read_bronze, read_table, write_table

log = logging.getLogger(__name__)

SILVER_TABLE = "silver"

# Deduplication keeps each film's row from the latest load, breaking ties by the greatest raw values.
LOAD_ORDER = ("sample_date",)

# Cleaning function per bronze column. Values in unlisted columns pass through unchanged.
CLEANING_RULES = {
    "adult": to_flag,
    "genres": split_list_text,
    "production_countries": split_list_text,
    "release_date": to_iso_date,
    "runtime": to_int,
    "spoken_languages": split_list_text,
    "status": normalise_text,
    "title": normalise_text,
    "video": to_flag,
    "vote_count": to_int,
}


def filter_rows_with_id(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows with a non-null id, with columns in tie-breaking order."""
    return bronze.select(*BRONZE_COLUMNS).filter(F.col("id").isNotNull())


def get_latest_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze to the latest raw row per id."""
    return latest_per_key(filter_rows_with_id(bronze), ["id"], LOAD_ORDER)


def get_latest_rows_per_load(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze to one raw row per id and load."""
    return latest_per_key(filter_rows_with_id(bronze), ["id", *LOAD_ORDER])


def is_film() -> Column:
    """Check that a raw row has the required fields: a non-null title (which may be empty) and a valid release date."""
    return F.col("title").isNotNull() & to_iso_date(F.col("release_date")).isNotNull()


def clean(df: DataFrame) -> DataFrame:
    """Cast, normalise and rename the bronze columns, and derive the release month, year and profit percentage."""
    typed = df.withColumns(
        {name: rule(F.col(name)) for name, rule in CLEANING_RULES.items()}
    )
    return typed.withColumnsRenamed(SILVER_RENAMES).withColumns(
        {
            "month_name": month_name(F.col("release_date")),
            "year": F.year("release_date"),
            "profit_percentage": film_profit_percentage(
                F.col("budget"), F.col("revenue")
            ),
        }
    )


def build_silver(bronze: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Deduplicate, validate and clean bronze into one row per film, using a single shuffle.

    Required fields are validated after deduplication: an id whose latest row is invalid is
    dropped rather than falling back to an older row. Strings such as 'nan' are treated as null
    only if they are listed in `null_tokens`.
    """
    latest_rows = get_latest_rows(bronze)
    if null_tokens:
        latest_rows = latest_rows.replace(list(null_tokens), None)
    return clean(latest_rows.filter(is_film()))


def store_silver(bronze: DataFrame, folder: str) -> DataFrame:
    """Build silver, write it to `folder` (overwriting any existing table), and return the written table."""
    films = write_table(build_silver(bronze), folder, SILVER_TABLE)
    log.info("silver has %d films after cleaning", films.count())
    return films


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver on the fly from the bronze input in `data_dir`, or read the table a catalogue run wrote there.

    Deduplication breaks ties on all columns, so building silver reads and shuffles every column.
    When running several reports, prefer a stored silver table so each one benefits from column pruning.
    """
    if folders.exists(spark, input_path(data_dir, "movies_bronze")):
        return build_silver(read_bronze(spark, data_dir))
    if SILVER_TABLE in RunLedger(spark, data_dir).finished:
        return read_table(spark, data_dir, SILVER_TABLE)
    raise FileNotFoundError(
        f"{data_dir} holds neither a bronze input table nor a finished silver table"
    )
