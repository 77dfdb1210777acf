"""Category label upkeep: listing, lookup, label updates, translation back-fill
and JSON export, as batch table jobs.

The category table has the key ``product_category_name`` and English and
French labels. Updates never insert rows; new versions are written to a fresh
location and published in one step (see :class:`mercato.store.TableStore`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import slug_to_words, words_to_slug
from mercato.operators.joins import small_side

KEY = "product_category_name"
EN = "product_category_name_english"
FR = "product_category_name_french"
CATEGORY_COLUMNS = [KEY, EN, FR]


def with_french(categories: DataFrame) -> DataFrame:
    """The three label columns; a table without French labels gets NULLs."""
    if FR not in categories.columns:
        categories = categories.withColumn(FR, F.lit(None).cast("string"))
    return categories.select(*CATEGORY_COLUMNS)


def list_categories(categories: DataFrame) -> DataFrame:
    """Categories with an English label, sorted by it (code point order),
    ties by key."""
    return (with_french(categories).where(F.col(EN).isNotNull())
            .orderBy(F.col(EN).asc(), F.col(KEY).asc()))


def lookup(categories: DataFrame, keys: DataFrame, key_col: str = "cat") -> DataFrame:
    """Category records whose key equals one of ``keys`` exactly (semi join)."""
    wanted = keys.select(F.col(key_col).alias(KEY)).distinct()
    return with_french(categories).join(wanted, KEY, "left_semi")


def apply_label_updates(categories: DataFrame, updates: DataFrame
                        ) -> tuple[DataFrame, DataFrame]:
    """Set the French label of existing keys to the latest requested value.

    ``updates`` has ``cat``, ``fr`` and ``seq`` (higher is later). Returns
    (new table, rejected updates): updates whose key matches no category
    exactly are rejected and never inserted.
    """
    cats = with_french(categories)
    keys = cats.select(F.col(KEY).alias("cat"))
    rejected = updates.join(keys, "cat", "left_anti").select("cat", "fr", "seq")
    latest = (updates.groupBy("cat").agg(F.max_by("fr", "seq").alias("__fr"))
              .withColumnRenamed("cat", KEY))
    new = (cats.join(latest.withColumn("__hit", F.lit(True)), KEY, "left")
           .select(KEY, EN, F.when(F.col("__hit"), F.col("__fr")).otherwise(F.col(FR)).alias(FR)))
    return new, rejected


def fill_missing_translations(categories: DataFrame, glossary: DataFrame) -> DataFrame:
    """Fill NULL French labels by translating the English label.

    The English slug is turned into words (underscores to spaces) and looked
    up exactly in the glossary (``text_en`` -> ``text_fr``); the French words
    are turned back into a slug. Unknown texts, NULL English labels, empty and
    already set French labels stay as they are, so a second run changes
    nothing.
    """
    cats = with_french(categories)
    gl = small_side(glossary.select(F.col("text_en").alias("__en"),
                                    F.col("text_fr").alias("__fr")).distinct())
    todo = F.col(FR).isNull() & F.col(EN).isNotNull()
    joined = cats.join(gl, todo & (slug_to_words(F.col(EN)) == F.col("__en")), "left")
    return joined.select(KEY, EN, F.coalesce(F.col(FR), words_to_slug(F.col("__fr"))).alias(FR))


def categories_as_json(categories: DataFrame) -> DataFrame:
    """``product_category_name`` and the record as a JSON object, NULL labels
    kept as JSON null."""
    cats = with_french(categories)
    return cats.select(KEY, F.to_json(F.struct(*CATEGORY_COLUMNS),
                                      {"ignoreNullFields": "false"}).alias("json"))


def untranslated_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories in use whose key is missing from the category table, or
    whose English label is NULL, with their number of products."""
    used = (products.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n_products")))
    labelled = categories.where(F.col(EN).isNotNull()).select(KEY).distinct()
    return used.join(labelled, KEY, "left_anti").select(KEY, "n_products")
