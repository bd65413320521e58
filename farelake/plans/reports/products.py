"""Average price by brand, computed from the nested JSON pages of a product catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from farelake.functions import strict_json
from farelake.functions.money import round_to_cents
from farelake.sources.tables import read_table
from farelake.storage import new_scratch_path

DEFAULT_FIELDS = ("brand", "price")
MISSING_VALUE = "N/A"


def extract_product_fields(
    pages_df: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return one row per product, with each of ``fields`` as a variant column.

    Malformed pages are skipped entirely. A missing key becomes ``"N/A"``, while an explicit null stays null.
    """
    schema = StructType([StructField(name, VariantType()) for name in fields])
    products = strict_json.parse_object_array(
        F.col("json_text"), f"struct<{schema.toDDL()}>", member="products"
    )
    products_df = pages_df.select(F.explode(products).alias("product")).dropna()
    default = F.lit(MISSING_VALUE).cast("variant")
    return products_df.select(
        *(F.coalesce(F.col("product")[name], default).alias(name) for name in fields)
    )


def save_product_fields(
    pages_df: DataFrame, output_path: str, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Overwrite ``output_path`` with the selected product fields as JSON Lines, and read them back."""
    products_df = extract_product_fields(pages_df, fields)
    products_df.write.json(output_path, mode="overwrite")
    return pages_df.sparkSession.read.schema(products_df.schema).json(output_path)


def average_price_by_brand(products_df: DataFrame) -> DataFrame:
    """Return each brand's average price, computed in decimal and rounded to cents, highest first.

    Prices that are not JSON numbers are ignored.
    """
    price = strict_json.variant_to_number(F.col("price"), "decimal(34,14)")
    return (
        products_df.groupBy(F.col("brand").cast("string").alias("brand"))
        .agg(round_to_cents(F.avg(price)).alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"))
    )


def product_avg_price(
    spark: SparkSession, tables: str, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Save the selected fields of every product, and rank the brands by average price."""
    pages_df = read_table(spark, tables, "product_pages")
    return average_price_by_brand(
        save_product_fields(pages_df, new_scratch_path(spark, "products"), fields)
    )
