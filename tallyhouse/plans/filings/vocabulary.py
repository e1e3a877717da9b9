"""Usage statistics for tags and measures, and mapping of filers' labels to canonical ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tallyhouse.functions import text, variant
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.filings.revenue import PRODUCT_KEY
from tallyhouse.plans.filings.views import read_facts
from tallyhouse.session import checkpoint

# 2^13 registers per sketch give a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13


def estimate_tag_usage(facts: DataFrame) -> DataFrame:
    """Count facts and estimate distinct filers and filings per tag and year.

    A null year marks the rollup across all years. It merges the yearly HyperLogLog sketches, so
    each fact is aggregated only once.
    """

    def hll_sketch_sql(column: str) -> str:
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hash_sql}, {_HLL_LG_CONFIG_K})"

    yearly_sketches = (
        facts.filter("tag IS NOT NULL AND period_end_date IS NOT NULL")
        .groupBy("tag", expr("bigint(year(period_end_date)) AS period_year"))
        .agg(
            expr("count(*) AS facts"),
            expr(f"{hll_sketch_sql('cik')} AS filers"),
            expr(f"{hll_sketch_sql('adsh')} AS filings"),
        )
    )
    return yearly_sketches.groupingSets(
        [["tag", "period_year"], ["tag"]], "tag", "period_year"
    ).agg(
        expr("sum(facts) AS fact_count"),
        expr("hll_sketch_estimate(hll_union_agg(filers)) AS approx_filers"),
        expr("hll_sketch_estimate(hll_union_agg(filings)) AS approx_filings"),
    )


def find_frequent_measures(facts: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the lowercased measure descriptions used by at least ``min_share`` of the facts.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    measures = facts.selectExpr("trim(lower(measure_description)) AS measure")
    counts = measures.filter("measure != ''").groupBy("measure").count()
    min_count = counts.selectExpr(f"sum(count) * {float(min_share)}D").scalar()
    return counts.filter(col("count") >= min_count).withColumnRenamed(
        "count", "approx_count"
    )


def harmonise_labels(facts: DataFrame, min_filers: int = 3) -> DataFrame:
    """Map each raw measure description and product label to a canonical ``common_label``.

    A ``common_label`` identifies one series, so different products never share it. ``kind`` is
    'measure' or 'product', and ``rule`` records how the label was matched:

    - 'same': the label is the most frequent in its group.
    - 'spelling': the labels differ only in case, whitespace or punctuation.
    - 'tag': both measures are most often filed under the same tag, e.g. 'Revenues' and 'Net sales'.

    ``category`` allows products to be compared across companies. It is the longest suffix of the
    product label that at least ``min_filers`` filers use as a label, e.g. 'Teas' for 'Acme Teas',
    or null if there is none.

    The facts are scanned once; later steps use the much smaller table of labels.
    """
    product_sql = variant.as_text("metadata", PRODUCT_KEY)
    unpivot_sql = (
        f"stack(2, 'measure', measure_description, tag, 'product', {product_sql}, cik)"
    )
    spelling_sql = f"coalesce(nullif(array_join({text.words('label')}, ' '), ''), label) AS spelling"
    # The context column holds the tag for measures and the filer's CIK for products.
    label_usage = checkpoint(
        facts.selectExpr(f"{unpivot_sql} AS (kind, label, context)")
        .filter("label IS NOT NULL")
        .groupBy("kind", "label", "context")
        .agg(expr("count(*) AS facts"))
        .selectExpr("*", spelling_sql)
    )
    labels = label_usage.groupBy("kind", "label", "spelling").agg(
        expr("sum(facts) AS fact_count")
    )
    for mapping in _map_measures_to_tags(label_usage), _map_products_to_categories(
        label_usage, min_filers
    ):
        labels = lookup_join(labels, mapping, ["kind", "spelling"], "left")
    labels = checkpoint(labels.withColumn("family", coalesce("family", "spelling")))

    top_labels = latest_per_key(labels, ["kind", "family"], ["fact_count", "label"])
    canonical_labels = top_labels.selectExpr(
        "kind", "family", "struct(label, spelling) AS common"
    )
    categories = top_labels.selectExpr("kind", "family AS ending", "label AS category")
    rule_sql = """CASE WHEN label = common.label THEN 'same'
        WHEN spelling = common.spelling THEN 'spelling' ELSE 'tag' END AS rule"""
    mapped_labels = lookup_join(labels, canonical_labels, ["kind", "family"])
    return lookup_join(
        mapped_labels, categories, ["kind", "ending"], "left"
    ).selectExpr(
        "kind",
        "label",
        "common.label AS common_label",
        rule_sql,
        "category",
        "fact_count",
    )


def approx_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct filers and filings that use each reporting tag."""
    return estimate_tag_usage(
        read_facts(spark, data_dir, "cik", "adsh", "tag", "period_end_date")
    )


def frequent_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent measure descriptions."""
    return find_frequent_measures(read_facts(spark, data_dir, "measure_description"))


def measure_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from filers' measure and product labels to canonical labels."""
    columns = "cik", "measure_description", "tag", "metadata"
    return harmonise_labels(read_facts(spark, data_dir, *columns))


def _map_measures_to_tags(label_usage: DataFrame) -> DataFrame:
    """Map each normalised measure label to its most frequent tag.

    Tags are prefixed with '#' to avoid collisions with normalised labels.
    """
    tag_counts = (
        label_usage.filter("kind = 'measure' AND context IS NOT NULL")
        .groupBy("kind", "spelling", expr("'#' || context AS family"))
        .agg(expr("sum(facts) AS facts"))
    )
    return latest_per_key(tag_counts, ["kind", "spelling"], ["facts", "family"]).drop(
        "facts"
    )


def _map_products_to_categories(label_usage: DataFrame, min_filers: int) -> DataFrame:
    """Map each normalised product label to its longest whole-word suffix that is a category.

    A category is a label used by at least ``min_filers`` filers.
    """
    product_groups = label_usage.filter("kind = 'product'").groupBy("kind", "spelling")
    filer_counts = product_groups.agg(expr("count(DISTINCT context) AS filers"))
    categories = filer_counts.filter(f"filers >= {min_filers:d}").selectExpr(
        "spelling AS ending"
    )
    suffixes = filer_counts.selectExpr(
        "kind",
        "spelling",
        "explode(regexp_extract_all(spelling, '(?:^| )(?=(.+))')) AS ending",
    )
    matches = lookup_join(suffixes, categories, ["ending"]).selectExpr(
        "*", "length(ending) AS size"
    )
    return latest_per_key(matches, ["kind", "spelling"], ["size"]).drop("size")
